"""Brute-force, single-process CSV dump parsing used as the tests' reference.

A character-by-character state machine written independently of the Spark
readers, applied file by file to small inputs only.
"""

from __future__ import annotations

from collections import defaultdict

FIELDS = ("productId", "title", "price", "userId", "helpfulness", "score", "timestamp")


def parse_record(s: str, allow_newlines: bool):
    """(fields, open_quote, end) parsing from position 0 of ``s``.

    Without ``allow_newlines`` the whole string is one record. With it, the
    record ends at the first line break outside quotes (``end`` is its index).
    """
    fields, i, n = [], 0, len(s)
    while True:
        if i < n and s[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    fields.append("".join(buf))
                    return fields, True, n
                if s[j] == '"':
                    if j + 1 < n and s[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(s[j])
                j += 1
            k = j
            while k < n and s[k] != "," and not (allow_newlines and s[k] == "\n"):
                k += 1
            buf.append(s[j:k])
            fields.append("".join(buf))
            i = k
        else:
            k = i
            while k < n and s[k] != "," and not (allow_newlines and s[k] == "\n"):
                k += 1
            fields.append(s[i:k])
            i = k
        if i >= n or (allow_newlines and s[i] == "\n"):
            return [f if f != "" else None for f in fields], False, i
        i += 1


def _files(rows):
    files = defaultdict(list)
    for line_id, file_name, line_no, line in rows:
        files[file_name].append((line_no, line_id, line[:-1] if line.endswith("\r") else line))
    for f in files.values():
        f.sort()
    return files


def strict(rows):
    """(kept, malformed): kept maps line_id -> (file, 7 fields); malformed line_id -> reason."""
    kept, bad = {}, {}
    for file_name, lines in _files(rows).items():
        for line_no, line_id, text in lines:
            if line_no == 1 or text == "":
                continue
            fields, open_q, _ = parse_record(text, False)
            if open_q:
                bad[line_id] = "open_quote"
            elif len(fields) != 7:
                bad[line_id] = "field_count"
            else:
                ts = fields[6]
                ok = ts is None
                if ts is not None:
                    body = ts[1:] if ts[:1] in "+-" else ts
                    ok = body != "" and all("0" <= c <= "9" for c in body) and -(2**63) <= int(ts) < 2**63
                if ok:
                    kept[line_id] = (file_name, fields)
                else:
                    bad[line_id] = "bad_timestamp"
    return kept, bad


def lenient(rows):
    """line_id -> (file, dict of the seven named fields) for kept data records."""
    out = {}
    for file_name, lines in _files(rows).items():
        text = "\n".join(t for _, _, t in lines)
        # offsets of line starts -> line ids
        starts, pos = {}, 0
        for _, line_id, t in lines:
            starts[pos] = line_id
            pos += len(t) + 1
        header, i = None, 0
        while i <= len(text) and i < len(text) + (1 if text.endswith("\n") else 0) + 1:
            if i >= len(text):
                break
            if text[i] == "\n":  # blank line
                i += 1
                continue
            fields, _, end = parse_record(text[i:], True)
            line_id = starts[i]
            if header is None:
                header = [h if h is not None else "" for h in fields]
                if header and header[0].startswith("﻿"):
                    header[0] = header[0][1:]
            elif len(fields) <= len(header):
                named = {}
                for name in FIELDS:
                    p = header.index(name) if name in header else -1
                    named[name] = fields[p] if 0 <= p < len(fields) else None
                out[line_id] = (file_name, named)
            i += end + 1
    return out
