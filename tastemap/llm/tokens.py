"""Byte-level BPE encoding of whole texts, for use inside Spark tasks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

DEFAULT_FILE = "byte_bpe_50k.json"
#: Entries that one worker remembers; words beyond it are encoded each time.
REMEMBERED = 300_000

_SPACE_RUN = re.compile(r" \s")
_WORD_START = re.compile(r" (?=\S)")

#: Visible ASCII characters, Latin letters with accents, spaces and line ends.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_LATIN = re.compile(rf"[\n -~{_LETTERS}]*")
#: The published split pattern of the vocabulary, for texts of such characters.
_PIECE = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")
#: Byte-level vocabularies write bytes that have no visible character as U+0100 and on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's JSON file: ``path``, or the default file of $TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class _Known(dict):
    """Ids by text, encoded when first asked for; a full one takes no more."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self._encode(text)
        if len(self) < REMEMBERED:
            self[text] = ids
        return ids


def _as_bytes(piece: str) -> str:
    """A piece as the vocabulary writes it: one character a byte."""
    if piece.isascii() and "\n" not in piece:
        return piece.replace(" ", "\u0120")
    return piece.encode().decode("latin-1").translate(_BYTES)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Byte-level BPE never merges across a space that a visible character
    follows, so a text is cut there and the library encodes each different
    word once. Words in Latin letters are split here, as asking the library
    takes longer than all the rest; the others are split by the library.
    Strings of added tokens, such as an end mark, count as ordinary text. With
    ``added_tokens`` they get their own id, as the library does by default; it
    then encodes the rare texts that hold one.
    """

    def __init__(self, path: str, added_tokens: bool = False):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        added = [re.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(added)) if added and added_tokens else None
        #: Ids lie below this number.
        self.size = 1 + max(tokenizer.get_vocab(with_added_tokens=True).values())
        self._whole = tokenizer.encode
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._pieces = _Known(lambda piece: self._ids(_as_bytes(piece)))
        self._after_space = _Known(lambda word: self._word(" " + word))

    def _ids(self, piece: str) -> bytes:
        return array("I", [t.id for t in self._merge(piece)]).tobytes()

    def _word(self, word: str) -> bytes:
        if _LATIN.fullmatch(word):
            pieces = _PIECE.findall(word)
            if len(pieces) == 1:
                return self._ids(_as_bytes(word))
            # Its first piece is a word of its own, which other texts have after a space.
            return b"".join([
                self._after_space[p[1:]] if p[0] == " " and len(p) > 1 else self._pieces[p]
                for p in pieces])
        return b"".join([self._ids(p) for p, _ in self._split(word)])

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; no ids for an empty or missing one."""
        if not text:
            return b""
        if self._added and self._added.search(text):
            return array("I", self._whole(text, add_special_tokens=False).ids).tobytes()
        words = _WORD_START.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        first = self._word(words[0]) if words[0] else b""
        return b"".join([first, *map(self._after_space.__getitem__, words[1:])])


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find known words."""
    return Encoder(path, added_tokens=True)
