"""Token ids in raw binary shards with keyed access in constant time.

A shard is two files. ``*.ids`` holds the ids of its documents back to back,
little-endian unsigned, each document closed by the end id. They take 16 bits
where the vocabulary allows, else 32, and are always given out with 32. ``*.index``
maps document keys to their place by a minimal perfect hash: as many slots as
keys, found with a few probes and without storing a tree or searching. A slot
keeps a fingerprint of its key, so that an unknown key is noticed, and the
number of the document's row; row limits give its bytes in the other file.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.shingles import mix
from tastemap.llm.tokens import shared_encoder, tokenizer_file
from tastemap.session import materialize

_MANIFEST = "shard int, path string, n_docs long, n_ids long"


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that driver and executors share."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class KeyIndex:
    """A minimal perfect hash from distinct 64-bit keys to row numbers."""

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray, rows: np.ndarray):
        self.levels, self.prints, self.rows = levels, prints, rows
        self.before = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.ranks = [np.cumsum(bits, dtype=np.int64) for bits in levels]

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray) -> KeyIndex:
        """Each level takes the keys that are alone in their bit; the rest go on."""
        levels, left = [], keys
        while len(left):
            place = mix(left.view(np.uint64), len(levels) + 1) % np.uint64(2 * len(left))
            hits = np.bincount(place.astype(np.int64), minlength=2 * len(left))
            levels.append(hits == 1)
            left = left[hits[place.astype(np.int64)] > 1]
        index = cls(levels, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64))
        slots = index._slots(keys)
        index.prints[slots] = mix(keys.view(np.uint64)) >> np.uint64(32)
        index.rows[slots] = rows
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = mix(keys[open_].view(np.uint64), level + 1) % np.uint64(len(bits))
            place = place.astype(np.int64)
            found = bits[place]
            slots[open_[found]] = self.before[level] + self.ranks[level][place[found]] - 1
            open_ = open_[~found]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 for one that the index does not hold."""
        keys = np.asarray(keys, np.int64)
        slots = self._slots(keys)
        known = slots >= 0
        prints = (mix(keys.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)
        known[known] = self.prints[slots[known]] == prints[known]
        out = np.full(len(keys), -1, np.int64)
        out[known] = self.rows[slots[known]]
        return out


class TokenShard:
    """Reads documents of one shard by key."""

    def __init__(self, path: str):
        self.files, self.path = _storage(path)
        with self.files.open_input_file(self.path + ".index") as file:
            data = np.load(io.BytesIO(file.read()))
        levels = np.split(data["bits"], np.cumsum(data["widths"])[:-1]) if len(
            data["widths"]) else []
        self.index = KeyIndex(levels, data["prints"], data["rows"])
        self.keys, self.known, self.limits = data["keys"], data["known"], data["limits"]
        self.type = np.dtype(str(data["type"]))

    def rows(self) -> np.ndarray:
        """Row number of every stored document, by its key where it has a key of its own."""
        rows = np.arange(len(self.keys))
        found = self.index.find(self.keys)
        first = self.known & (found >= 0) & (self.keys[found] == self.keys)
        own = np.bincount(found[first], minlength=len(rows)) == 1
        return np.where(first & own[found], found, rows)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the (first) document with this key."""
        row = int(self.index.find(np.array([key]))[0])
        if row < 0:
            return None
        with self.files.open_input_file(self.path + ".ids") as file:
            return self.read(file, int(self.limits[row]), int(self.limits[row + 1]))

    def read(self, file, start: int, end: int) -> np.ndarray:
        """The shard's ids from ``start`` up to ``end``."""
        file.seek(self.type.itemsize * start)
        return np.frombuffer(file.read(self.type.itemsize * (end - start)), self.type).astype("<u4")


def write_token_files(
    docs: DataFrame, folder: str, end_id: int = 2, tokenizer: str | None = None
) -> DataFrame:
    """Encode all texts into shards under ``folder``, in ascending doc_id order.

    Returns the manifest: one row per shard with its path and counts. ``folder``
    must be new and on storage that all executors share and PyArrow can open.
    Null texts count as empty, null ids come first and have no key; of repeated
    ids the index gives the first. A repeated task writes files of its own and
    only the manifest tells which ones count.
    """
    path, end = tokenizer_file(tokenizer), np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = _storage(folder)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex[:8]}"
        encoder, keys, known, sizes = shared_encoder(path), [], [], []
        width = "<u2" if max(encoder.size, end_id + 1) <= 1 << 16 else "<u4"
        files.create_dir(base, recursive=True)
        with files.open_output_stream(f"{base}/{name}.ids") as out:
            for batch in batches:
                known.append(batch["doc_id"].notna().to_numpy())
                keys.append(batch["doc_id"].fillna(0).to_numpy(np.int64))
                for text in batch["text"]:
                    ids = np.frombuffer(encoder.encode(text) + end, "<u4")
                    sizes.append(len(ids))
                    out.write(ids.astype(width).tobytes())
        if not sizes:
            files.delete_file(f"{base}/{name}.ids")
            return
        keys, known = np.concatenate(keys), np.concatenate(known)
        rows = np.flatnonzero(known)
        _, first = np.unique(keys[rows], return_index=True)
        index = KeyIndex.build(keys[rows[first]], rows[first])
        buffer = io.BytesIO()
        np.savez(
            buffer, keys=keys, known=known, type=np.array(width), limits=np.concatenate([[0], np.cumsum(sizes)]),
            prints=index.prints, rows=index.rows,
            bits=np.concatenate([*index.levels, np.zeros(0, bool)]),
            widths=np.array([len(x) for x in index.levels], np.int64))
        with files.open_output_stream(f"{base}/{name}.index") as out:
            out.write(buffer.getvalue())
        yield pd.DataFrame({"shard": [shard], "path": [f"{folder}/{name}"],
                            "n_docs": [len(sizes)], "n_ids": [sum(sizes)]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return materialize(
        ordered.sortWithinPartitions("doc_id")
        .withColumn("doc_id", F.col("doc_id").cast("long")).mapInPandas(write, _MANIFEST))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every stored document's place in the whole corpus and a checksum of its ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shard = TokenShard(row.path)
                at = shard.rows()
                starts, ends = shard.limits[at], shard.limits[at + 1]
                with shard.files.open_input_file(shard.path + ".ids") as file:
                    crcs = []
                    for start, end in zip(starts.tolist(), ends.tolist()):
                        crcs.append(zlib.crc32(shard.read(file, start, end).tobytes()))
                yield pd.DataFrame({
                    "doc_id": pd.array(shard.keys, "Int64").copy() if shard.known.all()
                    else pd.Series(shard.keys, dtype="Int64").where(shard.known),
                    "start": starts + row.before, "n_tokens": ends - starts, "ids_crc32": crcs})

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select(  # one row per shard
        "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return manifest.join(F.broadcast(starts), "shard").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
