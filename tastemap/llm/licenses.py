"""License notices found by MinHash over overlapping text windows.

Notices and texts are read as pairs of neighbouring words, without case and
punctuation. Windows are twice as long as the longest notice of a size class
and overlap by half, so a notice lies whole in one of them and makes up at
least a quarter of its word pairs. Window and notice then have the same
smallest pair under one of ``BANDS`` hash functions with a probability of at
least 1 - 0.75 ** BANDS. Each such meeting is checked exactly: the share of the
notice's word pairs that the window contains must reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.shingles import PLAIN, WordHasher, mix, portions, shingles

BANDS = 32
CONTAINMENT = 0.9

#: Common notices by name.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "apache-2.0-terms": (
        "you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at"),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met"),
    "cc-by-4.0": "Licensed under CC BY 4.0",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted"),
    "mit": "Released under the MIT License",
    "mit-terms": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        "this software and associated documentation files"),
    "mpl-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
}

_FOUND = "doc_id long, license string, containment double, word int, windows int"


class NoticeFinder:
    """The notices' word pairs and their smallest ones per hash function."""

    def __init__(self, notices: dict[str, str]):
        self.names, self.hasher = sorted(notices), WordHasher(PLAIN)
        values, limits = shingles(*self.hasher.words([notices[n] for n in self.names]), 2)
        self.pairs = [np.unique(values[a:b]) for a, b in zip(limits, limits[1:])]
        self.classes: dict[int, list[int]] = {}
        for i, pairs in enumerate(self.pairs):
            if len(pairs):
                width = limits[i + 1] - limits[i]
                self.classes.setdefault(max(0, int(width - 1).bit_length()), []).append(i)

    def _candidates(self, values: np.ndarray) -> set[tuple[int, int, int]]:
        """(class, window, notice) that share a smallest word pair."""
        found = set()
        top = 1 << max(self.classes)
        padded = np.append(values, np.repeat(values[-1:], -len(values) % top + top))
        for band in range(BANDS):
            mixed = mix(padded, band + 1)
            least, width = mixed, 0
            for size in sorted(self.classes):
                while width < size:
                    least, width = np.minimum(least[::2], least[1::2]), width + 1
                windows = np.minimum(least[:-1], least[1:])
                for notice in self.classes[size]:
                    wanted = mix(self.pairs[notice], band + 1).min()
                    found.update((size, int(w), notice) for w in np.flatnonzero(windows == wanted))
        return found

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, notice, best containment, its word, windows) for each notice in a text."""
        values, limits = shingles(*self.hasher.words(texts), 2)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for size, window, notice in sorted(self._candidates(values)) if len(values) else ():
            start, end = window << size, (window + 2) << size
            text = int(np.searchsorted(limits, start, side="right")) - 1
            while text < len(texts) and limits[text] < end:
                low = max(start, int(limits[text]))
                part = values[low : min(end, int(limits[text + 1]))]
                hits = np.isin(part, self.pairs[notice])
                share = len(np.unique(part[hits])) / len(self.pairs[notice])
                if share >= CONTAINMENT:
                    word = low + int(hits.argmax()) - int(limits[text])
                    old = best.get((text, notice), (0.0, 0, 0))
                    better = (share, word) if share > old[0] else old[:2]
                    best[text, notice] = (*better, old[2] + 1)
                text += 1
        for (text, notice), (share, word, windows) in best.items():
            yield text, notice, share, word, windows


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per document and notice that it contains.

    ``containment`` is the matched share of the notice's word pairs, ``word``
    the number of the first matched word and ``windows`` how many windows hold
    the notice. Null and empty texts contain none; each repeated row is scanned.
    """
    wanted = NOTICES if notices is None else notices

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(wanted)
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"]
            for start, end in portions(texts):
                rows = [(ids.iloc[start + t], finder.names[n], *rest)
                        for t, n, *rest in finder.find(texts[start:end])]
                names = ["doc_id", "license", "containment", "word", "windows"]
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.filter(F.length("text") > 0).select(
        F.col("doc_id").cast("long"), "text").mapInPandas(scan, _FOUND)
