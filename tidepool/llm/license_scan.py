"""Find license notices in documents.

A window of words slides over each text, as long as the notice looked for.  MinHash values of the window and of the notice
agree with the probability of their Jaccard similarity, so with ``BANDS`` bands of one value a window with a similarity of
0.6 is missed with a chance of 0.4 ** BANDS, about one in ten thousand.  Windows found this way are compared with the
notice by exact shingles.  A notice that names a version needs that version in the window, and where notices overlap, the one
with the most shingles in the text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.decontamination import normalised
from tidepool.llm.frames import flat_bytes, row_blocks
from tidepool.llm.shingles import BLOCK, mixed, shingle_hashes

BANDS = 10
WORDS = 3

# Notices by SPDX identifier, as they are usually written.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    *(
        (f"{short}-{version}", text.format(name=name, version=version.removesuffix(".0")))
        for short, name, version in (
            ("GPL", "General", "2.0"),
            ("GPL", "General", "3.0"),
            ("LGPL", "Lesser General", "2.1"),
            ("LGPL", "Lesser General", "3.0"),
            ("AGPL", "Affero General", "3.0"),
        )
        for text in (
            "licensed under the GNU {name} Public License, version {version}",
            "under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License",
            "GNU {name} Public License version {version}",
        )
    ),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    *(
        (f"CC-{kind}-4.0", f"licensed under a Creative Commons {name} 4.0 International License")
        for kind, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
    ),
    # not a license: no right is given
    ("All-Rights-Reserved", "All rights reserved."),
)


class NoticeFinder:
    """Searches texts for notices given as (license, text)."""

    def __init__(self, notices, least_share: float = 0.8):
        self.least_share = least_share
        texts = normalised(pa.array([text for _, text in notices], pa.string()))
        hashes, ends = shingle_hashes(*flat_bytes(texts), WORDS)
        self.notices = [(name, np.unique(hashes[a:b])) for (name, _), a, b in zip(notices, ends, ends[1:]) if b > a]
        self.versions = [version_shingles(text, hashes[a:b]) for text, a, b in zip(texts.to_pylist(), ends, ends[1:]) if b > a]
        self.longest = max((len(own) for _, own in self.notices), default=0)
        self.seeds = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        self.least = [[mixed(own ^ seed).min() for seed in self.seeds] for _, own in self.notices]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str, int, float]]:
        """(row, license, word at which the best window starts, share of the notice in it) for each row and license found."""
        shingles, ends = shingle_hashes(data, offsets, WORDS)
        if not len(shingles) or not self.notices:
            return []
        # rows are kept apart by places that no window takes a minimum from
        counts = np.diff(ends)
        rows = np.repeat(np.arange(len(counts)), counts)
        places = np.arange(len(shingles)) + rows * self.longest
        size = len(shingles) + len(counts) * self.longest
        hits: list[list[np.ndarray]] = [[] for _ in self.notices]
        for band, seed in enumerate(self.seeds):
            values = np.full(size, np.iinfo(np.uint64).max)
            values[places] = mixed(shingles ^ seed)
            least, width = {1: values}, 1
            while 2 * width <= self.longest:
                least[2 * width] = np.minimum(least[width][:-width], least[width][width:])
                width *= 2
            for found, (_, own), wanted in zip(hits, self.notices, self.least):
                width = 1 << len(own).bit_length() - 1
                # the window's minimum is the notice's if either half has it and neither is less
                near = np.flatnonzero(least[width] == wanted[band])
                if not len(near):
                    continue
                starts = np.unique(np.concatenate((near, near - (len(own) - width))))
                starts = starts[(starts >= 0) & (starts + len(own) <= size)]
                second = least[width][starts + len(own) - width]
                found.append(starts[np.minimum(least[width][starts], second) == wanted[band]])
        matches = []
        for (name, own), version, found in zip(self.notices, self.versions, hits):
            for start in np.unique(np.concatenate(found)).tolist() if found else ():
                first, last = np.searchsorted(places, (start, start + len(own)))
                common = np.intersect1d(shingles[first:last], own)
                if len(common) >= self.least_share * len(own) and (not len(version) or np.isin(version, common).any()):
                    matches.append((-len(common), -len(common) / len(own), int(first), int(last), name))
        best: dict[tuple[int, str], tuple[float, int]] = {}
        taken = np.zeros(len(shingles), bool)
        for _, share, first, last, name in sorted(matches):
            if not taken[first:last].any():
                taken[first:last] = True
                row = int(rows[first])
                best[row, name] = max(best.get((row, name), (0.0, -len(shingles))), (-share, -int(first - ends[row])))
        return [(row, name, -word, share) for (row, name), (share, word) in best.items()]


def version_shingles(text: str, shingles: np.ndarray) -> np.ndarray:
    """Those of the ``shingles`` of a normalised notice that hold its version, the last number that is not 0."""
    words = text.split()
    numbers = [i for i, word in enumerate(words) if word.isdigit() and word != "0"]
    return shingles[max(0, numbers[-1] - WORDS + 1) : numbers[-1] + 1] if numbers else shingles[:0]


def find_licenses(docs: DataFrame, notices=NOTICES, least_share: float = 0.8) -> DataFrame:
    """One row for each document and license whose notice it holds: doc_id, license, ``word`` and ``share``.

    At least ``least_share`` of the notice's shingles of three words stand in one window, which starts at ``word``.  Case
    and punctuation do not count.  Null and empty texts hold no notice.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices, least_share)
        for batch in batches:
            data, offsets = flat_bytes(normalised(batch.column("text")))
            ids, rows = batch.column("doc_id").to_pylist(), []
            for first, last in row_blocks(offsets, BLOCK):
                found = finder.find(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                rows += [(ids[first + row], *rest) for row, *rest in found]
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.string(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "license", "word", "share"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, license string, word long, share double")
