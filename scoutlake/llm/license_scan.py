"""License notices in texts, found by MinHash over overlapping windows and verified exactly.

Texts and license templates are cut into overlapping windows of ``WINDOW`` words. Windows whose
smallest hash of word pairs agrees in any of ``BANDS`` bands are candidates. A window that
holds a whole notice of five words shares at least 4 of 11 word pairs with it, so it is missed with
probability (1 - 4/11) ** 32 = 5e-7 at most. A notice counts where the text contains 0.8 or more of
the template's word pairs close together, among them the license's name and version. Where several licenses match
the same place, only the one contained best is reported.

Case and punctuation do not count. Null and empty texts hold no notice; a document that
repeats a notice is reported once for it; repeated rows are scanned alike; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm.tables import documents
from scoutlake.llm.textarrays import blocks, mix, shingles, words

WINDOW, STEP, BANDS = 12, 6, 32
CONTAINED = 0.8
_BITS = 16

_GNU = "as published by the Free Software Foundation, either"
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu(name: str, version: str) -> list[str]:
    return [f"licensed under the [GNU {name} Public License, version {version}]", f"licensed under the [GNU {name} Public License v{version}]",
            f"under the terms of the [GNU {name} Public License] {_GNU} [version {version}] of the License",
            f"under the terms of the [GNU {name} Public License version {version}] as published by the Free Software Foundation"]


#: Notices by which common licenses announce themselves. Words in brackets, a license's name and version, must all be there.
NOTICES = {
    "Apache-2.0": ["Licensed under the [Apache License, Version 2.0]",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "Apache-1.1": ["Licensed under the [Apache Software License, Version 1.1]"],
    "MIT": ["Released under the [MIT License]", "Licensed under the [MIT License]",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "ISC": ["Licensed under the [ISC License]",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "GPL-2.0": _gnu("General", "2"), "GPL-3.0": _gnu("General", "3"),
    "LGPL-2.0": _gnu("Library General", "2"), "LGPL-2.1": _gnu("Lesser General", "2.1"), "LGPL-3.0": _gnu("Lesser General", "3"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "BSD": ["Licensed under the [BSD License]",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-1.1": ["The contents of this file are subject to the [Mozilla Public License Version 1.1]"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]", "Licensed under the [Mozilla Public License, version 2.0]"],
    "EPL-1.0": ["made available under the terms of the [Eclipse Public License v1.0]"],
    "EPL-2.0": ["made available under the terms of the [Eclipse Public License 2.0]", "made available under the terms of the [Eclipse Public License v2.0]"],
    "BSL-1.0": ["Distributed under the [Boost Software License, Version 1.0]"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["Licensed under [CC0 1.0]", "Creative Commons [CC0 1.0] Universal", "Creative Commons [Zero v1.0] Universal"],
    **{f"CC-{short}-{version}": [f"Licensed under [CC {short} {version}]", f"Creative Commons [{name} {version}] {scope} License"]
       for short, name in _CREATIVE.items() for version, scope in (("3.0", "Unported"), ("4.0", "International"))},
}


def _signatures(pairs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes of each window of word pairs, and where each window begins."""
    counts = np.diff(starts)
    steps = -(-counts // STEP)
    text = np.repeat(np.arange(len(counts)), steps)
    begin = starts[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps))
    out = np.empty((BANDS, len(begin)), np.uint64)
    if len(begin):
        same = np.append(text[1:] == text[:-1], False)
        for band, seed in enumerate(mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)):
            least = np.minimum.reduceat(pairs * seed, begin)
            out[band] = np.where(same, np.minimum(least, np.append(least[1:], least[-1:])), least)
    return out >> np.uint64(64 - 48), begin


def _pairs(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct word pairs of each text, and those of all."""
    hashes, _, _, first = words(pa.array(texts, pa.string()))
    pairs, starts = shingles(hashes, first, 2)
    return [np.unique(pairs[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], pairs


class Templates:
    """License templates as word pairs, with the band hashes of their windows at every offset."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        lowered = [t.lower() for texts in notices.values() for t in texts]
        self.pairs, pairs = _pairs(lowered)
        named = [re.findall(r"\[(.*?)\]", t) for t in lowered]
        parts = iter(_pairs([part for own in named for part in own])[0])
        #: Pairs of the name and version in each template; None where it has no such words.
        self.required = [np.unique(np.concatenate([next(parts) for _ in own])) if own else None for own in named]
        seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
        # Any of a template's pairs may be the smallest of a window that lies across its edge.
        self.every = every = np.unique(pairs)
        self.bands = [np.sort((every * seed) >> np.uint64(16)) for seed in seeds]
        self.hints = np.zeros((BANDS, 1 << _BITS), bool)
        for band, own in enumerate(self.bands):
            self.hints[band, own & np.uint64((1 << _BITS) - 1)] = True

    def candidates(self, signatures: np.ndarray) -> np.ndarray:
        """Windows that share a band with a template."""
        hit = np.zeros(signatures.shape[1], bool)
        for band, own in enumerate(signatures):
            near = np.flatnonzero(self.hints[band, own & np.uint64((1 << _BITS) - 1)] & ~hit)
            hit[near[np.isin(own[near], self.bands[band])]] = True
        return np.flatnonzero(hit)


def find(texts: pa.Array, templates: Templates) -> dict[tuple[int, str], float]:
    """(text, license) of each notice with the share of it that the text contains."""
    hashes, _, _, first = words(texts)
    pairs, starts = shingles(hashes, first, 2)
    signatures, begin = _signatures(pairs, starts)
    hit = np.zeros(len(starts) - 1, bool)
    hit[np.searchsorted(starts, begin[templates.candidates(signatures)], side="right") - 1] = True
    at = np.flatnonzero(np.repeat(hit, np.diff(starts)))
    at = at[np.isin(pairs[at], templates.every)]
    known, text = pairs[at], np.searchsorted(starts, at, side="right") - 1
    places = []
    for name, own, required in zip(templates.names, templates.pairs, templates.required, strict=True):
        held = np.flatnonzero(np.isin(known, own))
        least, reach = max(1, int(np.ceil(CONTAINED * len(own) - 1e-9))), len(own) + WINDOW
        low, high = held[:max(0, len(held) - least + 1)], held[least - 1:]
        for i in np.flatnonzero((at[high] - at[low] < reach) & (text[high] == text[low])).tolist():
            near = held[i:i + reach]
            near = near[(at[near] - at[held[i]] < reach) & (text[near] == text[held[i]])]
            there = np.unique(known[near])
            if len(there) >= least and (required is None or np.isin(required, there).all()):
                named = at[near if required is None else near[np.isin(known[near], required)]]
                places.append((-len(there) / len(own), -len(own), int(text[held[i]]), name, int(named[0]), int(named[-1])))
    # Of notices whose names lie in the same place, the one contained best counts.
    found: dict[tuple[int, str], float] = {}
    taken: dict[int, list[tuple[int, int, str]]] = {}
    for share, _, i, name, low, high in sorted(places):
        others = taken.setdefault(i, [])
        if not any(low <= b and a <= high and other != name for a, b, other in others):
            if (i, name) not in found:
                found[i, name] = -share
            if (low, high, name) not in others:
                others.append((low, high, name))
    return found


def scan(docs: DataFrame, notices: dict[str, list[str]] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and license found in it: doc_id, license, contained."""
    templates = Templates(notices or NOTICES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", 1 << 20):
                found = sorted(find(part.column("text"), templates).items())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array([t for (t, _), _ in found], pa.int64())),
                    pa.array([name for (_, name), _ in found], pa.string()), pa.array([share for _, share in found], pa.float64())],
                    names=["doc_id", "license", "contained"])

    lowered = docs.select(F.col(doc_id).alias("doc_id"), F.lower(F.coalesce(docs[text], F.lit(""))).alias("text"))
    return lowered.mapInArrow(run, f"doc_id {lowered.schema['doc_id'].dataType.simpleString()}, license string, contained double")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that carry a license notice."""
    return scan(documents(spark, tables_dir))
