"""License notices in texts, found by their likeness to templates."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotbreak.llm.common import map_batches, mixed, text_of, text_slices, window_hashes, word_hashes

#: Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published by the
Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be
useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License
for more details."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""
#: Standard headers and short license texts by SPDX identifier; a license may have several.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"),
to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain
a copy of the License at"""),
    ("GPL-2.0-or-later", _GNU.format("", "2")), ("GPL-3.0-or-later", _GNU.format("", "3")), ("LGPL-2.1-or-later", _GNU.format("Lesser ", "2.1")),
    ("LGPL-3.0-or-later", _GNU.format("Lesser ", "3")), ("AGPL-3.0-or-later", _GNU.format("Affero ", "3")),
    ("BSD-2-Clause", _BSD), ("BSD-3-Clause", _BSD + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"), ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
]
SHINGLE, CONTAINED = 5, 0.8


def words_of(text: bytes) -> tuple[list[bytes], list[int]]:
    """Words in lower case without punctuation at their ends, and their places among all words of the text.

    Words of punctuation alone, such as the marks before each line of a comment, are left out.
    """
    words = [w.strip(b".,;:!?#$%&*|<>\"'()[]/\\{}=-_~`^@+") for w in text.lower().split()]
    return [w for w in words if w], [i for i, w in enumerate(words) if w]


def bands_for(likeness: float, missed: float) -> int:
    """Bands of one value each so that a window of this likeness shares none with probability ``missed`` at most."""
    return math.ceil(math.log(missed) / math.log(1 - likeness))


def strongest(found: list[tuple]) -> list[tuple]:
    """Of neighbouring notices that overlap, the one with more shingles in common, then the fuller one; equal ones stay.

    Related licenses share most of their words, and long texts hold short notices.
    """
    kept: list[tuple] = []
    for x in sorted(found, key=lambda x: (x[0], x[2], x[3], x[1])):
        while kept and kept[-1][0] == x[0] and x[2] < kept[-1][3] and (x[5], x[4]) > (kept[-1][5], kept[-1][4]):
            kept.pop()
        if not (kept and kept[-1][0] == x[0] and x[2] < kept[-1][3] and (x[5], x[4]) < (kept[-1][5], kept[-1][4])):
            kept.append(x)
    return sorted({x[:5] for x in kept})


def located(place: np.ndarray, doc: np.ndarray, values: np.ndarray, total: int, reach: int) -> Iterator[tuple[int, int, int]]:
    """(first hit, last hit, distinct shingles) of each notice among the hits of one template with ``total`` shingles.

    Of the overlapping stretches of at most ``reach`` words the fullest counts, then the shortest.
    """
    at = 0
    while at < len(place):
        best, limit, start = None, len(place) - 1, at
        while start <= limit:
            stop = min(np.searchsorted(place, place[start] + reach), np.searchsorted(doc, doc[start], "right"))
            if (stop - start) / total >= CONTAINED:
                first = np.unique(values[start:stop], return_index=True)[1]
                end = start + int(first.max())
                fit = (len(first), int(place[start] - place[end]))
                if len(first) / total >= CONTAINED and (best is None or fit > best[0]):
                    limit = end if best is None else limit
                    best = fit, start, end
                    if fit == (total, 1 - total):
                        break
            start += 1
        if best is None:
            return
        yield best[1], best[2], best[0][0]
        at = best[2] + 1


class Templates:
    """Template shingles in classes of like length, with the band values of each class."""

    def __init__(self, notices: list[tuple[str, str]], missed: float):
        groups: dict[tuple[int, int], list] = {}
        for name, text in sorted(notices):
            words = word_hashes(words_of(text.encode())[0])
            width = min(SHINGLE, len(words))
            if width:
                shingles = np.unique(window_hashes(words, width))
                groups.setdefault((width, 1 << (len(shingles) - 1).bit_length()), []).append((name, shingles))
        self.classes = []
        for (width, size), group in groups.items():
            # Windows are twice as long as the class and overlap by half, so one of them holds the whole notice.
            least = min(CONTAINED * len(s) / (2 * size + (1 - CONTAINED) * len(s)) for _, s in group)
            salts = mixed(np.arange(1, bands_for(least, missed) + 1, dtype=np.uint64)) | np.uint64(1)
            self.classes.append((width, size, group, [(salt, [(s * salt).min() for _, s in group]) for salt in salts]))

    def found(self, texts: list[bytes]) -> list[tuple[int, str, int, int, float]]:
        """(text number, template, first word, end word, containment) of each notice in the texts."""
        split = [words_of(t) for t in texts]
        hashes, at_word = [word_hashes(w) for w, _ in split], np.array([i for _, places in split for i in places], np.int64)
        words, doc = np.concatenate([np.empty(0, np.uint64), *hashes]), np.repeat(np.arange(len(texts)), [len(h) for h in hashes])
        first_word, out = np.cumsum([0] + [len(h) for h in hashes]), []
        for width, size, group, bands in self.classes:
            shingles = window_hashes(words, width)
            inside = doc[:len(shingles)] == doc[width - 1:] if len(shingles) else np.empty(0, bool)
            place, shingles = np.flatnonzero(inside), shingles[inside]
            if not len(shingles):
                continue
            starts = np.flatnonzero((place - first_word[doc[place]]) % size == 0)
            same = np.append(doc[place[starts]][1:] == doc[place[starts]][:-1], False)
            near = [np.zeros(len(starts), bool) for _ in group]
            for salt, values in bands:
                least = np.minimum.reduceat(shingles * salt, starts)
                for n, value in zip(near, values):
                    n |= least == value
            ends = np.append(starts, len(shingles))
            for (name, wanted), steps in zip(group, near):
                # A step with a band value belongs to the window that starts at it and to the one before.
                windows = np.flatnonzero(steps | np.append(steps[1:] & same[:-1], False))
                if not len(windows):
                    continue
                hits = np.unique(np.concatenate([np.arange(ends[at], ends[at + 1 + int(same[at])]) for at in windows]))
                hits = hits[np.isin(shingles[hits], wanted)]
                places = place[hits]
                for a, b, n in located(places, doc[places], shingles[hits], len(wanted), 2 * size):
                    out.append((int(doc[places[a]]), name, int(at_word[places[a]]), int(at_word[places[b] + width - 1]) + 1, n / len(wanted), n))
        return strongest(out)


def _scanned(templates, batches):
    for batch in text_slices(batches):
        ids = batch.column(0).to_pylist()
        rows = [(ids[i], *x) for i, *x in templates.value.found(batch.column(1).to_pylist())]
        kinds = [batch.schema.field(0).type, pa.string(), pa.int64(), pa.int64(), pa.float64()]
        yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["doc_id", "license", "first_word", "end_word", "containment"])


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, missed: float = 1e-4) -> DataFrame:
    """Return (doc_id, license, first_word, end_word, containment), a row for each notice found in ``docs``.

    MinHash bands over overlapping word windows retrieve templates; their number makes the chance to miss a
    window that holds a notice at most ``missed``. A notice counts if the window contains 80 % of the
    template's distinct five-word shingles (shorter templates: the whole); each repeat of a notice has its own
    row, with its exact place. One row stands for overlapping notices of related licenses. The templates are a given list,
    so their index has a fixed size. Null and empty texts hold none; repeated rows come back repeated.
    """
    templates = docs.sparkSession.sparkContext.broadcast(Templates(list(notices.items()) if notices else [*NOTICES.items(), *TEXTS], missed))
    return map_batches(docs.select("doc_id", text_of(docs).cast("binary").alias("text")), partial(_scanned, templates),
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, license string, first_word long, end_word long, containment double")
