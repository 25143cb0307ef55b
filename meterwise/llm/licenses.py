"""Find license notices in texts, whole or altered.

The templates are cut into runs of three words. Of every few neighbouring runs the one with the
least hash is kept (winnowing), and an inverted index leads from it to its places in templates.
A text's own winnowed runs, looked up there, say which templates may occur in it and where. Each
such place is aligned with the template word by word, within a band around the diagonal, which
gives the share of the template that is there and the exact span. Names, versions and terms that
tell licenses with like wording apart have to be there unchanged.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.words import hash_spans, mix64, slices, utf8, word_spans

#: License notices as their authors word them. What stands in brackets tells a license from its
#: variants, and has to occur word for word.
TEMPLATES = {
    "0BSD notice": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is [hereby
        granted. THE SOFTWARE IS PROVIDED] "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE""",
    "Apache-2.0": "Licensed under the [Apache License, Version 2.0]",
    "Apache-2.0 notice": """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "Apache-2.0 text": "[Apache License Version 2.0], January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "Artistic-2.0": "Released under the [Artistic License 2.0]",
    "BSL-1.0": "Distributed under the [Boost Software License, Version 1.0]",
    "CC0-1.0": "Licensed under [CC0 1.0]",
    "CC0-1.0 notice": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work""",
    "CC0-1.0 text": "Creative Commons Legal Code [CC0 1.0 Universal]",
    "EPL-1.0 notice": """This program and the accompanying materials are made available under the terms of the [Eclipse Public License
        v1.0] which accompanies this distribution""",
    "EPL-2.0 notice": """This program and the accompanying materials are made available under the terms of the [Eclipse Public License
        2.0] which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "GFDL-1.2 notice": """Permission is granted to copy, distribute and/or modify this document under the terms of the [GNU Free
        Documentation License, Version 1.2] or any later version published by the Free Software Foundation""",
    "GFDL-1.3 notice": """Permission is granted to copy, distribute and/or modify this document under the terms of the [GNU Free
        Documentation License, Version 1.3] or any later version published by the Free Software Foundation""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": "Released under the [MIT License]",
    "MIT notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software.""",
    "MIT-0 notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished [to do so. THE SOFTWARE IS PROVIDED] "AS IS", WITHOUT WARRANTY OF ANY KIND""",
    "MPL-1.1 notice": """The contents of this file are subject to the [Mozilla Public License Version 1.1] (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense notice": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    "Zlib notice": """In no event will the authors be held liable for any damages arising from the use of this software. Permission is
        granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute
        it freely, subject to the following restrictions""",
}
for _name, _title, _version, _dated in [
    ("GPL-1.0", "General", "1", "February 1989 Copyright (C) 1989"), ("LGPL-2.0 (Lesser)", "Lesser General", "2", "June 1991 Copyright (C) 1991"),
    ("GPL-2.0", "General", "2", "June 1991 Copyright (C) 1989, 1991"), ("GPL-3.0", "General", "3", "29 June 2007 Copyright (C) 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991 Copyright (C) 1991"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007 Copyright (C) 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007 Copyright (C) 2007"),
]:
    TEMPLATES[_name] = f"This work is licensed under the [GNU {_title} Public License, version {_version}]"
    TEMPLATES[f"{_name} notice"] = f"""This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {_title}
        Public License] as published by the Free Software Foundation, either [version {_version} of the License], or (at your option) any
        later version."""
    TEMPLATES[f"{_name} text"] = f"[GNU {_title} Public License Version {_version}], {_dated} Free Software Foundation, Inc."
for _terms, _title in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        _title = _title if _version == "4.0" else _title.replace("NoDerivatives", "NoDerivs")
        TEMPLATES[f"CC-{_terms}-{_version}"] = f"Licensed under [CC {_terms} {_version}]"
        TEMPLATES[f"CC-{_terms}-{_version} notice"] = f"This work is licensed under a [Creative Commons {_title} {_version}] {_scope} License"
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the"""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
    BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote products] derived from this software without specific prior written permission."
TEMPLATES |= {
    "BSD-2-Clause": "Released under the [BSD 2-Clause] License",
    "BSD-2-Clause notice": f"{_BSD_START} [distribution. {_BSD_END[:25]}]{_BSD_END[25:]}",
    "BSD-3-Clause": "Released under the [BSD 3-Clause] License",
    "BSD-3-Clause notice": f"{_BSD_START} distribution. {_BSD_NAMES} {_BSD_END}",
    "BSD-4-Clause notice": f"""{_BSD_START} distribution. All [advertising materials mentioning features] or use of this software must display the
        following acknowledgement: This product includes software developed by the organization. {_BSD_NAMES} {_BSD_END}""",
}
RUN_WORDS = 3
#: Of this many neighbouring runs at least one is kept, so 4 words in common always show.
WINDOW = 2
#: Words that may be inserted or missing between two places that match.
BAND = 8
#: A place is aligned if one kept run for so many words of the template points to it.
WORDS_A_RUN = 20
MATCH, CHANGE = 2, -1

_BETWEEN = np.ones(256, bool)
_BETWEEN[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")] = False
_BETWEEN[128:] = False


def _runs(words: np.ndarray) -> np.ndarray:
    return mix64(words[:-2] * np.uint64(3) + mix64(words[1:-1]) * np.uint64(5) + mix64(mix64(words[2:])) * np.uint64(7)) if len(words) >= RUN_WORDS else np.zeros(0, np.uint64)


def winnowed(runs: np.ndarray) -> np.ndarray:
    """Places of the runs that have the least hash of some window, in order."""
    if len(runs) <= WINDOW:
        return np.array([runs.argmin()]) if len(runs) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Best local alignment: template words matched, and the first and (exclusive) last word of ``text``.

    Word i of the template may meet the words i + shift - band to i + shift + band of the text.
    """
    width = 2 * band + 1
    # A cell of the band holds score, matched words and where the alignment began.
    row, best = [(0, 0, 0)] * (width + 1), (0, 0, 0, 0)
    for i in range(len(template)):
        new, left = [], (0, 0, 0)
        for k in range(width):
            j = i + shift + k - band
            if not 0 <= j < len(text):
                new.append((0, 0, j + 1))
                left = (0, 0, 0)
                continue
            score, matched, began = row[k] if row[k][0] > 0 else (0, 0, j)
            same = template[i] == text[j]
            cell = (score + (MATCH if same else CHANGE), matched + bool(same), began)
            above = row[k + 1]
            cell = max(cell, (above[0] + CHANGE, *above[1:]), (left[0] + CHANGE, *left[1:]), key=lambda c: c[0])
            left = cell if cell[0] > 0 else (0, 0, j + 1)
            new.append(left)
            if left[0] > best[0]:
                best = (*left, j + 1)
        row = [*new, (0, 0, 0)]
    return best[1], best[2], best[3]


def _words(text: str) -> np.ndarray:
    data, at = utf8(pa.array([text]))
    return hash_spans(data, *word_spans(data, at, _BETWEEN)[:2])


class LicenseIndex:
    """The winnowed runs of all templates, and where they come from."""

    def __init__(self, templates: Mapping[str, str]):
        self.names, self.words, self.telling, places = sorted(templates), [], [], defaultdict(list)
        for number, name in enumerate(self.names):
            self.words.append(_words(templates[name]))
            self.telling.append([_words(phrase).tobytes() for phrase in re.findall(r"\[(.*?)\]", templates[name], re.DOTALL)])
            runs = _runs(self.words[-1])
            for place in winnowed(runs).tolist():
                places[int(runs[place])].append((number, place))
        self.places, self.runs = dict(places), np.array(sorted(places), np.uint64)

    def _told(self, number: int, words: np.ndarray) -> bool:
        """Whether all that tells the license from its variants is among ``words``."""
        held = words.tobytes()
        return all(phrase in held for phrase in self.telling[number])

    def find(self, words: np.ndarray, runs: np.ndarray, hits: np.ndarray, coverage: float) -> list[tuple[int, int, int, float]]:
        """First word, end, template and coverage of each notice; of overlapping ones that with most words."""
        shifts = defaultdict(list)
        for hit in hits.tolist():
            for number, place in self.places[int(runs[hit])]:
                shifts[number].append(hit - place)
        found = []
        for number, some in shifts.items():
            template, last = self.words[number], None
            some.sort()
            for shift in some:
                if last is not None and shift - last <= BAND // 2:
                    continue
                if bisect_right(some, shift + BAND) - bisect_left(some, shift - BAND) < len(template) // WORDS_A_RUN:
                    continue
                last = shift
                low = max(0, shift - BAND)
                near = words[low : max(0, shift + len(template) + BAND)]
                if not self._told(number, near):
                    continue
                matched, start, end = align(template, near, shift - low)
                if matched >= coverage * len(template) and self._told(number, near[start:end]):
                    found.append((matched, -number, low + start, low + end, matched / len(template)))
        kept: list[tuple[int, int, int, float]] = []
        for matched, number, start, end, share in sorted(found, reverse=True):
            if all(end <= a or start >= b for a, b, _, _ in kept):
                kept.append((start, end, -number, share))
        return sorted(kept)


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """doc_id and ``licenses`` of every row of ``docs`` (doc_id, text): license, coverage, start, end.

    A notice counts if at least ``coverage`` of its template's words are there in order, whatever
    their case and the punctuation between them, and those that name the license, its version and
    its terms are unchanged. Spans count code points, the end is exclusive.
    Null and empty texts have none. Repeated rows and null ids are kept.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(templates)
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first, part in slices(batch["text"]):
                data, at = utf8(part)
                starts, ends, first_word = word_spans(data, at, _BETWEEN)
                words = hash_spans(data, starts, ends)
                runs = _runs(words)
                known = np.isin(runs, index.runs)
                out: list[list[dict]] = [[] for _ in range(len(part))]
                for i in np.unique(np.searchsorted(first_word, np.flatnonzero(known), "right") - 1).tolist():
                    a, b = first_word[i], first_word[i + 1]
                    own = runs[a : max(a, b - RUN_WORDS + 1)]
                    chosen = winnowed(own)
                    text = data[at[i] : at[i + 1]].tobytes()
                    point = lambda byte: len(text[: byte - at[i]].decode())
                    for start, end, number, share in index.find(words[a:b], own, chosen[known[a + chosen]], coverage):
                        out[i].append({"license": index.names[number], "coverage": share, "start": point(starts[a + start]), "end": point(ends[a + end - 1])})
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(part)), pa.array(out, kind)], ["doc_id", "licenses"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scan, "doc_id long, licenses array<struct<license: string, coverage: double, start: long, end: long>>")
