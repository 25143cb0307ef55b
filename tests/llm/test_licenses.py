"""License notices: every line of the documents, and notices that were altered."""

import os
import random

from meterwise.llm.licenses import TEMPLATES, find_licenses


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    lines = {"MIT": "Released under the MIT License", "Apache-2.0": "Licensed under the Apache License, Version 2.0", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
             "GPL-3.0": "This work is licensed under the GNU General Public License, version 3"}
    expected = sorted((i, name, t.index(line), t.index(line) + len(line)) for i, t in texts.items() for name, line in lines.items() if line in t)
    got = find_licenses(docs).collect()
    assert len(got) == len(texts)
    assert sorted((r.doc_id, x.license, x.start, x.end) for r in got for x in r.licenses) == expected and expected


def test_altered_notices_and_odd_rows(spark):
    rng = random.Random(1)
    rows, expected = [], {}
    for i, (name, text) in enumerate(TEMPLATES.items(), 1000):
        words = text.split()
        if len(words) > 20:
            # Words in brackets tell the license from its variants: with others it is another one.
            depth = [" ".join(words[:k]).count("[") - " ".join(words[:k]).count("]") for k in range(len(words))]
            free = [k for k, word in enumerate(words) if not depth[k] and "[" not in word]
            for k in rng.sample(free, 3):
                words[k] = "changed"
            words.insert(min(free, key=lambda k: abs(k - len(words) // 2)), "added words here")
        rows.append((i, "é before. " + " ".join(words).upper() + " after"))
        expected[i] = name
    rows += [(100, None), (101, ""), (102, "of the License"), (None, "Released under the MIT License"), (103, ("filler " * 300_000) + "released under the MIT license!")]
    got = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(rows + rows[-1:], "doc_id long, text string")).collect()}
    assert {i: [x.license for x in got[i]] for i in expected} == {i: [name] for i, name in expected.items()}
    assert all(x.coverage >= 0.8 and x.start >= 10 for i in expected for x in got[i])
    assert got[100] == got[101] == got[102] == [] and [x.license for x in got[None] + got[103]] == ["MIT", "MIT"]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_variants_are_told_apart(spark):
    gnu = "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    short = "This work is licensed under the GNU {} Public License, version {}"
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
        {}THIS SOFTWARE IS PROVIDED BY ACME AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
    names = "3. Neither the name of Acme nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    cases = [
        (gnu.format("This program", "General", "2"), ["GPL-2.0 notice"]), (gnu.format("This program", "General", "3"), ["GPL-3.0 notice"]),
        (gnu.format("This library", "Lesser General", "2.1"), ["LGPL-2.1 notice"]), (gnu.format("This program", "Affero General", "3"), ["AGPL-3.0 notice"]),
        (short.format("General", "2"), ["GPL-2.0"]), (short.format("Lesser General", "3"), ["LGPL-3.0"]), (short.format("General", "7"), []),
        ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]), ("Licensed under CC BY 3.0.", ["CC-BY-3.0"]), ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0 notice"]),
        (bsd.format(""), ["BSD-2-Clause notice"]), (bsd.format(names), ["BSD-3-Clause notice"]),
        ("To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0 notice"]),
        ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.", ["Unlicense notice"]),
        ("Licensed under the Other License, Version 2.0", []), ("Released under the Other License", []),
    ]
    got = find_licenses(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")).collect()
    assert {r.doc_id: [x.license for x in r.licenses] for r in got} == {i: names for i, (_, names) in enumerate(cases)}
