"""Collocations against counting every phrase in plain Python; the trie against a search of its phrases."""

import os
import re
from collections import Counter, defaultdict

import numpy as np

from meterwise.llm import collocations as module
from meterwise.llm.collocations import collocations
from meterwise.llm.phrase_tries import PhraseTrie

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def expected(rows, least, most):
    found, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], a)
        listed = []
        for p, a in candidates.items():
            if 100 * around[p] < 80 * a or p not in around:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(listed)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def result(docs, **settings):
    return sorted(tuple(r) for r in collocations(docs, **settings).collect())


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = result(docs)
    assert len(got) > 100
    assert got == expected([(r.text, r.lang) for r in docs.select("text", "lang").collect()], 30, 2000)


def test_odd_texts_ties_and_several_tries(spark, monkeypatch):
    monkeypatch.setattr(module, "TRIE_PHRASES", 3)
    rows = [
        ("New York city. New York\tCITY, new york", "en"), ("a a a a a a", "en"), ("é É é É x é É", None), ("é É", "und"),
        (None, "en"), ("", None), ("...", "de"), ("one", "de"), ("x y;x y\nx y x y", "de"), ("p q r s t p q r s t p q r s", "de"), ("q r s", "de"),
    ] * 2 + [("long " * 30_000 + "tail", "en")]
    docs = spark.createDataFrame([(t, lang, i, "x") for i, (t, lang) in enumerate(rows)], "text string, lang string, n long, words string")
    for most in (3, 2000):
        assert result(docs.repartition(3), least=2, most=most) == expected(rows, 2, most)


def test_no_rows(spark):
    assert result(spark.createDataFrame([], "text string, lang string")) == []


def test_trie_counts_what_a_search_finds():
    rng = np.random.default_rng(5)
    text = rng.zipf(1.3, 20_000).clip(0, 400).astype(np.uint64)
    text[rng.random(len(text)) < 0.05] = 0
    phrases = []
    for k in (2, 3, 4):
        at = rng.integers(0, len(text) - k, 600)
        picked = text[at[:, None] + np.arange(k)]
        phrases.append(np.pad(picked[(picked != 0).all(1)], ((0, 0), (0, 4 - k))))
    phrases = np.unique(np.concatenate(phrases), axis=0)
    trie = PhraseTrie(phrases)
    n = trie.count(text, np.flatnonzero(text))[trie.states]
    count = Counter(tuple(text[i : i + k].tolist()) for k in (2, 3, 4) for i in range(len(text) - k + 1))
    assert n.tolist() == [count[tuple(w for w in p if w)] for p in phrases.tolist()]
