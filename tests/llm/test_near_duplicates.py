"""Near duplicates against a comparison of all pairs."""

import os
import random

import pytest

from meterwise.llm.near_duplicates import near_duplicates
from meterwise.llm.words import shingle_hashes


def brute_force(rows, percent):
    """Each row's shingle count and the smallest doc_id that links lead to."""
    sets = []
    for _, text in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in words.translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ") if w]
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def sample_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 9, 60, 300]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", " \t "]).join(copy))
    texts += [None, "", "  \n ", "Same Text", "same text", "same text ", "é È"] + ["one two three four five six"] * 5
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_comparison_of_all_pairs(spark, percent):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string").repartition(5)
    got = near_duplicates(docs, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_small_units_lose_no_link(spark, monkeypatch):
    from meterwise.llm import near_duplicates as module

    monkeypatch.setattr(module, "UNIT_CHARS", 2000)
    rows = sample_rows()
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 80)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (1, "z")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 2, 0, True), (1, 1, 1, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_whole_table_equals_comparison_of_all_pairs(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    got = near_duplicates(docs, 85).collect()
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 85)


def test_very_long_text_is_read_whole():
    import pyarrow as pa

    words = [f"t{i}" for i in range(1_200_000)]
    (shingles,) = shingle_hashes(pa.array([" ".join(words)]))
    assert len(shingles) == len(words) - 4
