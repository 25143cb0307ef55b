"""Language identification: phrases against a plain parse, and accuracy on texts not learned from."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterwise.llm import language
from meterwise.llm.language import identify_languages, learn_languages, phrase_counts, suffix_automaton


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.lists(st.integers(0, 4), min_size=1, max_size=60))
def test_phrases_are_longest_matches(known, text):
    table = suffix_automaton(np.array(known, np.uint8), 5)
    again = np.where(table[0] >= 0, table[0], 0)
    steps = np.where(table >= 0, table * 2, again[None, :] * 2 + 1).astype(np.int32).ravel()
    model = language.LanguageModel(["x"], {"a": 1, "b": 2, "c": 3}, np.zeros(1, np.int32), np.ones(1), steps)
    phrases, held = 1, ""
    source = "".join(map(str, known))
    for c in map(str, text):
        if held + c in source:
            held += c
        else:
            phrases, held = phrases + 1, c if c in source else ""
    assert phrase_counts(model, np.array(text, np.uint8), np.array([0, len(text)]))[0, 0] == phrases


def test_accuracy_on_other_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    other = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.filter(~other))
    got = identify_languages(docs.filter(other), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, score = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right >= 0.97 and 0 <= score <= 1


def test_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None), ("123", "es")], "text string, lang string")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 !"), (4, "THE DOG"), (5, "die Katze " * 200_000), (None, "der hund"), (4, "THE DOG"), (7, "漢字")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, learn_languages(labelled)).collect())
    assert got[:-1] == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de")] and got[-1][1] in ("de", "en")
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(labelled.limit(0))).collect()} == {"und"}
    assert identify_languages(docs.limit(0), learn_languages(labelled)).collect() == []


def test_many_scripts_are_told_apart(spark):
    # Made-up words in 22 scripts; two languages share the Han script and two the Latin one.
    starts = {"Latin": 0x61, "latin": 0x61, "Greek": 0x3B1, "Cyrillic": 0x430, "Armenian": 0x561, "Hebrew": 0x5D0, "Arabic": 0x627, "Devanagari": 0x915,
              "Bengali": 0x995, "Gurmukhi": 0xA15, "Gujarati": 0xA95, "Oriya": 0xB15, "Telugu": 0xC15, "Kannada": 0xC95, "Malayalam": 0xD15, "Sinhala": 0xD9A,
              "Thai": 0xE01, "Lao": 0xE94, "Georgian": 0x10D0, "Ethiopic": 0x1200, "Hiragana": 0x3041, "Hangul": 0xAC00, "Han": 0x4E00, "han": 0x4E00}
    rng, rows = random.Random(6), []
    for lang, start in starts.items():
        letters = [chr(start + k) for k in range(2000 if start in (0x4E00, 0xAC00) else 16) if chr(start + k).isalpha()]
        words = ["".join(rng.choices(letters, k=rng.randrange(2, 6))) for _ in range(80)]
        rows += [(len(rows) + k, " ".join(rng.choices(words, k=25)), lang) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.filter("doc_id % 3 > 0"))
    assert model.steps.nbytes <= language.MODEL_BYTES
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs.filter("doc_id % 3 = 0"), model).collect()}
    assert got == {i: lang for i, _, lang in rows if i % 3 == 0}
