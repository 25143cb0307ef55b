"""Language identification by cross-parsing against texts of known language.

Each language has a suffix automaton of some labelled text, which recognises every string that
occurs there. A document is cut, from left to right, into the longest phrases that occur in a
language's text. The better the language fits, the longer its phrases: the language that needs
the fewest bits, phrases times the cost of pointing at one, wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meterwise.llm.words import slices

#: A language is learned from this many documents at most, and this many characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 150, 300
#: Size of the model that every task holds; with more languages, each is learned from less text.
MODEL_BYTES = 256 << 20
#: Bytes of a document that are parsed in one go; a phrase ends where the next go starts.
STRETCH = 1024
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``steps[state * (len(letters) + 2) + letter]`` is the next state times 2, plus 1 if a phrase ended before the letter.

    A letter here is one byte of a letter's UTF-8 form, so that all scripts fit in a small table.
    """

    names: list[str]
    letters: dict[int, int]
    roots: np.ndarray
    bits: np.ndarray
    steps: np.ndarray


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _letter_codes(letters: dict[int, int]) -> np.ndarray:
    """By byte: 0 between words, a known byte's number, or the last number for other bytes."""
    codes = np.full(256, len(letters) + 1, np.uint8)
    codes[list(letters)] = list(letters.values())
    codes[ord(" ")] = 0
    return codes


def _letter_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts in UTF-8 with one space after each word, and where each text starts (and the last ends)."""
    texts = [t.lower() for t in texts]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    at = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    letter = _is_letter()[points]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    edges = at[(at > 0) & (at < len(points))]
    kept[edges] = letter[edges]
    points = np.where(letter, points, ord(" "))[kept].astype("<u4")
    sizes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    starts = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(kept)))[at]]
    return np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8), starts


def _coded(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of ``_letter_bytes``, and where each text starts (and the last ends)."""
    data, at = _letter_bytes(texts)
    return codes[data], at


def suffix_automaton(text: np.ndarray, letters: int) -> np.ndarray:
    """Transitions of the automaton of all substrings of ``text``: a row for each state, -1 for none."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and c not in moves[state]:
            moves[state][c] = new
            state = link[state]
        if state >= 0:
            target = moves[state][c]
            if length[target] != length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and moves[state].get(c) == target:
                    moves[state][c] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    table = np.full((len(moves), letters), -1, np.int32)
    for state, found in enumerate(moves):
        table[state, list(found)] = list(found.values())
    return table


def learn_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> LanguageModel | None:
    """A model from ``labelled`` (text, lang); null if no text with a letter has a language.

    The sample is bounded: of each language ``documents`` texts in a random but fixed order, and
    ``chars`` characters of each, from its middle. All languages together make a model of up to
    ``MODEL_BYTES``.
    """
    known = labelled.filter("lang is not null").select(
        "lang", F.substring("text", F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - chars // 2), F.lit(chars)).alias("text"), F.xxhash64("text").alias("tie"))
    known = known.filter(F.col("text").rlike(r"\p{L}"))
    sample = known.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("tie", "text"))).filter(F.col("n") <= documents)
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "n").select("lang", "text").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    if not texts:
        return None
    known = {lang: _letter_bytes([" ".join(some)])[0] for lang, some in texts.items()}
    found = sorted(set(np.unique(np.concatenate(list(known.values()))).tolist()) - {ord(" ")})
    letters = {byte: i + 1 for i, byte in enumerate(found)}
    codes, width, tables, roots, bits = _letter_codes(letters), len(letters) + 2, [], [], []
    # An automaton has at most two states for each byte, and four bytes for each state and letter.
    most = min(documents * chars, MODEL_BYTES // (len(texts) * width * 8))
    for lang in texts:
        coded = codes[known[lang][:most]]
        table = suffix_automaton(coded, width)
        root = sum(map(len, tables))
        # Where no move leads on, the phrase ends and the next one starts with this letter.
        again = np.where(table[0] >= 0, table[0], 0)
        tables.append(np.where(table >= 0, (table + root) * 2, (again[None, :] + root) * 2 + 1))
        roots.append(root)
        bits.append(np.log2(len(coded) + 1))
    return LanguageModel(list(texts), letters, np.array(roots, np.int32), np.array(bits), np.concatenate(tables).astype(np.int32).ravel())


def phrase_counts(model: LanguageModel, coded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Phrases that each text needs in each language: an array (text, language)."""
    width, sizes = len(model.letters) + 2, np.diff(at)
    pieces = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = at[owner] + inside * STRETCH
    length = np.minimum(at[owner + 1] - start, STRETCH)
    order = np.argsort(-length, kind="stable")
    start, length, owner = start[order], length[order], owner[order]
    state = np.repeat(model.roots[:, None], len(start), axis=1)
    phrases = np.ones(state.shape, np.int32)
    active = np.searchsorted(-length, -np.arange(STRETCH), "left")
    for step in range(int(length[0]) if len(length) else 0):
        n = active[step]
        went = model.steps[state[:, :n] * width + coded[start[:n] + step]]
        phrases[:, :n] += went & 1
        state[:, :n] = went >> 1
    return np.stack([np.bincount(owner, row, len(sizes)) for row in phrases], axis=1) if len(owner) else np.zeros((len(sizes), len(model.names)))


def identify_languages(docs: DataFrame, model: LanguageModel | None, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """lang_pred and score of every row of ``docs``, over its whole text, after its columns ``carry``.

    ``score`` is the winner's share of the likelihood of all languages, from 0 to 1. Texts that
    are null or have no letter, and all texts if nothing was learned, are ``und`` with score 0.
    Among equal languages the first by name wins. Repeated rows and null ids are kept.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        codes = _letter_codes(model.letters) if model else None
        for batch in batches:
            for first, part in slices(batch["text"]):
                names, scores = [UNKNOWN] * len(part), np.zeros(len(part))
                if model:
                    coded, at = _coded([t or "" for t in part.to_pylist()], codes)
                    bits = phrase_counts(model, coded, at) * model.bits
                    best = bits.argmin(axis=1)
                    found = np.diff(at) > 0
                    share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                    scores = np.where(found, share, 0.0)
                    names = [model.names[k] if there else UNKNOWN for k, there in zip(best.tolist(), found.tolist())]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(first, len(part)) for c in carry), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*carry, "lang_pred", "score"])

    result = StructType([*(docs.schema[c] for c in carry), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(predict, result)
