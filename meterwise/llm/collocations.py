"""Word phrases that occur together more often than their parts do, per language.

1. Texts become blocks of 64-bit word keys, which tell languages apart; the end of a piece of
   text is a zero. Words are counted on the way.
2. Candidates: neighbouring words that are frequent together, then phrases of three and four
   words all of whose neighbours are (a phrase can't be more frequent than a part of it). The
   frequent pairs go to all tasks as a bit map of fixed size, in which others may share a bit, so
   no phrase is missed.
3. Candidates are put into tries of bounded size, by their first two words. Each trie goes to all
   tasks in turn, the places of the text that begin with its words move through it together, word
   by word, and the visits of its states are the phrases' counts.
4. Counts of a phrase and of its parts give its score; phrases that mostly occur inside a longer
   one are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.phrase_tries import PhraseTrie
from meterwise.llm.scratch import Scratch
from meterwise.llm.words import hash_spans, mix64, slices, utf8, word_spans

LONGEST_PHRASE = 4
#: Blocks of texts that a task reads into memory together, about 3 MB each.
BLOCKS_AT_ONCE = 4
#: Candidates in one trie.
TRIE_PHRASES = 500_000
#: Phrases whose counts a task passes on in one row.
COUNTED_TOGETHER = 1 << 14
#: Bits of the map of frequent pairs: 16 MB.
MAP_BITS = 27
#: Bits in one part of the map, as Spark's bitmap functions make them.
PART_BITS = 15
SCORE_SCALE = 2_000_000

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_WORD = pa.struct([("key", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])


def _lang_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at the given spans, with A-Z as a-z."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[at]])).cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word keys of consecutive texts, and their distinct words with counts."""
    for batch in batches:
        langs = batch["lang"].fill_null("und")
        for first_row, texts in slices(batch["text"]):
            data, at = utf8(texts)
            starts, ends, first = word_spans(data, at, _BETWEEN)
            if not len(starts):
                continue
            text = np.repeat(np.arange(len(texts)), np.diff(first))
            kinds = langs.slice(first_row, len(texts)).dictionary_encode()
            kind = kinds.indices.to_numpy()[text]
            lang_keys = np.array([_lang_key(lang) for lang in kinds.dictionary.to_pylist()], np.uint64)
            keys = mix64(hash_spans(data, starts, ends) ^ lang_keys[kind])
            piece = np.cumsum(_BREAKS[data])[starts]
            new = np.concatenate(([False], (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])))
            out = np.zeros(len(keys) + int(new.sum()), np.uint64)
            out[np.arange(len(keys)) + np.cumsum(new)] = keys
            distinct, example, n = np.unique(keys, return_index=True, return_counts=True)
            words = pa.StructArray.from_arrays(
                [pa.array(distinct.view(np.int64)), kinds.dictionary.take(pa.array(kind[example])), _spelled(data, starts[example], ends[example]), pa.array(n)],
                fields=list(_WORD))
            yield pa.RecordBatch.from_arrays(
                [pa.array([out.tobytes()], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)], ["text", "words"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for text in batch["text"]:
            yield np.frombuffer(text.as_buffer(), np.uint64)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring words with the number of times they occur in a block."""
    for text in _texts(batches):
        at = np.flatnonzero((text[:-1] != 0) & (text[1:] != 0))
        _, example, n = np.unique(_pair_keys(text[at], text[at + 1]), return_index=True, return_counts=True)
        at = at[example]
        yield pa.RecordBatch.from_arrays([pa.array(text[at].view(np.int64)), pa.array(text[at + 1].view(np.int64)), pa.array(n)], ["w1", "w2", "n"])


def _pair_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = _pair_keys(*(batch[c].to_numpy().view(np.uint64) for c in ("w1", "w2"))) >> np.uint64(64 - MAP_BITS)
        yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(PART_BITS)).astype(np.int64)), pa.array((bits & np.uint64(2**PART_BITS - 1)).astype(np.int64))], ["part", "place"])


def _pair_map(pairs: DataFrame) -> np.ndarray:
    """A bit for each pair key's beginning that a frequent pair has."""
    parts = pairs.mapInArrow(_pair_bits, "part long, place long").groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    out = np.zeros(2 ** (MAP_BITS - 3), np.uint8)
    size = 2 ** (PART_BITS - 3)
    for part, bits in parts.collect():
        out[part * size : part * size + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _as_lists(phrases: np.ndarray) -> pa.Array:
    """Each row's word keys without the zeros at its end."""
    ends = np.concatenate(([0], np.cumsum((phrases != 0).sum(1))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(phrases[phrases != 0].view(np.int64)))


def _longer(frequent):
    """Phrases of three or more words whose neighbouring words are all in the map, with their number in a block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = frequent.value
        for text in _texts(batches):
            bits = _pair_keys(text[:-1], text[1:]) >> np.uint64(64 - MAP_BITS)
            joined = (held[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            joined &= (text[:-1] != 0) & (text[1:] != 0)
            run = joined
            for length in range(3, LONGEST_PHRASE + 1):
                run = run[:-1] & joined[length - 2 :]
                at = np.flatnonzero(run)
                key = text[at]
                for step in range(1, length):
                    key = _pair_keys(key, text[at + step])
                _, example, n = np.unique(key, return_index=True, return_counts=True)
                words = text[at[example][:, None] + np.arange(length)]
                yield pa.RecordBatch.from_arrays([_as_lists(words), pa.array(n)], ["words", "n"])

    return find


def _part_of(first: np.ndarray, second: np.ndarray, parts: int) -> np.ndarray:
    return _pair_keys(second, first) % np.uint64(parts)


def _with_part(parts: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch["words"].to_pandas().str[i].to_numpy(np.int64).view(np.uint64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["words"], pa.array(_part_of(first, second, parts).astype(np.int64))], ["words", "part"])

    return make


def _visits(spread, part: int, parts: int):
    """Visits of the trie's phrases in the texts of one task, many phrases to a row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, total = spread.value, 0
        for text in _texts(batches):
            starts = np.flatnonzero((text[:-1] != 0) & (text[1:] != 0))
            if parts > 1:
                starts = starts[_part_of(text[starts], text[starts + 1], parts) == part]
            total = total + trie.count(text, starts)
        if isinstance(total, np.ndarray):
            n = total[trie.states]
            firsts = range(0, len(n), COUNTED_TOGETHER)
            counts = [n[first : first + COUNTED_TOGETHER].tobytes() for first in firsts]
            yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(counts, pa.binary())], ["first", "counts"])

    return count


def _summed(spread):
    """The trie's phrases with the sum of all tasks' visits."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, counts in zip(batch["first"].to_pylist(), batch["counts"]):
                n = np.frombuffer(counts.as_buffer(), np.int64)
                totals[first] = totals[first] + n if first in totals else n
        for first, n in totals.items():
            yield pa.RecordBatch.from_arrays([_as_lists(spread.value.phrases[first : first + len(n)]), pa.array(n)], ["words", "a"])

    return add


def _phrase_counts(texts: DataFrame, candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Each candidate with the number of places where the texts have it."""
    spark = texts.sparkSession
    parts = -(-candidates.count() // TRIE_PHRASES)
    dealt = scratch.table(candidates.mapInArrow(_with_part(parts), "words array<long>, part long")) if parts > 1 else candidates
    out = spark.createDataFrame([], "words array<long>, a long")
    for part in range(parts):
        words = (dealt.filter(F.col("part") == part) if parts > 1 else dealt).select("words").toArrow()["words"].combine_chunks()
        phrases = np.zeros((len(words), LONGEST_PHRASE), np.uint64)
        sizes = words.value_lengths().to_numpy()
        phrases[np.arange(LONGEST_PHRASE) < sizes[:, None]] = words.flatten().to_numpy().view(np.uint64)
        trie = spark.sparkContext.broadcast(PhraseTrie(phrases))
        visits = texts.mapInArrow(_visits(trie, part, parts), "first long, counts binary").repartition("first")
        out = out.union(scratch.table(visits.mapInArrow(_summed(trie), "words array<long>, a long")))
        trie.destroy()
    return out


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, inside_percent: int = 80) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the ``most`` best phrases of each language of ``docs`` (text, lang).

    A-Z count as a-z. Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs. Phrases have two to four words and occur at least ``least`` times (``a``). Cut
    in two, a phrase scores ``2,000,000 * a / (l + r)``, rounded down, where ``l`` and ``r`` count its
    parts; its lowest-scoring cut counts (of equal ones the earliest). Phrases of which at least
    ``inside_percent`` % lie inside one longer phrase are dropped. ``n`` counts all words of the
    language. Equal scores are ordered by ``a``, highest first, then by phrase.

    A null lang counts as ``und``, a null text as empty. Words are told apart by 64-bit keys.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    blocks = scratch.table(docs.select("text", "lang").mapInArrow(_blocks, "text binary, words array<struct<key:long,lang:string,word:string,n:long>>"), BLOCKS_AT_ONCE)
    texts = blocks.select("text")
    vocabulary = scratch.table(blocks.select(F.inline("words")).groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))
    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    words = vocabulary.filter(F.col("n") >= least)

    pairs = scratch.table(texts.mapInArrow(_pairs, "w1 long, w2 long, n long").groupBy("w1", "w2").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).drop("n"))
    frequent = docs.sparkSession.sparkContext.broadcast(_pair_map(pairs))
    longer = texts.mapInArrow(_longer(frequent), "words array<long>, n long").groupBy("words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    candidates = scratch.table(pairs.select(F.array("w1", "w2").alias("words")).union(longer.select("words")))
    phrases = _phrase_counts(texts, candidates, scratch)

    # Every part of a frequent phrase is frequent, so all parts are among the counted words and phrases.
    counts = phrases.withColumn("lang", F.lit(None).cast("string")).union(words.select(F.array("key"), "n", "lang"))
    sized = phrases.withColumn("size", F.size("words"))
    cuts = sized.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumn("left", F.expr("slice(words, 1, cut)")).withColumn("right", F.expr("slice(words, cut + 1, size - cut)"))
    cuts = cuts.join(counts.select(F.col("words").alias("left"), F.col("a").alias("l"), "lang"), "left").join(
        counts.select(F.col("words").alias("right"), F.col("a").alias("r")), "right")
    wide = lambda name: F.col(name).cast("decimal(20,0)")
    score = F.expr(f"(cast(a as decimal(20,0)) * {SCORE_SCALE}) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.withColumn("score", score).groupBy("words").agg(
        F.max("a").alias("a"), F.max("lang").alias("lang"), F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = sized.filter("size > 2").select(F.col("a").alias("around"), F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> slice(words, i, k))))")).alias("words"))
    inner = inner.groupBy("words").agg(F.max("around").alias("around"))
    kept = scored.join(inner, "words", "left").filter(
        F.col("around").isNull() | (wide("around") * 100 < wide("a") * inside_percent))

    # Ties at the last rank stay until the phrases are spelled out, which orders them.
    place = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"))
    first = kept.withColumn("rank", F.rank().over(place)).filter(F.col("rank") <= most)
    first = scratch.table(first.select("lang", "words", "a", "best.l", "best.r", "best.score"))
    spelled = first.select("words", F.posexplode("words").alias("place", "key")).join(words.select("key", "word"), "key").groupBy("words").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = first.join(spelled, "words").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
