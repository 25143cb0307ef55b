"""Exact duplicates by splitting texts on successive bytes, as a most-significant-digit radix sort does.

All documents start as one group. Each round splits every group by its texts' next bytes, and a
group that is left with one document, or whose texts have ended, is done. Few texts share a
long beginning without being copies, so the first digits are short and later ones ever longer:
a text of n bytes takes about log(n) rounds. Texts are compared byte by byte, with no digest.
Rows of a large group are dealt over many tasks before they learn what became of their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.scratch import Scratch

WHITESPACE = " \t\n\x0b\x0c\r"
#: Bytes of the first digit, and how many times as long each next digit is.
FIRST_DIGIT, GROWTH = 32, 16
#: A group with more rows than this, and than this share of all rows, is dealt over several tasks.
PIECE_ROWS, PIECES = 1000, 4096


def squeezed(text: Column) -> Column:
    """The text without white space, in UTF-8; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITESPACE, "").cast("binary")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256, text_hash of every row of ``docs`` (doc_id, text).

    Texts are equal if they are the same without white space (space, 9 to 13). Of equal texts
    the one with the most code points stays, then the one with the smallest doc_id: ``keep_id``
    is that document, and ``kept`` marks it. Null texts count as empty, and empty texts are equal.

    Null ids come last among equals. Where doc_ids repeat, a hash of the original text decides,
    and a row that repeats both id and text of the one that stays is marked kept as well. No
    rows give no rows; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    text, rest = F.coalesce(F.col("text").cast("string"), F.lit("")), squeezed(F.col("text"))
    active = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.length(text).alias("n_points"), F.unhex(F.sha2(rest, 256)).alias("sha"), F.lit(0).cast("long").alias("part"), rest.alias("rest"))
    done, width = [], FIRST_DIGIT
    while not done or not active.isEmpty():
        digit = F.substring("rest", 1, width)
        ended = F.length("digit") < width
        # There are at most PIECES groups of more than one piece, however large the corpus is.
        pieces = F.ceil(F.col("group_size") / max(PIECE_ROWS, active.count() / PIECES)).cast("int")
        best = F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull(), "doc_id", "text_hash"))
        parts = active.groupBy("part", digit.alias("digit")).agg(F.count("*").alias("group_size"), best.alias("best")).filter("group_size > 1")
        # The number of a part is drawn once and stored, so a repeated task can't change it.
        parts = scratch.table(parts.select("part", "digit", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.text_hash").alias("keep_hash"), ended.alias("ended"), pieces.alias("pieces"), F.monotonically_increasing_id().alias("next")))
        # How many parts go on follows the corpus, so they are never broadcast, whatever their size.
        place = F.xxhash64("part", "digit").alias("place")
        large = parts.filter("pieces > 1").groupBy(place).agg(F.max("pieces").alias("most"))
        dealt = active.withColumn("digit", digit).withColumn("place", place).join(F.broadcast(large), "place", "left")
        dealt = dealt.withColumn("piece", F.pmod(F.xxhash64("doc_id", "text_hash"), F.coalesce("most", F.lit(1))).cast("int"))
        # Two groups may share a place: each then has a copy for every piece of the larger one.
        copies = parts.withColumn("place", place).join(F.broadcast(large), "place", "left")
        copies = copies.withColumn("piece", F.explode(F.sequence(F.lit(0), F.coalesce("most", F.lit(1)) - 1))).drop("place", "most")
        split = dealt.join(copies.hint("merge"), ["part", "digit", "piece"], "left")
        goes_on = F.col("next").isNotNull() & ~F.col("ended")
        split = scratch.table(split.select(
            "doc_id", "text_hash", "n_points", "sha",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.when(F.col("next").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("keep_hash", "text_hash").alias("keep_hash"),
            F.when(goes_on, F.col("next")).alias("part"),
            F.when(goes_on, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
        ))
        done.append(split.filter("part is null").select("doc_id", "text_hash", "keep_id", "keep_hash", "group_size", "sha"))
        active = split.filter("part is not null").select("doc_id", "text_hash", "n_points", "sha", "part", "rest")
        width *= GROWTH
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id and text_hash = keep_hash").alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"), "text_hash")
