"""Mix the documents of several sources to target weights, along a curriculum.

Every source has a weight that changes evenly from the start of training to its end. The
integral of the weight is the source's share of all words, and a source can't be repeated more
than a given number of times. A source's documents follow each other in a random but fixed
order, again from the start once all are used, until its share is met. The words before a
document say how much of the source's demand is met by then; the inverse of the weight's
integral turns that into the moment when the document is due. Weights are shares of what all
sources have at a moment, so the document's position in training, from 0 to 1, is the part of all
words that is due before.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: Rows of a source that are ordered and summed up in one group.
GROUP_ROWS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]], share: float, most: float) -> DataFrame:
    """source_key, source_size, target, the weights at start and end, and early, a row for each source.

    Sources in the order of their names (null last) take the ``schedules`` in turn. All targets
    make up ``share`` times the words of all sources; one that would exceed ``most`` times its
    source stops there, and the excess goes to the others by weight until none is above. ``early`` is the rate at which all sources together begin, 1 being their mean rate.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("source_key")) - 1
    at = lambda k: F.element_at(F.array(*[F.lit(float(s[k])) for s in schedules]), (turn % len(schedules) + 1).cast("int"))
    totals = totals.select("source_key", "source_size", at(0).alias("first_weight"), at(1).alias("last_weight"))
    totals = totals.withColumn("weight", (F.col("first_weight") + F.col("last_weight")) / 2).withColumn("cap", F.col("source_size") * float(most))
    # Sources reach their caps in the order of cap / weight. While the first k are at theirs, the
    # rest share what remains by weight; the right k is the first that puts no other above its cap.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    per_weight = (F.sum("source_size").over(everything) * float(share) - capped) / sharing
    level = F.max(F.when(F.col("per_weight") * F.col("weight") <= F.col("cap"), F.col("per_weight"))).over(everything)
    totals = totals.withColumn("per_weight", per_weight).withColumn("level", level)
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    totals = totals.withColumn("target", target)
    # Added up in a fixed order, so that the same rows give the same sum to the last bit.
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    early = F.sum(F.col("target") * F.col("first_weight") / F.col("weight")).over(whole) / F.nullif(F.sum("target").over(whole), F.lit(0.0))
    return totals.select("source_key", "source_size", "target", "first_weight", "last_weight", early.alias("early"))


def due_moment(met: Column, first: Column, last: Column) -> Column:
    """When a source has met the fraction ``met`` of its demand, if its weight goes from ``first`` to ``last``."""
    mean, slope = (first + last) / 2, (last - first) / 2
    # The demand met by time t is (first * t + slope * t * t) / mean.
    root = F.sqrt(F.greatest(first * first + 4 * slope * mean * met, F.lit(0.0)))
    return F.when(met <= 0, 0.0).otherwise(F.least(F.lit(1.0), 2 * mean * met / (first + root)))


def training_position(moment: Column, early: Column) -> Column:
    """The part of all words due before ``moment``, where ``early`` is the rate of all sources at the start.

    Every source's rate changes evenly and is 1 on average, and so does their sum, weighted by targets.
    """
    return F.least(F.lit(1.0), moment * (early + (1 - early) * moment))


def mix(items: DataFrame, schedules: Sequence[tuple[float, float]], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``items`` with source_size, target, taken, and for each use (at, position, words).

    ``items`` has the columns source, size (words) and tie (a number from the row's content that
    orders a source at random), and any others. ``uses`` lists when the document is used: the
    position in training and the words used, all of them but where the source's target is met
    midway. ``taken`` is their sum. The same rows always give the same mix. Null is a source of
    its own; documents without words are never used. No rows give no rows.
    """
    scratch = Scratch(items.sparkSession, "mixing")
    keyed = items.withColumn("source_key", F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name")))
    rows = keyed.count()
    bits = max(1, math.ceil(math.log2(max(rows, 1) / GROUP_ROWS + 1)))
    keyed = keyed.withColumn("stretch", F.shiftrightunsigned("tie", 64 - bits))
    sums = scratch.table(keyed.groupBy("source_key", "stretch").agg(F.sum("size").alias("size")))
    before = F.sum("size").over(Window.partitionBy("source_key").orderBy("stretch")) - F.col("size")
    targets = source_targets(sums, schedules, share, most)
    stretches = scratch.table(sums.select("source_key", "stretch", before.alias("before")).join(targets, "source_key"))

    inside = Window.partitionBy("source_key", "stretch").orderBy("tie", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = keyed.withColumn("inside", F.sum("size").over(inside) - F.col("size")).join(stretches, ["source_key", "stretch"])
    demand = F.round("target").cast("long")
    start = lambda k: F.col("before") + F.col("inside") + k * F.col("source_size")
    words = lambda k: F.greatest(F.lit(0), F.least("size", demand - start(k)))
    due = lambda k: due_moment(start(k) / F.col("target"), F.col("first_weight"), F.col("last_weight"))
    use = lambda k: F.struct(training_position(due(k), F.col("early")).alias("position"), words(k).alias("words"))
    uses = F.array(*[F.when(words(k) > 0, use(k)) for k in range(math.ceil(most))])
    placed = placed.withColumn("uses", F.filter(uses, lambda u: u.isNotNull()))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"])
    return placed.select(*items.columns, "source_size", "target", taken.alias("taken"), "uses")


def tie_break(*columns: str) -> Column:
    """A number that orders rows at random, the same for the same content."""
    return F.xxhash64(F.lit("mixing"), *columns)


def mixed_documents(docs: DataFrame, schedules: Sequence[tuple[float, float]], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents in training order, each as often as the mix uses it, with the columns of ``docs``.

    The use in which a source's target is met keeps its whole text, so no text is lost; the source
    exceeds its target by less than that document.
    """
    items = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"), tie_break("doc_id", "text").alias("tie"))
    used = mix(items, schedules, share, most).select("doc", "tie", F.explode("uses").alias("use"))
    used = used.repartitionByRange("use.position", "tie").sortWithinPartitions("use.position", "tie")
    return used.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
