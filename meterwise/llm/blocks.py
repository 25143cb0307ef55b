"""Compare every two members of a group without gathering a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: str, key: str, weight: Column, most: int, scratch) -> DataFrame:
    """``members`` dealt to units (columns unit_a, unit_b) so that any two of a group meet in one.

    A group whose weights sum up to ``most`` or less is one unit. A larger one is dealt by a
    hash of ``key`` into blocks of about half that, and a unit is a pair of blocks. ``block``
    is the block of the row. What two members of the same block have in common shows in every
    unit that holds the block; ``first_unit`` marks one of them.
    """
    sizes = members.groupBy(group).agg(F.sum(weight).alias("_sum"))
    sizes = scratch.table(sizes.withColumn("_blocks", F.when(F.col("_sum") <= most, 1).otherwise(F.ceil(F.col("_sum") * 2 / most) + 1).cast("int")))
    own = F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.col("_blocks")).cast("int")
    other = F.explode(F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("_blocks") - 1), F.col("block"))))
    dealt = members.join(sizes, group).withColumn("block", own).withColumn("_other", other)
    return dealt.select(
        *members.columns, "block",
        F.least("block", "_other").alias("unit_a"), F.greatest("block", "_other").alias("unit_b"),
        (F.col("_other") == F.when(F.col("block") == 0, F.least(F.lit(1), F.col("_blocks") - 1)).otherwise(0)).alias("first_unit"),
    )
