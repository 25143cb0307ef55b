"""From raw documents to training sequences, in five stages.

Each stage reads the documents that the one before it kept, and its result is written before the
next begins, so a failed stage can run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.exact_duplicates import exact_duplicates
from meterwise.llm.language import UNKNOWN, identify_languages, learn_languages
from meterwise.llm.mixing import mixed_documents
from meterwise.llm.near_duplicates import near_duplicates
from meterwise.llm.packing import pack_documents
from meterwise.llm.queries import SCHEDULES, vocabulary
from meterwise.llm.scratch import Scratch


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing ``lang`` is filled in.

    If no document has a language to learn from, all that have a letter stay as they are.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")
    found = identify_languages(docs.select(rest, "text"), model, ("rest", "text")).filter(F.col("lang_pred") != UNKNOWN)
    special = {"text": F.col("text"), "lang": F.coalesce("rest.lang", "lang_pred")}
    return found.select(*[special.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judged`` (doc_id, text_hash, kept) drops."""
    # Whole rows are one column here, so no name of theirs can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    dropped = judged.filter("not kept").select("doc_id", "text_hash").distinct()
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return rows.join(dropped, same, "left_anti").select(*[F.col(f"row.`{c}`") for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    judged = Scratch(spark, "copies").table(exact_duplicates(docs))
    left = _without(docs, judged)
    # Rows that repeat both id and text are all marked kept; of those, too, one stays.
    again = judged.filter("kept and doc_id is not null").groupBy("doc_id", "text_hash").count().filter("count > 1").select("doc_id").distinct()
    nameless = judged.filter("kept and doc_id is null").limit(1)
    if again.isEmpty() and nameless.isEmpty():
        return left
    repeated = F.col("doc_id").isNull()
    once = left.join(again, "doc_id", "left_anti").filter(~repeated)
    return once.union(left.join(again, "doc_id", "left_semi").union(left.filter(repeated)).dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, Scratch(spark, "near-copies").table(near_duplicates(docs)))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's weight asks for."""
    return mixed_documents(docs, SCHEDULES)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences, numbered in training order.

    The order is that of the files and rows of ``docs``, which a reader doesn't keep by itself.
    """
    name = F.col("_metadata.file_name")
    number = lambda pattern: F.regexp_extract(name, pattern, 1).try_cast("long")
    place = F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"), F.col("_metadata.row_index").alias("row"))
    return pack_documents(docs.select("doc_id", "text", place.alias("place")), vocabulary())


STAGES = [
    ("language", language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    scratch, docs = Scratch(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.table(stage(spark, docs, data_dir))
    return docs
