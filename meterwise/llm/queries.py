"""The corpus operators with production settings, over the tables of a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import embedding_links as embeddings
from meterwise.llm import exact_duplicates as exact
from meterwise.llm import collocations, language, licenses, mixing, packing, quality, secret_scan, top_scores, whitening
from meterwise.llm import near_duplicates as near
from meterwise.llm.scratch import Scratch
from meterwise.llm.token_files import read_token_files, write_token_files

#: Weights of the sources at the start and end of training, taken in turn; their means are 5, 2 and 1.
SCHEDULES = [(5.0, 5.0), (1.0, 3.0), (1.5, 0.5)]
END_ID = 2


def sql(name: str) -> str:
    """The SQL statement of what query ``name`` returns, where there is one."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding with its links at a cosine of 0.93 or more and the component they form."""
    return embeddings.embedding_links(_table(spark, data_dir, "embeddings"), 0.93)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the group of near duplicates it belongs to, at 85 % of shared shingles."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), 85)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays of all with the same text."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and when it is first used."""
    docs = _table(spark, data_dir, "documents")
    items = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), mixing.tie_break("doc_id", "text").alias("tie"))
    mixed = mixing.mix(items, SCHEDULES)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.get("uses", F.lit(0))["position"].alias("first_position"))


def vocabulary(path: str | None = None) -> str:
    """A vocabulary file: ``path``, or else the byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read the files back, and describe each document's ids."""
    path = Scratch(spark, "token-files").root
    write_token_files(_table(spark, data_dir, "documents"), path, vocabulary(tokenizer), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 512 to 8192 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), vocabulary(tokenizer))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that nothing is learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels of documents that are not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    good = labels.filter("quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
    # Labels grow with the corpus, so they are never broadcast, whatever their size.
    labelled = docs.filter(~held_out()).select("doc_id", "text").join(good.hint("merge"), "doc_id")
    scored = quality.score_quality(docs, quality.learn_quality(labelled))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.learn_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document, with coverage and span."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document: counts of the base kinds, their digest, and all spans."""
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kind: F.filter("spans", lambda s: s["kind"].isin(*kind))
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows with the highest inner product for every hundredth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_scores.top_scores(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the first four main components, with how well the fit whitens."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
