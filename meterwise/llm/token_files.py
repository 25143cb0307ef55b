"""Token ids of a corpus as compressed binary files, with patched frame-of-reference blocks.

A token store is a folder with two Parquet tables. A row of ``segments`` holds the ids of some
consecutive documents, cut into blocks of 128. Each block stores its least id, the differences
to it in as many bits as most of them need, and the few larger differences (exceptions) apart
with their places. Every segment has an index of where its blocks start. ``starts`` says how
many ids of the corpus come before each segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.tokens import encoder_for
from meterwise.llm.words import slices

BLOCK = 128
#: Share of a block's values that its bit width must hold.
PERCENTILE = 0.9
#: A segment is closed when it has this many ids.
SEGMENT_IDS = 1 << 20
#: Word pieces whose ids a process remembers while it writes: more memory, less time.
REMEMBERED = 1_000_000
#: Text bytes encoded at a time. Each different word piece in them is looked up once.
ENCODED_BYTES = 8 << 20

SEGMENTS = (
    "part int, place int, doc_ids array<long>, doc_sizes array<long>, n_ids long, least binary, widths binary, "
    "block_starts binary, packed binary, exception_blocks binary, exception_places binary, exception_values binary"
)


def _lanes(width: int) -> list[tuple[int, int, int]]:
    """For each of 64 values: its 64-bit word, its first bit there, and the bits left for the next word."""
    return [(i * width // 64, i * width % 64, max(0, i * width % 64 + width - 64)) for i in range(64)]


def pack_blocks(ids: np.ndarray, percentile: float = PERCENTILE) -> dict[str, bytes]:
    """The parts of a segment that hold ``ids`` (unsigned 32-bit)."""
    count = -(-len(ids) // BLOCK)
    values = np.zeros(count * BLOCK, np.uint32)
    values[: len(ids)] = ids
    values[len(ids) :] = ids[-1:] if len(ids) else 0
    values = values.reshape(count, BLOCK)
    least = values.min(axis=1) if count else np.zeros(0, np.uint32)
    values -= least[:, None]
    if not values.size or values.max() < 1 << 16:
        values = values.astype(np.uint16)  # half the memory to go through
    rank = int(np.ceil(percentile * BLOCK)) - 1
    held = np.partition(values, rank, axis=1)[:, rank]
    widths = np.ceil(np.log2(held.astype(np.float64) + 1)).astype(np.uint8)
    large = values > ((1 << widths.astype(np.uint64)) - np.uint64(1)).astype(values.dtype)[:, None]
    blocks, places = np.nonzero(large)
    exceptions = values[large].astype("<u4")
    values[large] = 0
    starts = np.concatenate(([0], np.cumsum(2 * widths.astype(np.int64)))).astype("<u4")
    packed = np.zeros(int(starts[-1]), "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        lanes, words = values[chosen].astype(np.uint64).reshape(len(chosen), 2, 64), np.zeros((len(chosen), 2, width), np.uint64)
        for i, (word, bit, over) in enumerate(_lanes(width)):
            words[:, :, word] |= lanes[:, :, i] << np.uint64(bit)
            if over:
                words[:, :, word + 1] |= lanes[:, :, i] >> np.uint64(width - over)
        packed[starts[chosen].astype(np.int64)[:, None] + np.arange(2 * width)] = words.reshape(len(chosen), -1)
    return {
        "least": least.astype("<u4").tobytes(), "widths": widths.tobytes(), "block_starts": starts.tobytes(), "packed": packed.tobytes(),
        "exception_blocks": blocks.astype("<u4").tobytes(), "exception_places": places.astype(np.uint8).tobytes(), "exception_values": exceptions.tobytes(),
    }


def unpack_blocks(parts: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The ids that ``pack_blocks`` was given."""
    widths, starts = np.frombuffer(parts["widths"], np.uint8), np.frombuffer(parts["block_starts"], "<u4").astype(np.int64)
    packed, values = np.frombuffer(parts["packed"], "<u8"), np.zeros((len(widths), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        words = packed[starts[chosen][:, None] + np.arange(2 * width)].reshape(len(chosen), 2, width)
        lanes, mask = np.zeros((len(chosen), 2, 64), np.uint64), np.uint64((1 << width) - 1)
        for i, (word, bit, over) in enumerate(_lanes(width)):
            lanes[:, :, i] = words[:, :, word] >> np.uint64(bit)
            if over:
                lanes[:, :, i] |= words[:, :, word + 1] << np.uint64(width - over)
        values[chosen] = (lanes & mask).reshape(len(chosen), BLOCK)
    blocks, places = np.frombuffer(parts["exception_blocks"], "<u4"), np.frombuffer(parts["exception_places"], np.uint8)
    values[blocks, places] = np.frombuffer(parts["exception_values"], "<u4")
    values += np.frombuffer(parts["least"], "<u4").astype(np.uint64)[:, None]
    return values.ravel()[:n_ids].astype("<u4")


def _segments(tokenizer: str, end_id: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, place = encoder_for(tokenizer, REMEMBERED), np.array([end_id], "<u4").tobytes(), 0
        part = TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        held: list[bytes] = []

        def close() -> pa.RecordBatch:
            sizes = [len(x) // 4 for x in held]
            row = {"part": part, "place": place, "doc_ids": list(doc_ids), "doc_sizes": sizes, "n_ids": sum(sizes)}
            schema = pa.schema([("part", pa.int32()), ("place", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())), ("n_ids", pa.int64())]
                               + [(x.split()[0], pa.binary()) for x in SEGMENTS.split(", ")[5:]])
            return pa.RecordBatch.from_pylist([row | pack_blocks(np.frombuffer(b"".join(held), "<u4"))], schema)

        waiting = 0
        for batch in batches:
            for start, texts in slices(batch["text"], ENCODED_BYTES):
                for doc_id, ids in zip(batch["doc_id"].slice(start, len(texts)).to_pylist(), encoder.encode([x or "" for x in texts.to_pylist()])):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    waiting += len(ids) // 4 + 1
                    if waiting >= SEGMENT_IDS:
                        yield close()
                        doc_ids, held, waiting, place = [], [], 0, place + 1
        if held:
            yield close()

    return make


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) with the vocabulary file ``tokenizer`` into a new store at ``path``.

    Documents are stored in ascending order of doc_id (null first; equal ids in an order that
    their texts fix), each followed by ``end_id``. Null and empty texts have the end id only.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(_segments(tokenizer, end_id), SEGMENTS).write.parquet(f"{path}/segments")

    sizes = docs.sparkSession.read.schema(SEGMENTS).parquet(f"{path}/segments").select("part", "place", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("place")) - F.col("n_ids")
    sizes.withColumn("within", within).join(parts, "part").select("part", "place", (F.col("before") + F.col("within")).alias("start")).write.parquet(f"{path}/starts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids before it), n_tokens, ids (little-endian unsigned 32-bit)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (row,) = batch.slice(i, 1).to_pylist()
                ids = unpack_blocks(row, row["n_ids"])
                ends = np.cumsum(row["doc_sizes"], dtype=np.int64)
                starts = ends - row["doc_sizes"]
                held = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate(([0], ends * 4))), pa.py_buffer(ids)])
                for at in range(0, len(ends), 1000):
                    some = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][some], pa.int64()), pa.array(starts[some] + row["start"]), pa.array(ends[some] - starts[some]),
                        held[some].cast(pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    starts = spark.read.schema("part int, place int, start long").parquet(f"{path}/starts")
    return segments.join(starts, ["part", "place"]).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
