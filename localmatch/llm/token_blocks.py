"""Storing a tokenised corpus as patched frame-of-reference blocks.

Ids are cut into blocks of 128. A block stores its minimum, the differences to
it packed at the bit width that fits 90 % of them, and the higher bits of the
rest in an exception list. The byte offset of every block is kept beside the
data, so a reader can unpack any block without those before it.

The corpus is in ascending id order. Spark writes one row per chunk of whole
documents, so the files live wherever Spark can write, and reading them is
parallel by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from localmatch.llm.encoding import TextEncoder
from localmatch.llm.textarrays import ranges, text_chunks
from localmatch.session import ship_package

WORDS_KEPT = 500_000  # blocks leave memory for a larger vocabulary of remembered words
BLOCK = 128
FITTING = 0.9
HEADER = 6  # minimum (4 bytes), bit width, number of exceptions
CHUNK_IDS = 1 << 16

FILE_SCHEMA = (
    "shard int, chunk int, n_ids long, data binary, block_starts array<int>, "
    "documents array<long>, lengths array<long>"
)


def _grid(starts: np.ndarray, width: int) -> np.ndarray:
    return starts[:, None] + np.arange(width)


def _rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Copies of ``width`` bytes from every start."""
    return np.lib.stride_tricks.sliding_window_view(data, width)[starts]


def _squeeze(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits (1 to 16) of blocks of values, without gaps.

    Eight values fill ``width`` bytes; they are put together in two 64-bit numbers.
    """
    bits = [np.uint64(n * width) for n in (1, 2, 4)]
    parts = (values & np.uint32((1 << width) - 1)).astype(np.uint64).reshape(len(values), -1, 8)
    for shift in bits[:2]:
        parts = parts[..., ::2] | parts[..., 1::2] << shift
    first, second = parts[..., 0], parts[..., 1]
    both = np.stack([first | second << bits[2], second >> (np.uint64(64) - bits[2])], axis=-1)
    return both.astype("<u8").view(np.uint8)[..., :width].reshape(len(values), -1)


def _spread(packed: np.ndarray, width: int) -> np.ndarray:
    """The values that ``_squeeze`` packed."""
    groups = packed.reshape(len(packed), -1, width)
    both = np.zeros((*groups.shape[:2], 16), dtype=np.uint8)
    both[..., :width] = groups
    both = both.view("<u8")
    half = np.uint64(4 * width)
    second = both[..., 0] >> half | both[..., 1] << (np.uint64(64) - half)
    halves = np.stack([both[..., 0], second], axis=-1)
    values = halves[..., None] >> (np.arange(4, dtype=np.uint64) * np.uint64(width))
    return (values.astype(np.uint32) & np.uint32((1 << width) - 1)).reshape(len(packed), -1)


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(data, byte offset of every block) of unsigned 32-bit ids."""
    if not len(ids):
        return b"", np.zeros(0, dtype=np.int32)
    count = -(-len(ids) // BLOCK)
    padded = np.full(count * BLOCK, ids[-1], dtype=np.uint32)
    padded[: len(ids)] = ids
    blocks = padded.reshape(count, BLOCK)
    low = blocks.min(axis=1)
    above = blocks - low[:, None]
    fitting = np.sort(above, axis=1)[:, int(FITTING * BLOCK)]
    widths = np.frexp(fitting.astype(np.float64))[1].astype(np.int64)
    largest = ((1 << widths) - 1).astype(np.uint32)
    row, place = np.nonzero(above > largest[:, None])
    exceptions = np.bincount(row, minlength=count)
    packed_bytes = widths * (BLOCK // 8)
    sizes = HEADER + packed_bytes + 5 * exceptions
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), dtype=np.uint8)
    out[_grid(starts, 4)] = low.astype("<u4").view(np.uint8).reshape(count, 4)
    out[starts + 4] = widths
    out[starts + 5] = exceptions
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        packed = _squeeze(above[chosen], min(width, 16))
        if width > 16:  # the upper halves follow the lower ones
            packed = np.hstack([packed, _squeeze(above[chosen] >> np.uint32(16), width - 16)])
        places = np.lib.stride_tricks.sliding_window_view(out, packed.shape[1], writeable=True)
        places[starts[chosen] + HEADER] = packed
    listed = starts + HEADER + packed_bytes
    out[ranges(listed, exceptions)] = place
    higher = (above[row, place] >> widths[row].astype(np.uint32)).astype("<u4")
    out[ranges(listed + exceptions, 4 * exceptions)] = higher.view(np.uint8)
    return out.tobytes(), starts.astype(np.int32)


def unpack(data: bytes, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of the blocks at ``starts``, ``n_ids`` of them."""
    raw, starts = np.frombuffer(data, dtype=np.uint8), starts.astype(np.int64)
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)
    low = _rows(raw, starts, 4).view("<u4")
    widths, exceptions = raw[starts + 4].astype(np.int64), raw[starts + 5].astype(np.int64)
    above = np.zeros((len(starts), BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        packed = _rows(raw, starts[chosen] + HEADER, width * BLOCK // 8)
        lower = min(width, 16)
        values = _spread(packed[:, : lower * BLOCK // 8], lower)
        if width > 16:
            values |= _spread(packed[:, lower * BLOCK // 8 :], width - 16) << np.uint32(16)
        above[chosen] = values
    listed = starts + HEADER + widths * (BLOCK // 8)
    row = np.repeat(np.arange(len(starts)), exceptions)
    place = raw[ranges(listed, exceptions)]
    higher = np.ascontiguousarray(raw[ranges(listed + exceptions, 4 * exceptions)]).view("<u4")
    above[row, place] |= higher << widths[row].astype(np.uint32)
    return (above + low).reshape(-1)[:n_ids]


def _encode_chunks(tokenizer_path: str, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.load(tokenizer_path, WORDS_KEPT)
        shard, chunk = TaskContext.get().partitionId(), 0
        held: list[bytes] = []
        documents: list[int] = []

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            data, starts = pack(ids)
            values = [shard, chunk, len(ids), data, starts, documents, [len(x) // 4 for x in held]]
            fields = ("shard", "chunk", "n_ids", "data", "block_starts", "documents", "lengths")
            types = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int32()))
            types += (pa.list_(pa.int64()), pa.list_(pa.int64()))
            arrays = [pa.array([v], t) for v, t in zip(values, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, fields)

        size = 0
        for batch in batches:
            for rows, _, _ in text_chunks(batch, "text"):
                texts = rows.column("text").fill_null("").to_pylist()
                for doc, ids in zip(rows.column("doc").to_pylist(), encoder.encode(texts), strict=True):
                    held.append(ids + end)
                    documents.append(doc)
                    size += len(held[-1]) // 4
                    if size >= CHUNK_IDS:
                        yield row()
                        chunk, size, held, documents = chunk + 1, 0, [], []
        if held:
            yield row()

    return run


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and write the ids in ascending id order to ``path``.

    ``end_id`` follows each document. Null texts are empty and leave the end id
    alone. Rows with a null id are left out; rows that repeat an id are stored
    one after the other. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    ordered = texts.filter("doc is not null").repartitionByRange("doc")
    chunks = ordered.sortWithinPartitions("doc", "text").mapInArrow(
        _encode_chunks(tokenizer_path, end_id), FILE_SCHEMA
    )
    chunks.write.mode("errorifexists").parquet(path)


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            ids = unpack(
                row["data"].as_py(), np.asarray(row["block_starts"].values), row["n_ids"].as_py()
            )
            lengths = np.asarray(row["lengths"].values)
            ends = np.cumsum(lengths)
            content = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(),
                len(lengths),
                [None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(ids.astype("<u4"))],
            )
            yield pa.record_batch(
                {
                    "doc_id": row["documents"].values,
                    "start": row["start"].as_py() + ends - lengths,
                    "n_tokens": lengths,
                    "ids": content.cast(pa.binary()),
                }
            )


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a written corpus: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit values, the end id included.
    """
    ship_package(spark)
    chunks = spark.read.parquet(path)
    # One row per written partition, so the running sum over shards is small.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    index = chunks.select(
        "shard", "chunk", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("inside")
    )
    index = index.join(shards, "shard").select(
        "shard", "chunk", (F.col("ahead") + F.col("inside")).alias("start")
    )
    return chunks.join(index, ["shard", "chunk"]).mapInArrow(
        _decode_chunks, "doc_id long, start long, n_tokens long, ids binary"
    )
