"""Packing documents into training sequences of balanced cost.

Training cost grows with the tokens of a piece and, through attention, with
their square. Pieces are assigned in descending order of that cost to the
sequence with the lowest cost so far that has room. Only what fits nowhere
whole is cut, to fill the room that is left.

Packing works on groups of documents as tasks read them: a group has about a
thousand sequences, enough to balance, so nothing is shuffled and memory is
bounded. Each group fills its sequences to the last token: the remainder goes
into shorter sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localmatch.llm.encoding import TextEncoder
from localmatch.llm.textarrays import text_chunks
from localmatch.session import ship_package

GROUP_SEQUENCES = 1000
SEQUENCES_PER_TASK = 1 << 33

PIECE_SCHEMA = (
    "doc long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def piece_cost(length: int, attention: float) -> float:
    return length + attention * length * length


def assign_pieces(
    lengths: list[int], capacity: int = 4096, attention: float = 1 / 4096
) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece.

    Sequences have ``capacity`` tokens, but for a remainder that is split into
    powers of two. No sequence has a gap or padding.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    full, rest = divmod(sum(lengths), capacity)
    room = [capacity] * full + [1 << b for b in range(rest.bit_length()) if rest >> b & 1]
    filled = [0] * len(room)
    cost = [0.0] * len(room)

    def put(doc: int, start: int, length: int, sequence: int) -> None:
        pieces.append((doc, start, length, sequence, filled[sequence]))
        filled[sequence] += length
        cost[sequence] += piece_cost(length, attention)

    used = 0
    ends = []
    for doc, length in enumerate(lengths):
        whole = length // capacity
        for k in range(whole):
            put(doc, k * capacity, capacity, used)
            used += 1
        if length % capacity:
            ends.append((length % capacity, whole * capacity, doc))
    ends.sort(key=lambda end: (-end[0], end[2]))
    heap = [(0.0, sequence) for sequence in range(used, len(room))]
    # Sequences without room for the present length, most room first. Lengths only
    # fall, so each comes back once its room is enough.
    aside: list[tuple[int, int]] = []
    waiting = []
    for length, start, doc in ends:
        while aside and -aside[0][0] >= length:
            sequence = heapq.heappop(aside)[1]
            heapq.heappush(heap, (cost[sequence], sequence))
        while heap and room[heap[0][1]] - filled[heap[0][1]] < length:
            sequence = heapq.heappop(heap)[1]
            heapq.heappush(aside, (filled[sequence] - room[sequence], sequence))
        if heap:
            sequence = heap[0][1]
            put(doc, start, length, sequence)
            if filled[sequence] < room[sequence]:
                heapq.heapreplace(heap, (cost[sequence], sequence))
            else:
                heapq.heappop(heap)
        else:
            waiting.append((length, start, doc))
    heap += [(cost[sequence], sequence) for _, sequence in aside]
    heapq.heapify(heap)
    for length, start, doc in waiting:
        while length:
            sequence = heap[0][1]
            part = min(length, room[sequence] - filled[sequence])
            put(doc, start, part, sequence)
            start, length = start + part, length - part
            if filled[sequence] < room[sequence]:
                heapq.heapreplace(heap, (cost[sequence], sequence))
            else:
                heapq.heappop(heap)
    return pieces


def _pack(tokenizer_path: str, end_id: int, capacity: int, attention: float):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.load(tokenizer_path)
        first = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        held: list[bytes] = []
        documents: list[int | None] = []

        def packed() -> pa.RecordBatch:
            lengths = [len(ids) // 4 for ids in held]
            pieces = assign_pieces(lengths, capacity, attention)
            doc, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
            ids = [held[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
            return pa.record_batch(
                {
                    "doc": pa.array(documents, pa.int64()).take(pa.array(doc)),
                    "start": start,
                    "length": length,
                    "ids": pa.array(ids, pa.binary()),
                    "doc_tokens": np.array(lengths)[doc],
                    "sequence_id": first + sequence,
                    "offset": offset,
                }
            )

        size = 0
        for batch in batches:
            for rows, _, _ in text_chunks(batch, "text"):
                texts = rows.column("text").fill_null("").to_pylist()
                held += [ids + end for ids in encoder.encode(texts)]
                documents += rows.column("doc").to_pylist()
                size = sum(map(len, held)) // 4
                if size >= GROUP_SEQUENCES * capacity:
                    out = packed()
                    first += int(np.asarray(out.column("sequence_id")).max()) - first + 1
                    held, documents, size = [], [], 0
                    yield out
        if held:
            yield packed()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    attention: float = 1 / 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``capacity`` tokens.

    Returns per piece: ``id_col``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. ``end_id`` follows every document, so null
    and empty texts are one token long. Every row is packed, also rows that
    repeat an id or have none. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        _pack(tokenizer_path, end_id, capacity, attention), PIECE_SCHEMA
    ).withColumnRenamed("doc", id_col)
