"""Formatting conversations as token sequences with a loss mask.

The template of a turn is ``[INST]role[/INST]text</s>``, and ``<s>`` opens a
conversation. The four control strings have reserved ids above the vocabulary.
Role and text are encoded on their own and the reserved ids spliced between
them, so no merge ever crosses a border. The loss mask is 1 on the text of
assistant turns: +1 where such a text starts, -1 where it ends, summed up.

A control string inside a text would look like the template once the ids are
turned back into text, so it gets a backslash after its first character, and so
does a string that is escaped already. Unescaping takes exactly one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from localmatch.session import ship_package

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
OPEN, END_TURN, ROLE, END_ROLE = range(4)
ESCAPED = re.compile(r"([<\[])\\(\\*(?:/?s>|/?INST\]))")
PLAIN = re.compile(r"([<\[])(\\*(?:/?s>|/?INST\]))")

FORMAT_SCHEMA = "conv_id long, ids array<int>, loss array<int>"
TURN_SCHEMA = (
    "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted string"
)


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings are ordinary text here
    return tokenizer


def assemble(segments: list[np.ndarray], learn: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Joined ids and the loss mask, which covers the segments in ``learn``."""
    ends = np.cumsum([len(s) for s in segments])
    edges = np.zeros(int(ends[-1]) + 1, dtype=np.int32)
    chosen = np.array(learn)
    np.add.at(edges, (ends - [len(s) for s in segments])[chosen], 1)
    np.add.at(edges, ends[chosen], -1)
    return np.concatenate(segments), np.cumsum(edges[:-1])


def _format(tokenizer_path: str, learned_role: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        base = tokenizer.get_vocab_size()
        control = [np.array([base + i]) for i in range(len(CONTROL))]

        def row(conv_id: int, segments: list[np.ndarray], learn: list[bool]) -> pa.RecordBatch:
            ids, loss = assemble(segments, learn)
            arrays = [pa.array([conv_id], pa.int64())]
            arrays += [pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in (ids, loss)]
            return pa.RecordBatch.from_arrays(arrays, ["conv_id", "ids", "loss"])

        current, segments, learn = None, [], []
        for batch in batches:
            roles, texts = (batch.column(c).fill_null("").to_pylist() for c in ("role", "text"))
            encoded = tokenizer.encode_batch_fast(
                [escape(x) for x in roles + texts], add_special_tokens=False
            )
            encoded = [np.array(e.ids, dtype=np.int64) for e in encoded]
            for i, conv_id in enumerate(batch.column("conv_id").to_pylist()):
                if conv_id != current:
                    if segments:
                        yield row(current, segments, learn)
                    current, segments, learn = conv_id, [control[OPEN]], [False]
                segments += [control[ROLE], encoded[i], control[END_ROLE]]
                segments += [encoded[len(roles) + i], control[END_TURN]]
                learn += [False, False, False, roles[i] == learned_role, False]
        if segments:
            yield row(current, segments, learn)

    return run


def format_conversations(
    conversations: DataFrame, tokenizer_path: str, learned_role: str = "assistant"
) -> DataFrame:
    """One training record per conversation: conv_id, ids, loss (0 or 1 for each id).

    Takes conv_id, turn, role and text; turns go by ``turn``, ties by role and
    text. Null roles and texts are empty; rows with a null conv_id are left out.
    Other columns are not read. Rows are sorted, not gathered: a task holds one
    conversation at a time. The tokenizer must be a lossless byte-level one.
    """
    ship_package(conversations.sparkSession)
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    ordered = turns.filter("conv_id is not null").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_format(tokenizer_path, learned_role), FORMAT_SCHEMA)


def _read(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        base = tokenizer.get_vocab_size()
        decode = lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        for batch in batches:
            out = []
            for conv_id, ids, loss in zip(
                batch.column("conv_id").to_pylist(), batch.column("ids"), batch.column("loss"), strict=True
            ):
                ids, loss = np.asarray(ids.values), np.asarray(loss.values)
                borders = np.flatnonzero(ids >= base)
                texts = [decode(s[s < base]) for s in np.split(ids, borders)[1:]]
                kinds = ids[borders] - base
                turns, learned = [], []
                for i in np.flatnonzero(kinds == ROLE):
                    turns.append({"role": unescape(texts[i]), "text": unescape(texts[i + 1])})
                # Masked ids are read as they stand, one run of ones at a time.
                edges = np.flatnonzero(np.diff(loss, prepend=0, append=0))
                for start, end in edges.reshape(-1, 2):
                    learned.append(unescape(decode(ids[start:end])))
                whole = "".join(CONTROL[k] + t for k, t in zip(kinds, texts, strict=True))
                out.append(
                    {"conv_id": conv_id, "turns": turns, "loss_text": "".join(learned), "formatted": whole}
                )
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            kinds = {"conv_id": pa.int64(), "turns": pa.list_(turn)}
            kinds |= {"loss_text": pa.string(), "formatted": pa.string()}
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(list(kinds.items())))

    return run


def read_formatted(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What formatted records say: turns, the text under the loss mask, the whole text.

    Turns and the masked text are unescaped; ``formatted`` is the text as a model
    would see it, with control strings and escapes.
    """
    ship_package(formatted.sparkSession)
    return formatted.mapInArrow(_read(tokenizer_path), TURN_SCHEMA)
