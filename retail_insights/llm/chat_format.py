"""Turn conversations into token sequences with a loss mask.

A turn reads ``<|turn|>role<|text|>text<|end|>``. The three markers are reserved ids above the
vocabulary, spliced between the separately encoded segments, so no text can forge one. So that the
written form is safe as well, control strings occurring in a role or text are broken up by a
backslash after their first character, and backslashes are doubled; ``unescape`` undoes both.

The loss mask covers exactly the text tokens of assistant turns. It is the prefix sum of +1 where
such a text starts and -1 where it ends.

The result has one row per turn, in order, so that a conversation of any length is never held in
one piece. Turns are encoded before they are shuffled to their conversation.

Odd rows: null roles and texts are empty. Turns are ordered by turn number (null first), then role
and text, and repeated rows are all kept. Rows with a null conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_insights.llm.byte_bpe import VOCABULARY, ByteBpe, vocabulary
from retail_insights.llm.tables import slices, tokenizer_path

MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# Control strings of common chat templates and vocabularies, which texts must not smuggle in
CONTROL_STRINGS = (
    *MARKERS,
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|startoftext|>",
    "<|endoftext|>",
)
_CONTROL = re.compile("|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS))
_ESCAPED = re.compile(r"\\(\\?)")


def escape(text: str) -> str:
    """``text`` without any control string; reversible."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def reserved_ids(bpe: ByteBpe) -> tuple[int, int, int]:
    """Ids of the turn, text and end markers: the first three above the vocabulary."""
    first = max(bpe.token_bytes) + 1
    return first, first + 1, first + 2


def format_turns(df: DataFrame, tokenizer_dir: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """Each turn of ``conv_id, turn, role, text`` rows as tokens.

    Returns ``conv_id``, ``position`` (from 0), ``start`` (tokens of the conversation before it),
    ``ids`` and ``loss_mask``, an array of 0 and 1 as long as ``ids``.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(tokenizer_path(name, tokenizer_dir))
        turn, text_follows, end = (np.array([i], np.int32) for i in reserved_ids(bpe))
        for batch in slices(batches):
            pieces, sizes, changes = [], [], [(0, 0)]
            at = 0
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                head, body = (np.frombuffer(bpe.encode(escape(s)), np.int32) for s in (role, text))
                pieces += [turn, head, text_follows, body, end]
                if role == "assistant":
                    begin = at + len(head) + 2
                    changes += [(begin, 1), (begin + len(body), -1)]
                sizes.append(len(head) + len(body) + 3)
                at += sizes[-1]
            steps = np.zeros(at + 1, np.int8)
            places, signs = zip(*changes)
            np.add.at(steps, list(places), list(signs))
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pieces) if pieces else np.empty(0, np.int32)))
            mask = pa.ListArray.from_arrays(ends, pa.array(steps.cumsum(dtype=np.int8)[:-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, mask], ["conv_id", "turn", "role", "text", "ids", "loss_mask"])

    rows = df.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    schema = "conv_id long, turn long, role string, text string, ids array<int>, loss_mask array<tinyint>"
    encoded = rows.mapInArrow(encode, schema).withColumn("digest", F.xxhash64("text")).drop("text")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest", "ids")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return encoded.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("position"),
        F.coalesce(F.sum(F.size("ids").cast("long")).over(before), F.lit(0)).alias("start"),
        "ids",
        "loss_mask",
    )


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Returns the number of turns, a digest of role and text of every turn, length and digest of the
    text under the loss mask, and the length of the written form. Turns stream by in order, so only
    one is held at a time.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(tokenizer_path(name, tokenizer_dir))
        first_marker = min(reserved_ids(bpe))
        current, done = None, []

        def close() -> None:
            if current:
                conv, n, turns_hash, loss_chars, loss_hash, chars = current
                done.append((conv, n, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars))

        def flush() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = list(zip(*done)) or [()] * 6
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in slices(batches):
            for conv, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "ids", "loss_mask"))):
                conv, ids, mask = conv.as_py(), ids.values.to_numpy(), mask.values.to_numpy().astype(bool)
                if current is None or conv != current[0]:
                    close()
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                _, middle, end = np.flatnonzero(ids >= first_marker)
                written = [bpe.decode(ids[a:b].tolist()) for a, b in ((1, middle), (middle + 1, end))]
                loss = unescape(bpe.decode(ids[mask].tolist()))
                current[1] += 1
                current[2].update("".join(unescape(s) + "\n" for s in written).encode())
                current[3] += len(loss)
                current[4].update(loss.encode())
                current[5] += sum(map(len, (*written, *MARKERS)))
            yield flush()
        close()
        yield flush()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "ids", "loss_mask").mapInArrow(read, schema)
