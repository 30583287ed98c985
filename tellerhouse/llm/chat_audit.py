"""Compute digests of rendered chats to verify their turns and loss masks."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tellerhouse.llm.chat import ChatTemplate
from tellerhouse.llm.runtime import ship_library

_ROWS_PER_BATCH = 1024
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.read_turns(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row of digests per conversation in the output of :func:`~tellerhouse.llm.chat.format_chats`.

    Digests use only the rendered text and spans. ``turns_sha256`` covers each turn's role and text, each followed by
    a newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so
    a conversation's parts are streamed through a single task, which holds at most one batch in memory.
    """
    ship_library(formatted.sparkSession)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digests = (
            _digest_conversation(*chat, template)
            for chat in groupby(parts, key=lambda part: part["conv_id"])
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)

    parts = formatted.select(
        F.col("conv_id").cast("long"), "part", "text", "loss_spans"
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(compute_digests, from_arrow_schema(_DIGEST_SCHEMA))
