"""Pack tokenized documents into fixed-capacity training sequences with little padding.

Documents are split into chunks only if they exceed the capacity. Chunks are hash-partitioned into groups of bounded
size, and each group is bin-packed independently with first-fit decreasing.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import (
    pack_binary_array,
    unpack_binary_array,
    bounded_slices,
    lengths_to_offsets,
    positions_in_runs,
)
from tellerhouse.llm.runtime import release_unused_memory, ship_library, sanitized_text
from tellerhouse.llm.tokenizer import Vocabulary, shared_encoder
from tellerhouse.operators.figures import compute_scalar

SEQUENCE_CAPACITY = 4096
END_OF_DOCUMENT_ID = 2
_TEXT_BYTES_PER_BATCH = 4 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and the item's offset in that bin."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within that bin. Items of equal size are placed in input order."""
    order = np.argsort(-sizes, kind="stable")
    tree = CapacityTree(len(sizes), capacity)
    placements = np.empty((len(sizes), 2), np.int64)
    placements[order] = np.reshape(
        [tree.place(size) for size in sizes[order].tolist()], (-1, 2)
    )
    return placements[:, 0], placements[:, 1]


def _tokenize_and_split(
    docs: pa.RecordBatch, vocabulary: Vocabulary, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids, offsets = shared_encoder(vocabulary).encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    chunk_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), chunk_counts)
    start = positions_in_runs(chunk_counts) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pack_binary_array(ids, lengths_to_offsets(length)),
        }
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset`` (contiguous from 0). Each group
    holds about ``group_bytes`` of text, regardless of corpus size.

    Null or empty text yields only ``end_id``, and a very long document is spread across many groups. Every row is
    packed, including duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"The vocabulary has no id {end_id}")
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    text_bytes = (
        compute_scalar(docs, F.sum(F.zeroifnull(F.octet_length("text")) + 1)) or 1
    )
    num_groups = math.ceil(text_bytes / group_bytes)
    id_type = vocabulary.id_type

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
            ):
                yield _tokenize_and_split(
                    batch[row_slice], vocabulary, end_id, capacity
                )
            release_unused_memory()

    def pack_group(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "ids")]
        )
        bins, offsets = first_fit_decreasing(chunks["length"].to_numpy(), capacity)
        content, byte_offsets = unpack_binary_array(chunks["ids"].combine_chunks())
        packed_columns = {
            "ids": pack_binary_array(
                content.view(id_type).astype("<u4"), byte_offsets // id_type.itemsize
            ),
            "sequence_id": bins * num_groups + chunks["group"].to_numpy(),
            "offset": offsets,
        }
        return pa.table(
            {name: chunks[name] for name in ("doc_id", "start", "length", "doc_tokens")}
            | packed_columns
        )

    # Hashing the partition id spreads even identical rows across groups, and is stable across task retries.
    chunk_hash = F.xxhash64(
        F.lit(seed), "doc_id", "start", "doc_tokens", F.spark_partition_id()
    )
    chunked = texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA).withColumn(
        "group", F.pmod(chunk_hash, F.lit(num_groups))
    )
    return chunked.groupBy("group").applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify each packed chunk's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into training sequences: ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    ``ids`` is padded to ``capacity``, unless the sequence length is already a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )
