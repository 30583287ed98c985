"""BPE encoding using a lookup table of the corpus's distinct words, and decoding using a token lookup table.

Texts are split on spaces and newlines, and each distinct word is encoded once. A small set of frequent words makes up
most of any text, so these are looked up in a broadcast table per batch and never exploded into rows. Rare words get
their ids from a shuffle join and are reinserted by position. Full texts are never shuffled, only one compressed row of
ids per document.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerhouse.llm.arrays import (
    pack_binary_array,
    unpack_binary_array,
    bounded_slices,
    lengths_to_offsets,
)
from tellerhouse.llm.runtime import ship_library, store, sanitized_text
from tellerhouse.llm.tokenizer import Vocabulary
from tellerhouse.session import session_settings, get_shuffle_partitions
from tellerhouse.sources.scratch import delete_materialized

_BROADCAST_ENTRY_BYTES = 128
_BYTES_PER_SPLIT = 4 << 20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}
_IDS_PER_JOIN = 500_000
_LEVELS_PER_DOUBLING = 8
_TASKS_PER_PARTITION = 3


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the sanitized ``text`` and its keys. The ``variant`` hash distinguishes texts that share an id."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("variant"), sanitized_text().alias("text")
    )


def _key_schema(texts: DataFrame) -> StructType:
    return StructType(list(texts.drop("text").schema))


def _split_into_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield the keys, flattened words and per-text offsets for each chunk of texts. Empty words encode to no ids."""
    for batch in batches:
        for chunk in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_SPLIT
        ):
            words = pc.split_pattern(
                pc.replace_substring(batch["text"][chunk], "\n", " "), " "
            )
            yield batch[chunk].select(
                ["doc_id", "variant"]
            ), words.flatten(), words.offsets.to_numpy()
            # Python workers are reused across tasks and would otherwise retain hash table memory.
            pa.default_memory_pool().release_unused()


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and packed token ``ids``."""
    ship_library(docs.sparkSession)

    @F.arrow_udf("binary")
    def encode_words(words: pa.Array) -> pa.Array:
        return vocabulary.encode_words(words)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _split_into_words(batches):
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    counts = _select_keyed_texts(docs).mapInArrow(
        count_words, "word string, count long"
    )
    return (
        counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", encode_words("word"))
    )


def _is_frequent(word_table: DataFrame, word_budget: int) -> Column:
    """Build a predicate matching up to ``word_budget`` of the most frequent words within the entry size limit."""
    bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2("count"))
    is_short = F.octet_length("word") + F.octet_length("ids") <= _BROADCAST_ENTRY_BYTES
    for cutoff, num_words in sorted(
        word_table.filter(is_short).groupBy(bucket).count().collect(), reverse=True
    ):
        word_budget -= num_words
        if word_budget < 0:
            return is_short & (bucket > cutoff)
    return is_short


def _extract_rare_words(texts: DataFrame, frequent_words: Broadcast) -> DataFrame:
    """Return each occurrence of a ``word`` missing from the broadcast table, with its ``position`` in the text."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, words, offsets in _split_into_words(batches):
            word_idx = np.flatnonzero(
                ~pc.is_in(words, frequent_words.value["word"]).to_numpy(
                    zero_copy_only=False
                )
            )
            doc_idx = np.searchsorted(offsets, word_idx, side="right") - 1
            positions = keys.take(doc_idx).append_column(
                "position", pa.array(word_idx - offsets[doc_idx], pa.int32())
            )
            yield positions.append_column("word", words.take(word_idx))

    return texts.mapInArrow(
        extract_batches,
        _key_schema(texts).add("position", "integer").add("word", "string"),
    )


def _encode_frequent_words(
    texts: DataFrame, frequent_words: Broadcast, placeholder: bytes
) -> DataFrame:
    """Encode each text as a compressed ``outline``: frequent word ids in order, with a placeholder per rare word."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, words, text_offsets in _split_into_words(batches):
            word_ids = frequent_words.value["ids"].take(
                pc.index_in(words, frequent_words.value["word"])
            )
            data, offsets = unpack_binary_array(
                word_ids.fill_null(placeholder).combine_chunks()
            )
            compressed = [
                zlib.compress(ids, zlib.Z_BEST_SPEED)
                for ids in np.split(data, offsets[text_offsets[1:-1]])
            ]
            yield keys.append_column("outline", pa.array(compressed, pa.binary()))

    return texts.mapInArrow(encode_batches, _key_schema(texts).add("outline", "binary"))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_words: int = 500_000
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the tokenizer's output without added special tokens.

    At most ``broadcast_words`` entries of up to 128 bytes are broadcast; this limit never affects the result.
    Null, empty and blank texts produce no ids, and texts are never truncated. Each input row produces one output row,
    including duplicates and rows with a shared or null id. Other columns are ignored.
    """
    id_type = vocabulary.id_type
    placeholder = np.iinfo(id_type).max
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        word_table = store(build_word_table(docs, vocabulary))
    is_frequent = _is_frequent(word_table, broadcast_words)
    frequent = docs.sparkSession.sparkContext.broadcast(
        word_table.filter(is_frequent).select("word", "ids").toArrow().combine_chunks()
    )

    rare_words = _extract_rare_words(_select_keyed_texts(docs), frequent).join(
        word_table.filter(~is_frequent), "word"
    )
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        rare_ids = store(rare_words.select("doc_id", "variant", "position", "ids"))
    delete_materialized(word_table)
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    text_key = F.concat_ws(":", F.col("doc_id").cast("string"), "variant").alias(
        "text_key"
    )
    fill_values = store(
        rare_ids.groupBy("doc_id", "variant").agg(ordered_ids.alias("fills"))
    ).select(text_key, "fills")
    delete_materialized(rare_ids)

    @F.arrow_udf("array<int>")
    def merge_ids(outlines: pa.Array, fills: pa.Array) -> pa.Array:
        id_arrays = [np.zeros(0, id_type)]
        for outline, fill in zip(outlines, fills):
            ids, replacements = (
                np.frombuffer(zlib.decompress(outline.as_py()), id_type),
                fill.as_py() or [],
            )
            repeats = np.ones(len(ids), np.intp)
            repeats[ids == placeholder] = [
                len(packed) // id_type.itemsize for packed in replacements
            ]
            ids = np.repeat(ids, repeats)
            ids[ids == placeholder] = np.frombuffer(b"".join(replacements), id_type)
            id_arrays.append(ids)
        offsets = lengths_to_offsets([len(ids) for ids in id_arrays[1:]])
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(id_arrays).astype(np.int32)
        )

    partial_ids = _encode_frequent_words(
        _select_keyed_texts(docs), frequent, id_type.type(placeholder).tobytes()
    ).select("doc_id", text_key, "outline")
    # Compressed rows grow about 6x when decoded, and a task that queues over 32 MB for its Python worker can stall.
    partial_ids = partial_ids.repartition(
        _TASKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession), "text_key"
    )
    return partial_ids.join(fill_values, "text_key", "left").select(
        "doc_id", merge_ids("outline", "fills").alias("ids")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with a ``decoded`` column of space-separated tokens, including special tokens.

    This matches the output of a tokenizer with no decoder configured. Null and unknown ids are skipped, and a null or
    empty list gives an empty string. All rows and other columns are preserved. Only the vocabulary is broadcast.
    """
    if vocabulary.tokenizer.decoder is not None:
        raise ValueError(
            "Only tokenizers without a decoder of their own can be decoded piece by piece"
        )
    spark = encoded.sparkSession
    ship_library(spark)
    id_to_token = {
        token_id: f" {token}"
        for token, token_id in vocabulary.tokenizer.get_vocab().items()
    }
    unk_id = vocabulary.size
    tokens = spark.sparkContext.broadcast(
        pa.array([id_to_token.get(token_id, "") for token_id in range(unk_id + 1)])
    )

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = [pa.array([], pa.binary())]
        for chunk in bounded_slices(lengths, _IDS_PER_JOIN):
            ids = (
                id_lists[chunk].flatten().cast(pa.int64()).fill_null(unk_id).to_numpy()
            )
            data, offsets = unpack_binary_array(
                tokens.value.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
            )
            texts.append(
                pack_binary_array(data, offsets[lengths_to_offsets(lengths[chunk])])
            )
        return pc.binary_replace_slice(pa.concat_arrays(texts), 0, 1, b"").cast(
            pa.string()
        )

    return encoded.drop("decoded").withColumn("decoded", decode_ids("ids")).drop("ids")
