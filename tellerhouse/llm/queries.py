"""Queries that run the corpus operators on a data directory, with production settings and compact output columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.llm import bpe
from tellerhouse.llm.embedding_dedup import find_embedding_groups
from tellerhouse.llm.language_id import identify_languages, train_language_model
from tellerhouse.llm.license_scan import scan_licenses
from tellerhouse.llm.license_templates import MENTIONS
from tellerhouse.llm.near_dedup import find_near_duplicate_groups
from tellerhouse.llm.packing import END_OF_DOCUMENT_ID, pack_documents, with_checksums
from tellerhouse.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tellerhouse.llm.tables import read_corpus
from tellerhouse.llm.tokenizer import Vocabulary
from tellerhouse.llm.top_k import quantize, top_inner_products
from tellerhouse.llm.urls import ALLOW, BLOCK, classify_urls, create_url_rules

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
# Adult, tracking, gambling and spam sites.
BLOCKED_SITES = (
    "ads-track.example.com",
    "adult-x.example.net",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
    "spam-farm.example.com",
)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95, its duplicate group and its keep flag."""
    return find_embedding_groups(read_corpus(spark, data_dir, "embeddings"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on five-word shingles, and its keep flag."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from model training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product of every 50th vector, after flooring to multiples of 1/256."""
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, the count and positions of the three base mentions, and the best match score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "licenses",
        lambda match: match["notice"].isin([mention.notice for mention in MENTIONS]),
    )
    return scan_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file()
    encoded = bpe.encode(read_corpus(spark, data_dir, "documents"), vocabulary)
    ids_string = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    with_stats = encoded.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(ids_string, 256)}
    )
    decoded = bpe.decode(with_stats, vocabulary)
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 4,096-token sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        read_corpus(spark, data_dir, "documents"),
        Vocabulary.from_file(),
        END_OF_DOCUMENT_ID,
    )
    return with_checksums(chunks).drop("ids")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using :data:`URL_RULES`, falling back to :data:`BLOCKED_SITES`."""
    blocklist = create_url_rules(spark, dict.fromkeys(BLOCKED_SITES, BLOCK))
    classified = classify_urls(
        read_corpus(spark, data_dir, "pages"),
        create_url_rules(spark, URL_RULES),
        blocklist,
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")
