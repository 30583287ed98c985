"""From raw documents to packed training sequences: language filter, near-deduplication, redaction and packing."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.llm.language_id import filter_by_language, train_language_model
from tellerhouse.llm.near_dedup import drop_near_duplicates
from tellerhouse.llm.packing import (
    END_OF_DOCUMENT_ID,
    assemble_sequences,
    pack_documents,
    with_checksums,
)
from tellerhouse.llm.runtime import store
from tellerhouse.llm.secret_scan import redact_secrets
from tellerhouse.llm.tables import read_corpus
from tellerhouse.llm.tokenizer import Vocabulary
from tellerhouse.session import build_session
from tellerhouse.sources.scratch import delete_materialized


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the language labels, then drop documents with no letters or no likely match to a known language."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest document ID. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its token IDs, a position in a 4,096-token sequence."""
    return with_checksums(
        pack_documents(docs, Vocabulary.from_file(), END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline and write its padded sequences."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.data_dir)
    ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
