"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last returns a subset of its input rows with all columns unchanged,
regardless of their names. All stages accept an empty table, and none drops a row for having a null
``doc_id``, ``lang`` or ``source``. Texts are never truncated, and after the first stage a null text
is treated as empty. Only the two deduplication stages collapse duplicate rows; the other stages
process each duplicate identically.

Run it as ``spark-submit corpus_pipeline.py <folder of tables> <new output folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.corpus import read_table
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.exact_copies import drop_exact_duplicates
from tillstar.llm.language_id import drop_unidentified, train_language_model
from tillstar.llm.near_copies import drop_near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.staging import staging
from tillstar.session import start_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or are ambiguous between the labelled languages."""
    return drop_unidentified(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including identical rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by five-word shingle similarity and keep one row per cluster with the smallest id."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into 1,024-token sequences, returning chunks and their positions."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack) = STAGES
    with staging(spark) as stage:
        for name, apply_filter in filter_stages:
            docs = stage(apply_filter(spark, docs, sf_dir), name)
        # Packing materializes its chunks, so its result outlives the staging tables.
        return pack(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    paths = parser.parse_args()
    run(start_session("corpus pipeline"), paths.source).write.parquet(paths.output)
