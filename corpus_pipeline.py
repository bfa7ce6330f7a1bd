"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. The four filters return a subset of their input rows with all columns unchanged.
No stage truncates long texts. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.packing import pack_pieces
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    token_pieces,
    train_toxicity_model,
)
from tickloom.runtime import build_session, new_run_folder, temporary_snapshots


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all documents from mostly low-quality sources."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop toxic rows, scoring each independently."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per cluster of near-duplicates (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its pieces with their token ``ids`` and positions in the training sequences."""
    packed_df = pack_pieces(token_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each output is written as Parquet, under the stage's name in a new ``output_dir``, and read back by the next stage.
    """
    output_dir = output_dir or new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_snapshots():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
