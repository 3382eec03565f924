"""Pipeline stages that turn a raw corpus into token ids. Each takes the session, the documents and a data directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.datasets import load_piece_model, train_quality_model, read_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.piece_codec import encode_pieces
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.runtime import new_scratch_path
from tillhouse.storage import written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null and empty texts are scored by the class prior."""
    return filter_by_quality(docs, train_quality_model(spark, data_dir))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the minimum id per SimHash component. Texts with no words share a component."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `data_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and set `n_chars` to the redacted length (null for null text). All rows are kept."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every row as verified SentencePiece ids. Null and empty texts produce no ids."""
    return encode_pieces(docs, load_piece_model())


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Iterable[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run the named stages in order on the documents in `data_dir` and return the last stage's output.

    Each result is written as Parquet under `output_dir` (by default in the shared scratch directory) and read back.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir)
    for name, stage in stages:
        docs = written(stage(spark, docs, data_dir), f"{output_dir}/{name}")
    return docs
