"""Load the corpus tables in a data directory and the models used by the built-in pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.quality import QualityModel, fit_quality_model
from tillhouse.llm.word_cache import get_tokenizer_path
from tillhouse.queries.datasets import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def held_out() -> Column:
    """Return a predicate selecting the 25% of `doc_id`s whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    return fit_quality_model(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~held_out()),
    )


def load_piece_model() -> PieceModel:
    """Load the SentencePiece model with a vocabulary size of 32,000."""
    return PieceModel.read(get_tokenizer_path("piece_bpe_32k.model"))
