"""Preprocess raw documents into training tokens.

Quality filtering runs first so that deduplication cannot retain a low-quality document as the only representative
of a near-duplicate cluster. Decontamination runs before redaction modifies any text.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages
from tillhouse.runtime import build_session

STAGES = [
    ("quality", stages.filter_quality),
    ("near_duplicates", stages.remove_near_copies),
    ("decontamination", stages.remove_benchmark_leaks),
    ("secrets", stages.mask_secrets),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return token ids for the documents in `sf_dir` that pass every stage."""
    return stages.run_stages(spark, sf_dir, STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder that gets each stage's result under the stage's name"
    )
    options = parser.parse_args()
    stages.run_stages(build_session(), options.data_dir, STAGES, options.output)
