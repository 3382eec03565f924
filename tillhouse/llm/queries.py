"""Queries that run each operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillhouse.llm.backoff_lm import score_by_backoff
from tillhouse.llm.datasets import (
    held_out,
    load_piece_model,
    train_quality_model,
    read_table,
)
from tillhouse.llm.decontamination import flag_contaminated
from tillhouse.llm.piece_codec import encode_pieces
from tillhouse.llm.quality import score_quality
from tillhouse.llm.secret_scan import PATTERNS, scan_secrets
from tillhouse.llm.simhash import simhash_components
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.llm.word_cache import get_tokenizer_path
from tillhouse.runtime import new_scratch_path

END_ID = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scores = score_quality(
        read_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate cluster."""
    components = simhash_components(read_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and identify the matching item."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-pattern match counts, a digest of those spans, and all spans including entropy hits."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens with the SentencePiece model and with a unigram model of the same vocabulary."""
    model = load_piece_model()
    return count_tokens(
        read_table(spark, data_dir), n_tokens=model, n_unigram_tokens=model.as_unigram()
    )


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with parity and round-trip checks."""
    return encode_pieces(read_table(spark, data_dir), load_piece_model())


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model and count the n-grams it shares with other documents."""
    scores = score_by_backoff(read_table(spark, data_dir))
    shared_count_cols = {
        f"shared_{name}": col("matched")[n]
        for n, name in enumerate(("words", "bigrams", "trigrams"))
    }
    return scores.withColumns(shared_count_cols).drop("matched")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's offset, token count and token id checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir),
        output_dir,
        get_tokenizer_path("word_bpe_49k.json"),
        END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
