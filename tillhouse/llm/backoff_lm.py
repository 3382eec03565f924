"""Score documents with a stupid-backoff language model trained on the same corpus (Brants et al., 2007).

The model is fully distributed. For each n-gram length, the texts are exploded into hashed n-grams, which are
aggregated into a hash-partitioned count table and then joined with that table. The counts are shuffled back to their
texts, where word scores are summed per document.

One row per n-gram would shuffle ten times the corpus size. Instead, documents are grouped into blocks, n-grams are
pre-aggregated within each block, and each row holds an array of one block's n-grams for one shard. Even the most
frequent n-gram takes only one entry per block.

In a large corpus, blocks are hashed into bands, which act as a salt: each band is aggregated separately, and only the
partial counts are merged. With 4,096 blocks per band, the most frequent word in 100 TB has a few thousand entries in
any task, and a row still holds hundreds of n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from tillhouse.llm.batches import (
    TokenizedTexts,
    to_list_array,
    hash_ngrams,
    hash_strings,
    sizes_to_offsets,
    offsets_to_parent_indices,
    slice_texts,
    sanitize_text,
)
from tillhouse.llm.executors import ship_library
from tillhouse.runtime import new_scratch_path, session_setting
from tillhouse.storage import scratch_folder, written

_BLOCKS_SCHEMA = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, codes binary"
_NGRAMS_SCHEMA = "block long, shard long, ngrams array<long>, counts array<int>"
_COUNT_TABLE_SCHEMA = "band long, shard long, ngrams array<long>, counts array<long>"
_JOINED_SCHEMA = "block long, shard long, counts array<long>"
_SCORES_SCHEMA = "doc_id long, n_words long, log_score double, matched array<long>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _Block(NamedTuple):
    """A batch of documents represented as word hashes."""

    doc_ids: pa.Array
    offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, row_idx: int) -> _Block:
        vocabulary = np.frombuffer(rows["vocabulary"][row_idx].as_buffer(), np.uint64)
        words = vocabulary[np.frombuffer(rows["codes"][row_idx].as_buffer(), np.int32)]
        return cls(
            rows["doc_ids"][row_idx].values,
            sizes_to_offsets(rows["lengths"][row_idx].values.to_numpy()),
            words,
        )

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its document."""
        return (
            np.arange(len(self.words), dtype=np.int32)
            - self.offsets.astype(np.int32)[offsets_to_parent_indices(self.offsets)]
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words that end an n-gram within their document, and the hashes of those n-grams."""
        end_mask = self.places() >= length - 1
        return end_mask, hash_ngrams(self.words, length)[end_mask[length - 1 :]].view(
            np.int64
        )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def _build_word_blocks(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    def encode_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        tokenized = [TokenizedTexts.normalized(chunk["text"]) for chunk in chunks]
        vocabulary, codes = np.unique(
            np.concatenate([hash_strings(t.vocabulary) for t in tokenized]),
            return_inverse=True,
        )
        vocab_offsets = sizes_to_offsets([len(t.vocabulary) for t in tokenized])
        codes = np.concatenate(
            [
                codes.astype(np.int32)[t.codes + offset]
                for t, offset in zip(tokenized, vocab_offsets)
            ]
        )
        return pa.record_batch(
            {
                "doc_ids": to_list_array(
                    pa.concat_arrays([chunk["doc_id"] for chunk in chunks])
                ),
                "lengths": to_list_array(
                    np.concatenate([np.diff(t.offsets) for t in tokenized])
                ),
                "n_words": [len(codes)],
                "vocabulary": [vocabulary.tobytes()],
                "codes": [codes.tobytes()],
            }
        )

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            for row_slice in slice_texts(batch["text"], block_bytes // 8):
                chunks.append(batch[row_slice])
                if sum(chunk.nbytes for chunk in chunks) >= block_bytes:
                    yield encode_block(chunks)
                    chunks = []
        if chunks:
            yield encode_block(chunks)

    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(iter_blocks, _BLOCKS_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def _split_by_shard(
    ngrams: np.ndarray, counts: np.ndarray, n_shards: int, **source: int
) -> pa.Table:
    """Split sorted n-grams and their counts into one row per non-empty shard. A shard is a hash range."""
    shard_ids = ((ngrams >> 32) + (1 << 31)) * n_shards >> 32
    starts = np.flatnonzero(_run_starts(shard_ids))
    offsets = np.append(starts, len(ngrams))
    columns = {
        "shard": shard_ids[starts],
        "ngrams": to_list_array(ngrams, offsets),
        "counts": to_list_array(counts, offsets),
    }
    return pa.table(
        {name: np.full(len(starts), value) for name, value in source.items()} | columns
    )


def _sum_ngram_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in `rows` in ascending order, and their total counts."""
    ngrams = _flatten_to_numpy(rows["ngrams"])
    sort_idx = np.argsort(ngrams)
    ngrams = ngrams[sort_idx]
    starts = np.flatnonzero(_run_starts(ngrams))
    return ngrams[starts], np.add.reduceat(
        _flatten_to_numpy(rows["counts"])[sort_idx], starts, dtype=np.int64
    )


def _explode_ngrams(
    blocks_df: DataFrame, length: int, n_shards: int, n_bands: int
) -> DataFrame:
    """Return each block's distinct n-grams and their counts, partitioned by `band` and `shard`."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                ngrams, counts = np.unique(
                    _Block.of(batch, row_idx).ngrams(length)[1], return_counts=True
                )
                yield from _split_by_shard(
                    ngrams, counts.astype(np.int32), n_shards, block=block_id
                ).to_batches()

    exploded_df = blocks_df.mapInArrow(explode, _NGRAMS_SCHEMA).withColumn(
        "band", pmod(xxhash64("block"), n_bands)
    )
    return exploded_df.repartition("band", "shard")


def _sum_across_bands(rows: pa.Table) -> pa.Table:
    """Replace one shard's per-band counts with corpus totals, dropping n-grams that occur only once."""
    (unique_ngrams, totals), ngram_lists = (
        _sum_ngram_counts(rows),
        rows["ngrams"].combine_chunks(),
    )
    ngrams = ngram_lists.flatten().to_numpy()
    counts = totals[np.searchsorted(unique_ngrams, ngrams)]
    offsets = sizes_to_offsets(counts > 1)[ngram_lists.offsets.to_numpy()]
    repeated = {
        "ngrams": to_list_array(ngrams[counts > 1], offsets),
        "counts": to_list_array(counts[counts > 1], offsets),
    }
    return pa.table({"band": rows["band"], "shard": rows["shard"], **repeated})


def _build_count_table(
    exploded_df: DataFrame, n_shards: int, n_bands: int
) -> DataFrame:
    """Compute corpus totals for each band's n-grams, omitting singletons, which cannot occur in another document.

    Each shard is split into `n_bands` parts, so that all bands' partial counts for one `part` also fit in a task.
    """

    def sum_within_band(rows: pa.Table) -> pa.Table:
        ngrams, counts = _sum_ngram_counts(rows)
        may_repeat = (counts > 1) | (n_bands > 1)
        return _split_by_shard(
            ngrams[may_repeat],
            counts[may_repeat],
            n_shards * n_bands,
            band=rows["band"][0].as_py(),
        )

    partial_df = exploded_df.groupBy("band", "shard").applyInArrow(
        sum_within_band, _COUNT_TABLE_SCHEMA
    )
    totals_df = (
        partial_df
        if n_bands == 1
        else partial_df.groupBy("shard").applyInArrow(
            _sum_across_bands, _COUNT_TABLE_SCHEMA
        )
    )
    return totals_df.selectExpr(
        "band", f"shard DIV {n_bands} AS shard", "shard AS part", "ngrams", "counts"
    )


def _join_counts(exploded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replace the n-grams in each row of `exploded_df` with their corpus totals."""

    def lookup_counts(rows: pa.Table, count_table: pa.Table) -> pa.Table:
        count_table = count_table.sort_by("part")
        ngram_lists = rows["ngrams"].combine_chunks()
        sorted_keys = _flatten_to_numpy(count_table["ngrams"])
        ngrams = ngram_lists.flatten().to_numpy()
        idx = np.searchsorted(sorted_keys, ngrams)
        counts = np.where(
            np.append(sorted_keys, 0)[idx] == ngrams,
            np.append(_flatten_to_numpy(count_table["counts"]), 1)[idx],
            1,
        )
        return rows.select(["block", "shard"]).append_column(
            "counts", to_list_array(counts, ngram_lists.offsets.to_numpy())
        )

    return (
        exploded_df.groupBy("band", "shard")
        .cogroup(counts_df.groupBy("band", "shard"))
        .applyInArrow(lookup_counts, _JOINED_SCHEMA)
    )


def _leave_one_out_counts(block: _Block, length: int, totals: np.ndarray) -> np.ndarray:
    """Count how often the n-gram ending at each word occurs in other documents."""
    end_mask, ngrams = block.ngrams(length)
    sort_idx = np.argsort(ngrams)
    # Sort by n-gram, then by position, so that occurrences within the same document are adjacent.
    packed_keys = np.sort(
        (np.cumsum(_run_starts(ngrams[sort_idx])) - 1) << 32
        | np.flatnonzero(end_mask)[sort_idx]
    )
    rank = (packed_keys >> 32).astype(np.int32)
    position = packed_keys.astype(np.int32)
    in_doc_counts = np.diff(
        np.flatnonzero(
            _run_starts(rank, offsets_to_parent_indices(block.offsets)[position])
        ),
        append=len(packed_keys),
    )
    other_doc_counts = np.zeros(len(block.words))
    other_doc_counts[position] = totals[rank] - np.repeat(in_doc_counts, in_doc_counts)
    return other_doc_counts


def _score_block(
    block: _Block,
    block_counts: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
) -> pa.Table:
    lengths = np.diff(block.offsets)
    doc_idx = offsets_to_parent_indices(block.offsets)
    positions = block.places()
    context_counts = np.maximum(n_corpus_words - lengths, 1)[doc_idx]
    scores, match_counts = 1 / context_counts, []
    for length in range(1, order + 1):
        totals = _flatten_to_numpy(
            block_counts.filter(block_counts["length"].to_numpy() == length).sort_by(
                "shard"
            )["counts"]
        )
        counts = _leave_one_out_counts(block, length, totals)
        np.multiply(scores, backoff, out=scores, where=positions >= length - 1)
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        match_counts.append(np.bincount(doc_idx[counts > 0], minlength=len(lengths)))
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": lengths,
            "log_score": np.bincount(doc_idx, np.log10(scores), len(lengths)).astype(
                float
            ),
            "matched": to_list_array(
                np.column_stack(match_counts).ravel(),
                np.arange(len(lengths) + 1) * order,
            ),
        }
    )


def score_by_backoff(
    docs_df: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 8 << 20,
    band_blocks: int = 4096,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `log_score`, `matched` and `perplexity` for each row under a leave-one-out model.

    A document's own n-grams are excluded from the counts, since they would make any text look fluent; duplicate
    rows do count toward each other. Words are lowercased runs of letters and digits. A word's score is the relative
    frequency of the longest n-gram (up to `order` words) that ends at it and occurs in another row, times `backoff`
    for each longer one that does not. An out-of-vocabulary word gets a count of 1 and one extra backoff step.

    `log_score` is the sum of the words' log10 scores, and `matched` counts the 1-grams, 2-grams and so on that occur
    in other rows. A text with no words has score 0 and null perplexity. N-grams are identified by 64-bit hashes.
    `block_bytes` and `band_blocks` bound per-task memory and do not affect the result.
    """
    spark = docs_df.sparkSession
    ship_library(spark)
    with scratch_folder(spark) as scratch_dir, session_setting(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        blocks_df = written(
            _build_word_blocks(docs_df, block_bytes),
            f"{scratch_dir}/blocks",
            compression="zstd",
        )
        n_blocks, n_corpus_words = blocks_df.selectExpr(
            "count(*)", "coalesce(sum(n_words), 0)"
        ).first()
        n_bands = max(math.ceil(n_blocks / band_blocks), 1)
        n_shards = max(math.ceil(n_corpus_words * 4 / block_bytes / n_bands), 1)
        for length in range(1, order + 1):
            exploded_df = _explode_ngrams(blocks_df, length, n_shards, n_bands)
            joined_df = _join_counts(
                exploded_df,
                _build_count_table(
                    exploded_df.toDF(*exploded_df.columns), n_shards, n_bands
                ),
            )
            joined_df.write.parquet(
                f"{scratch_dir}/counts/length={length}", compression="zstd"
            )
        counts_df = spark.read.schema(f"{_JOINED_SCHEMA}, length int").parquet(
            f"{scratch_dir}/counts"
        )

        def score_group(rows: pa.Table, block_counts: pa.Table) -> pa.Table:
            return _score_block(
                _Block.of(rows, 0), block_counts, order, backoff, n_corpus_words
            )

        scores_df = (
            blocks_df.groupBy("block")
            .cogroup(counts_df.groupBy("block"))
            .applyInArrow(score_group, _SCORES_SCHEMA)
        )
        scores_df = written(scores_df, new_scratch_path(spark, "backoff-scores"))
    return scores_df.withColumn(
        "perplexity", F.pow(10, try_divide(-col("log_score"), "n_words"))
    )
