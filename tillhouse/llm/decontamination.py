"""Detect benchmark contamination in documents, including copies with a few edited words.

A sliding window of each item's length starts at every word of a document. Windows are embedded and hashed (`cgk`);
those that share an LSH key with an item become candidates and are verified by exact edit distance. A lossless
prefilter skips only the windows that share too few n-grams with the benchmark to match any item.
The benchmark index is broadcast, so documents are scanned once and never shuffled. A benchmark that is too large
to broadcast is searched one chunk at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    TokenizedTexts,
    hash_ngrams,
    map_texts,
    sizes_to_offsets,
    offsets_to_parent_indices,
    sanitize_text,
)
from tillhouse.llm.cgk import (
    substring_edit_distance,
    compute_walk_keys,
    walks_for_recall,
)
from tillhouse.operators.joins import lookup
from tillhouse.runtime import new_scratch_path
from tillhouse.storage import scratch_folder, written

_LEAKS_TYPE = "array<struct<edits: int, item_id: long>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("edits", pa.int32()), ("item_id", pa.int64())])
)
_PASSAGE_WORDS = 64
_NGRAM_WORDS = 3
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LeakRules:
    """Match thresholds and target recall for leak detection.

    An item matches a document span if their edit distance is at most `edit_share` times the item's word count. Words
    are lowercased runs of letters and digits, and items with fewer than `min_words` are skipped as inconclusive. Exact
    copies are always detected, and copies with the maximum allowed edits are detected at the rate `recall`.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 4


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in each `[start, stop)` range, and the index of the range it belongs to."""
    offsets = sizes_to_offsets(np.maximum(stops - starts, 0))
    range_idx = offsets_to_parent_indices(offsets)
    return np.arange(offsets[-1]) - offsets[range_idx] + starts[range_idx], range_idx


def _find_matching_indices(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `sorted_keys` and `probe_keys` of every pair of equal values."""
    return _expand_ranges(
        np.searchsorted(sorted_keys, probe_keys),
        np.searchsorted(sorted_keys, probe_keys, "right"),
    )


class _PassageHashTable:
    """LSH table for passages of the same length. `sources` holds each passage's item index and offset in that item."""

    def __init__(
        self, passages: np.ndarray, sources: np.ndarray, edits: int, n_walks: int
    ) -> None:
        self.length = passages.shape[1]
        self.walks = n_walks
        self.sources = sources
        keys = compute_walk_keys(passages, n_walks).ravel()
        sort_idx = np.argsort(keys)
        self.keys = keys[sort_idx]
        self.passages = (sort_idx // n_walks).astype(np.int32)
        # An edit changes at most `run_words` n-grams, so a near-duplicate retains `needed` of them, all within `reach`.
        self.run_words = min(_NGRAM_WORDS, self.length // (edits + 1))
        self.needed = self.length + 1 - self.run_words * (edits + 1)
        self.reach = self.length + edits - self.run_words
        self.runs = np.unique(
            [hash_ngrams(passage, self.run_words) for passage in passages]
        )

    def viable_starts(self, positions: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return the starts of windows with enough passage n-grams, given a text's `ngrams` and their `positions`."""
        match_positions = positions[
            self.runs.take(np.searchsorted(self.runs, ngrams), mode="clip") == ngrams
        ]
        last_positions = match_positions[self.needed - 1 :]
        stops = match_positions[: len(last_positions)] + 1
        return _expand_ranges(
            np.maximum(last_positions - self.reach, np.append(0, stops)[:-1]), stops
        )[0]

    def collisions(self, words: np.ndarray, starts: np.ndarray) -> Iterator[list[int]]:
        """Yield the window start, item index and passage offset for each window and passage that share a key.

        Identical windows, as in repetitive text, are deduplicated within each batch before embedding.
        """
        for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            windows = words.take(
                batch_starts[:, None] + np.arange(self.length), mode="clip"
            )
            window_bytes = windows.view(f"V{windows[0].nbytes}").ravel()
            _, unique_idx, inverse_idx = np.unique(
                window_bytes, return_index=True, return_inverse=True
            )
            entry_idx, probe_idx = _find_matching_indices(
                self.keys, compute_walk_keys(windows[unique_idx], self.walks).ravel()
            )
            pairs = np.unique(
                probe_idx.astype(np.int64) // self.walks * len(self.sources)
                + self.passages[entry_idx]
            )
            pair_idx, window_idx = _find_matching_indices(
                pairs // len(self.sources), inverse_idx
            )
            yield from np.column_stack(
                [
                    batch_starts[window_idx],
                    self.sources[pairs[pair_idx] % len(self.sources)],
                ]
            ).tolist()


class BenchmarkIndex:
    """Fuzzy search index over benchmark items.

    Long items are split into passages: if the whole item is within the allowed edit ratio, so is at least one passage.
    """

    def __init__(
        self, item_ids: list[int | None], texts: pa.StringArray, rules: LeakRules
    ) -> None:
        tokenized = TokenizedTexts.normalized(texts)
        self.item_ids, self.rules = item_ids, rules
        self.items = np.split(tokenized.hashes(), tokenized.offsets[1:-1])
        passages = defaultdict(list)
        sources = defaultdict(list)
        for item_idx, item in enumerate(self.items):
            if len(item) >= max(rules.min_words, 1):
                for positions in np.array_split(
                    np.arange(len(item)), math.ceil(len(item) / _PASSAGE_WORDS)
                ):
                    passages[len(positions)].append(item[positions])
                    sources[len(positions)].append((item_idx, positions[0]))
        all_passages = [passage for group in passages.values() for passage in group]
        n_walks = (
            walks_for_recall(all_passages, rules.edit_share, rules.recall)
            if all_passages
            else 0
        )
        self.tables = [
            _PassageHashTable(
                np.array(passages[length]),
                np.array(sources[length]),
                int(rules.edit_share * length),
                n_walks,
            )
            for length in passages
        ]
        self.has_run = np.zeros(1 << (32 * len(tokenized.codes)).bit_length(), bool)
        for table in self.tables:
            self.has_run[self._slots(table.runs)] = True

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        return ngrams.view(np.int64) & (len(self.has_run) - 1)

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the item index and estimated start position in `words` of each candidate match."""
        for ngram_length in {table.run_words for table in self.tables}:
            ngrams = hash_ngrams(words, ngram_length)
            positions = np.flatnonzero(self.has_run[self._slots(ngrams)])
            ngrams = ngrams[positions]
            for table in (
                table for table in self.tables if table.run_words == ngram_length
            ):
                for start, item_idx, offset in table.collisions(
                    words, table.viable_starts(positions, ngrams)
                ):
                    yield item_idx, start - offset

    def leaks(self, texts: pa.StringArray) -> pa.Array:
        """Return the benchmark items found in each text, with the minimum edit distance of each."""
        tokenized = TokenizedTexts.normalized(texts)
        words = tokenized.hashes()
        matches = [{} for _ in range(len(texts))]
        for item_idx, candidates in groupby(
            sorted(set(self._candidates(words))), key=lambda pair: pair[0]
        ):
            pattern = self.items[item_idx].tolist()
            max_edits = int(self.rules.edit_share * len(pattern))
            starts = np.array([start for _, start in candidates])
            for cluster in np.split(
                starts, np.flatnonzero(np.diff(starts) > len(pattern)) + 1
            ):
                low = max(cluster[0] - max_edits, 0)
                high = min(cluster[-1] + len(pattern) + max_edits, len(words))
                for text_idx in range(
                    tokenized.offsets.searchsorted(low, "right") - 1,
                    tokenized.offsets.searchsorted(high),
                ):
                    span = words[
                        max(low, tokenized.offsets[text_idx]) : min(
                            high, tokenized.offsets[text_idx + 1]
                        )
                    ]
                    edits = substring_edit_distance(pattern, span.tolist())
                    if edits <= matches[text_idx].get(
                        self.item_ids[item_idx], max_edits
                    ):
                        matches[text_idx][self.item_ids[item_idx]] = edits
        return pa.array(
            [
                [(edits, item_id) for item_id, edits in leaks.items()]
                for leaks in matches
            ],
            _LEAKS_ARROW_TYPE,
        )


def _broadcast_index(
    items_df: DataFrame, rules: LeakRules
) -> Broadcast[BenchmarkIndex]:
    rows = sorted(items_df.collect(), key=lambda row: row.text)
    index = BenchmarkIndex(
        [row.item_id for row in rows],
        pa.array([row.text for row in rows], pa.string()),
        rules,
    )
    return items_df.sparkSession.sparkContext.broadcast(index)


def _search_index(index: Broadcast[BenchmarkIndex]) -> Column:
    return map_texts(lambda texts: index.value.leaks(texts), "text", _LEAKS_TYPE)


def _find_leaks_multipass(
    docs_df: DataFrame, benchmark_chunks: Iterable[DataFrame], rules: LeakRules
) -> DataFrame:
    """Scan the documents once per benchmark chunk, so that no process holds more than one index at a time.

    Only the matches are materialized, keyed by text digest, and joined back to the documents at the end.
    """
    spark = docs_df.sparkSession
    digest = sha2(sanitize_text(), 256).alias("digest")
    with scratch_folder(spark) as scratch_dir:
        for chunk_idx, items_df in enumerate(benchmark_chunks):
            index = _broadcast_index(items_df, rules)
            docs_df.select(
                digest, inline(_search_index(index))
            ).distinct().write.parquet(f"{scratch_dir}/part={chunk_idx}")
            index.destroy()
        min_edits_df = (
            spark.read.parquet(scratch_dir)
            .groupBy("digest", "item_id")
            .agg(F.min("edits").alias("edits"))
        )
        leaks_df = min_edits_df.groupBy("digest").agg(
            collect_list(struct("edits", "item_id")).alias("leaks")
        )
        leaks_df = written(leaks_df, new_scratch_path(spark, "leaks"))
    return lookup(
        docs_df.select(struct("*").alias("row"), digest), leaks_df, ["digest"]
    )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: LeakRules = LeakRules(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each document as a `row` struct, with the matching items of `benchmark_df` (`item_id`, `text`) as `leaks`.

    Leaks are (`edits`, `item_id`) structs sorted by edit distance, then by id, with one entry per id. The benchmark
    size is computed first; if its text exceeds `index_bytes`, it is collected and broadcast in chunks of about that
    size, one at a time, even when many items have duplicate or null ids.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    n_chunks = math.ceil(
        (items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / index_bytes
    )
    if n_chunks == 1:
        leaks_df = docs_df.select(
            struct("*").alias("row"),
            _search_index(_broadcast_index(items_df, rules)).alias("leaks"),
        )
    else:
        chunk_col = pmod(xxhash64("item_id", "text"), n_chunks)
        leaks_df = _find_leaks_multipass(
            docs_df, (items_df.filter(chunk_col == i) for i in range(n_chunks)), rules
        )
    return leaks_df.select("row", sort_array(coalesce("leaks", array())).alias("leaks"))


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, and the closest match's `item_id` and `edits` for each row.

    Duplicate rows are preserved. `item_id` and `edits` are null for uncontaminated documents. Empty texts are never
    flagged, and an empty benchmark flags nothing.
    """
    return find_leaks(docs_df.select("doc_id", "text"), benchmark_df, rules).selectExpr(
        "row.doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "get(leaks, 0).edits AS edits",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    return (
        find_leaks(docs_df, benchmark_df, rules)
        .filter("size(leaks) = 0")
        .select("row.*")
    )
