"""A k-nearest-neighbours (k-NN) text quality classifier based on latent semantic analysis (LSA).

Each text is represented as a bag of hashed terms: words, word shapes and shape bigrams. The shape features
capture all-caps text, symbol noise, lists and repeated words in any language. The latent space comes from a
truncated SVD of the training examples' TF-IDF vectors. Model size is bounded by the hyperparameters, so the model
is broadcast and scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tillhouse.llm.batches import (
    TokenizedTexts,
    hash_ngrams,
    hash_strings,
    map_texts,
    offsets_to_parent_indices,
)

THRESHOLD = 0.7

_WORD_TERMS = 512
_SHAPE_TERMS = 256
_SEQUENCE_TERMS = 256
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _SEQUENCE_TERMS
_SHAPE_RULES = (
    (r"\p{Lu}{2,}", "AA"),
    (r"\p{Lu}", "A"),
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"\pN+", "0"),
)
_WORD_LENGTH_STEPS = (3, 6, 12)
_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def term_vectors(texts: pa.StringArray) -> np.ndarray:
    """Return length-normalized square-root term frequencies per text, or a zero vector for a text with no words."""
    words = TokenizedTexts.between_spaces(texts)
    shapes = words.vocabulary
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = hash_strings(shapes)
    length_buckets = np.searchsorted(
        _WORD_LENGTH_STEPS, pc.utf8_length(words.vocabulary).to_numpy(), "right"
    )

    def vectorize(
        rows: np.ndarray, term_hashes: np.ndarray, n_features: int
    ) -> np.ndarray:
        flat_indices = rows.astype(np.int64) * n_features + (
            term_hashes % np.uint64(n_features)
        ).astype(np.int64)
        counts = np.bincount(flat_indices, minlength=len(texts) * n_features).reshape(
            len(texts), n_features
        )
        return _normalize_rows(np.sqrt(counts, dtype=np.float32))

    rows = offsets_to_parent_indices(words.offsets)
    is_same_text = rows[1:] == rows[:-1]
    is_repeated = words.codes[1:] == words.codes[:-1]
    shape_bigrams = hash_ngrams(shapes[words.codes], 2) + is_repeated
    return np.hstack(
        [
            vectorize(
                rows,
                hash_strings(pc.utf8_lower(words.vocabulary))[words.codes],
                _WORD_TERMS,
            ),
            vectorize(
                rows,
                (shapes + length_buckets.astype(np.uint64))[words.codes],
                _SHAPE_TERMS,
            ),
            vectorize(
                rows[1:][is_same_text], shape_bigrams[is_same_text], _SEQUENCE_TERMS
            ),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """The projection from terms to the latent space, and the unit-length embeddings of the labelled examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project term vectors into the latent space and L2-normalize them."""
        return _normalize_rows(terms @ self.projection)

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours, using brute-force search."""
        scores = np.full(len(texts), (self.labels.sum() + 1) / (len(self.labels) + 2))
        if not len(self.labels):
            return scores
        terms = term_vectors(texts)
        kth = max(len(self.labels) - self.neighbours, 0)
        for start in range(0, len(texts), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            similarities = self.embed(terms[block]) @ self.examples.T
            cutoff = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            similarities *= similarities >= cutoff
            weight_sums = similarities.sum(axis=1)
            np.divide(
                similarities @ self.labels,
                weight_sums,
                out=scores[block],
                where=weight_sums > 0,
            )
        return scores.round(9)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return term vectors and labels for up to `max_examples` labelled documents with the lowest id hashes."""
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    terms = map_texts(
        lambda texts: pa.array(map(bytes, term_vectors(texts)), pa.binary()),
        "text",
        "binary",
    )
    vectors = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("terms", terms)
    )
    rows = sorted(
        vectors.groupBy("doc_id", "label").agg(F.min("terms").alias("terms")).collect()
    )
    matrix = np.frombuffer(b"".join(row.terms for row in rows), np.float32).reshape(
        -1, _TERMS
    )
    return matrix, np.array([row.label for row in rows])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    dimensions: int = 64,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    The sample does not depend on partitioning. Other label values and labels with no matching document are ignored.
    Duplicate ids are merged into one example with their mean label.
    """
    terms, train_labels = _sample_training_examples(docs, labels, max_examples)
    idf = 1 + np.log(
        (1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)), dtype=np.float32
    )
    tfidf = _normalize_rows(terms * idf)
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = (
        idf[:, None]
        * eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][:, -dimensions:]
    )
    return QualityModel(
        projection, _normalize_rows(terms @ projection), train_labels, neighbours
    )


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return a score from 0 to 1 estimating how likely a text is to be high quality.

    All examples tied with the k-th neighbour are included. A text with no similar examples, such as an empty one,
    falls back to the smoothed fraction of positive labels, which is 0.5 if there are no examples.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), text, "double"
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) for every row, including duplicates."""
    scored = docs.select("doc_id", quality_score(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged. A model with no training examples keeps all rows."""
    return docs.filter(quality_score(model) >= threshold) if len(model.labels) else docs
