"""Predict the category of new, misspelt and custom products from their names.

The model is naive Bayes over words and character trigrams. Its weights are stored in a DataFrame rather
than in a single process, because custom orders make the vocabulary grow with the data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.periods import date_literal
from tillhouse.runtime import checkpoint_rows

_DETAIL = "product_detail"
_CATEGORY = "product_category"

# Bias feature added to every product name; its scores are the categories' log priors.
_PRIOR_FEATURE = ""


def _extract_features(names_df: DataFrame) -> DataFrame:
    """Return one row per `feature` of each product name, with a `weight` that decays with word position.

    Custom orders list the product first, and the extras that follow should not outweigh it.
    """
    words = regexp_extract_all(lower(_DETAIL), lit(r"[\p{L}\p{M}]+"), 0)
    words_df = names_df.select("*", posexplode(words).alias("place", "word"))
    padded_word = concat(lit(" "), "word", lit(" "))
    features = array_append(
        regexp_extract_all(padded_word, lit("(?=(...))"), 1), padded_word
    )
    weight = 1 / (1 + F.pow(col("place") / 2, 2))
    return words_df.select(
        *names_df.columns, explode(features).alias("feature"), weight.alias("weight")
    )


def train_categories(training_df: DataFrame) -> DataFrame:
    """Train the classifier, returning each `feature` with its `scores` for the categories it occurs in.

    Names are deduplicated so that best-sellers do not dominate. Counts are smoothed towards the prior,
    so a feature scores zero for any category it never occurs in.
    """
    labelled_df = checkpoint_rows(
        training_df.select(_DETAIL, _CATEGORY).dropna().distinct()
    )
    priors_df = labelled_df.groupBy(_CATEGORY).agg(
        (count("*") / max(labelled_df.count(), 1)).alias("prior")
    )
    counts_df = (
        _extract_features(labelled_df)
        .groupBy("feature", _CATEGORY)
        .agg(F.sum("weight").alias("seen"))
    )
    likelihoods_df = lookup(counts_df, priors_df, [_CATEGORY]).selectExpr(
        "feature", _CATEGORY, "log1p(seen / prior) AS score"
    )
    scores_df = likelihoods_df.union(
        priors_df.select(lit(_PRIOR_FEATURE), _CATEGORY, log("prior"))
    )
    return checkpoint_rows(
        scores_df.groupBy("feature").agg(
            collect_list(struct(_CATEGORY, "score")).alias("scores")
        )
    )


def predict_categories(products_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return the `predicted_category` for each distinct `product_detail`, or no rows if the model is empty.

    Scores are summed as decimals so that predictions do not depend on summation order.
    """
    names_df = products_df.select(_DETAIL)
    features_df = _extract_features(names_df).union(
        names_df.select(_DETAIL, lit(_PRIOR_FEATURE), lit(1.0))
    )
    scores_df = lookup(features_df, model_df, ["feature"], "inner").select(
        _DETAIL, "weight", inline("scores")
    )
    costs_df = scores_df.groupBy(_DETAIL, _CATEGORY).agg(
        F.sum((-col("weight") * col("score")).cast("decimal(18,9)")).alias("cost")
    )
    return costs_df.groupBy(_DETAIL).agg(
        F.min(struct("cost", _CATEGORY))[_CATEGORY].alias("predicted_category")
    )


def classify_new_products(sales_df: DataFrame, trained_before: date) -> DataFrame:
    """Train on sales before `trained_before` and classify the products absent from the training set.

    `known_category` is the product's most frequent category in `sales_df`, included for evaluation.
    """
    is_training = (col("transaction_date") < date_literal(trained_before)) & col(
        _CATEGORY
    ).isNotNull()
    label_counts_df = checkpoint_rows(
        sales_df.dropna(subset=[_DETAIL])
        .groupBy(_DETAIL, _CATEGORY)
        .agg(count("*").alias("lines"), count_if(is_training).alias("training_lines"))
    )
    top_category = F.min(
        when(col(_CATEGORY).isNotNull(), struct(-col("lines"), _CATEGORY))
    )[_CATEGORY]
    unseen_df = (
        label_counts_df.groupBy(_DETAIL)
        .agg(
            top_category.alias("known_category"),
            F.sum("training_lines").alias("training_lines"),
        )
        .filter("training_lines = 0")
        .drop("training_lines")
    )
    model_df = train_categories(label_counts_df.filter("training_lines > 0"))
    return unseen_df.join(predict_categories(unseen_df, model_df), _DETAIL, "left")
