"""Load job for the smart-key star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tillhouse.operators.filters import drop_invalid_rows
from tillhouse.operators.smart_keys import (
    SMART_PRODUCTS,
    SMART_STORES,
    build_smart_date_dimension,
    build_smart_facts,
    build_smart_time_dimension,
)
from tillhouse.operators.star import with_star_columns
from tillhouse.periods import ANY_DATE
from tillhouse.plans.runs import LoadReport, Source, read_operational_rows
from tillhouse.plans.star_loads import OPERATIONAL_ROWS, extend_dimension
from tillhouse.runtime import run_concurrently
from tillhouse.sources.rejects import set_aside
from tillhouse.sources.stars import SMART_STAR, StoredStar
from tillhouse.sources.targets import get_new_rows, insert_absent_into
from tillhouse.storage import materialized


def load_smart_star(spark: SparkSession, source: Source, target: str) -> LoadReport:
    """Insert new dimension members, then new facts. Existing rows are never updated.

    Store and product key sequences continue across loads.
    """
    sales_df = read_operational_rows(spark, source)
    star = StoredStar.ensure(spark, target, SMART_STAR)
    stores = star.tables[SMART_STORES.name]
    products = star.tables[SMART_PRODUCTS.name]
    with materialized(with_star_columns(sales_df)) as batch_df:
        valid_df, invalid_df = drop_invalid_rows(batch_df)
        steps = [
            partial(set_aside, invalid_df, star.path, OPERATIONAL_ROWS),
            partial(star.facts.arrivals, valid_df),
            partial(
                insert_absent_into,
                star.tables["dim_date"],
                build_smart_date_dimension(valid_df),
            ),
            partial(
                insert_absent_into,
                star.tables["dim_time"],
                build_smart_time_dimension(valid_df),
            ),
            partial(extend_dimension, stores, valid_df, SMART_STORES),
            partial(extend_dimension, products, valid_df, SMART_PRODUCTS),
        ]
        rejected_count, batch_stats, *_ = run_concurrently(spark, steps)
        facts_df = build_smart_facts(valid_df, stores.read(), products.read())
        inserted_count = star.facts.append(
            get_new_rows(star.facts, facts_df, batch_stats, valid_df), batch_stats.sizes
        )
    return LoadReport(ANY_DATE, rejected=rejected_count, inserted=inserted_count)
