"""Command-line interface: one subcommand per job, with options derived from the job's parameters."""

from __future__ import annotations

import argparse
import csv
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import EXCHANGE_RATE
from tillhouse.operators.cleaning import LOCATION_NAMES, CleaningRules
from tillhouse.operators.cursors import Pace
from tillhouse.periods import parse_day
from tillhouse.plans import (
    chains,
    database_loads,
    file_loads,
    housekeeping,
    screening,
    smart_star,
    snapshot_loads,
    star_loads,
    star_upkeep,
    summaries,
    table_loads,
    uploads,
)
from tillhouse.plans.runs import LoadReport
from tillhouse.queries.index import run_query
from tillhouse.runtime import build_session
from tillhouse.schemas import OPERATIONAL_SALES, RAW_EXPORT
from tillhouse.sources.database import Database
from tillhouse.sources.stars import DatabaseStar
from tillhouse.streaming import feed_gaps, figures, loads
from tillhouse.streaming.runs import FILES_PER_BATCH, read_file_stream
from tillhouse.streaming.uploads import stream_uploads

JOBS = (
    file_loads.backfill_files,
    file_loads.increment_files,
    file_loads.increment_raw_append,
    file_loads.export_sorted_csv,
    table_loads.backfill_table,
    table_loads.increment_table,
    table_loads.catch_up_table,
    table_loads.insert_new_transactions,
    table_loads.load_landing_folder,
    table_loads.backfill_late_days,
    database_loads.backfill_database,
    database_loads.increment_database,
    star_loads.backfill_star_bulk,
    star_loads.backfill_star_daily,
    star_loads.increment_star,
    star_loads.catch_up_star,
    star_loads.merge_table_into_star,
    smart_star.load_smart_star,
    snapshot_loads.rebuild_snapshot,
    chains.raw_to_star,
    chains.raw_to_snapshot,
    chains.daily_upload_to_warehouse,
    uploads.upload_processed_file,
    uploads.load_new_upload,
    star_upkeep.restate_star,
    star_upkeep.merge_duplicate_members,
    star_upkeep.refresh_product_prices,
    star_upkeep.write_flat_extract,
    summaries.build_daily_summary,
    summaries.backfill_table_and_summary,
    screening.quarantine_export,
    screening.export_day_coverage,
    loads.stream_till_export,
    loads.stream_into_table,
    loads.stream_into_star,
    loads.stream_into_archive,
    loads.stream_distinct_lines,
    figures.stream_hourly_figures,
    figures.stream_category_totals,
    feed_gaps.stream_feed_gaps,
    stream_uploads,
    housekeeping.import_processed_file,
    housekeeping.generate_export,
    housekeeping.compact_target,
    housekeeping.show_rejects,
    run_query,
)

_ARGUMENT_TYPES = {"int": int, "date": parse_day, "str | date": parse_day}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add the CLI option or options that correspond to a job parameter."""
    name = parameter.name
    default = parameter.default
    add_argument = parser.add_argument
    if name == "rules":
        add_argument("--locations", help="JSON file of new location names by old name")
        add_argument(
            "--rate",
            type=Decimal,
            default=EXCHANGE_RATE,
            help="what till prices are multiplied by",
        )
        add_argument(
            "--date-formats",
            nargs="+",
            default=default.date_formats,
            help="layouts to try, such as 'd MMM yyyy'",
        )
        add_argument(
            "--flexible-times",
            action="store_true",
            default=default.flexible_times,
            help="also read '7:05 pm'",
        )
    elif name == "pace":
        add_argument(
            "--days",
            type=int,
            default=default.days,
            help="the most days that one run loads",
        )
        add_argument(
            "--stall-on-gaps",
            action="store_true",
            help="do not pass over a day without sales",
        )
    elif name == "database":
        add_argument("--url", required=True, help="JDBC URL of the database")
    elif name in ("lines", "sales"):
        add_argument("--source", required=True, help="folder in which files arrive")
        add_argument("--format", default="parquet", choices=["parquet", "csv"])
        add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    elif name != "spark":
        flag = "--" + name.replace("_", "-")
        if parameter.annotation == "bool":
            add_argument(flag, action="store_true")
        elif parameter.annotation == "Sequence[str]":
            add_argument(flag, nargs="+", default=default)
        else:
            argument_type = _ARGUMENT_TYPES.get(
                parameter.annotation.removesuffix(" | None"), str
            )
            add_argument(
                flag,
                type=argument_type,
                required=default is parameter.empty,
                default=default,
            )
        if parameter.annotation == "StarTarget":
            add_argument(
                "--rejects",
                help="folder for the rejected rows; required if --target is a JDBC URL",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Load and model point-of-sale data with Spark."
    )
    parser.add_argument(
        "--jdbc-properties", help="JSON file of credentials and options by JDBC URL"
    )
    parser.add_argument(
        "--source-table",
        default="sales_data",
        help="the table, if --source is a JDBC URL",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            _add_option(subparser, parameter)
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--output",
                help="new folder for the result as Parquet, instead of printing it as CSV",
            )
    return parser


@dataclass(frozen=True)
class _JobArgumentResolver:
    """Resolves parsed CLI options into job arguments."""

    spark: SparkSession
    options: argparse.Namespace

    def run(self, job: Callable[..., object]) -> object:
        return job(*map(self._argument, inspect.signature(job).parameters.values()))

    def _database(self, url: str) -> Database:
        properties_path = self.options.jdbc_properties
        return Database(
            self.spark,
            url,
            (
                json.loads(Path(properties_path).read_text())[url]
                if properties_path
                else None
            ),
        )

    def _argument(self, parameter: inspect.Parameter) -> object:
        name, options = parameter.name, self.options
        if name == "spark":
            return self.spark
        if name == "rules":
            location_names = (
                json.loads(Path(options.locations).read_text())
                if options.locations
                else LOCATION_NAMES
            )
            return CleaningRules(
                location_names,
                options.rate,
                options.date_formats,
                options.flexible_times,
            )
        if name == "pace":
            return Pace(options.days, skip_gaps=not options.stall_on_gaps)
        if name == "database":
            return self._database(options.url)
        if name in ("lines", "sales"):
            schema = RAW_EXPORT if name == "lines" else OPERATIONAL_SALES
            return read_file_stream(
                self.spark,
                options.source,
                schema,
                options.format,
                options.files_per_batch,
            )
        value = getattr(options, name)
        if parameter.annotation == "Source" and value.startswith("jdbc:"):
            return self._database(value).read(
                options.source_table, split_by="transaction_date"
            )
        if parameter.annotation == "StarTarget" and value.startswith("jdbc:"):
            if options.rejects is None:
                raise ValueError(
                    "a star in a database needs --rejects, a folder for the rows that it cannot take"
                )
            return DatabaseStar(self._database(value), options.rejects)
        return value


def _as_json(value: object) -> object:
    if isinstance(value, LoadReport):
        return {
            name: field_value
            for name, field_value in vars(value).items()
            if field_value not in (None, ())
        } or {"caught_up": True}
    return str(value)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Print counts as a JSON line; write a DataFrame to Parquet or print it in full as CSV."""
    options = build_parser().parse_args(argv)
    result = _JobArgumentResolver(build_session(), options).run(options.job)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())
    else:
        print(json.dumps(result, default=_as_json))
