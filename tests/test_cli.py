"""End-to-end CLI tests, from export generation to loading the star schema."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.samples import (
    HEADER,
    make_arrow_table,
    make_raw_line,
    collect_sorted_rows,
    write_export,
)
from tillhouse.cli import JOBS, main
from tillhouse.plans.runs import read_operational_rows
from tillhouse.plans.screening import VALID_LINES, QUARANTINE
from tillhouse.schemas import RAW_EXPORT
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.tables import PARTITION_GRAIN_KEY, StoredTable
from tillhouse.sources.targets import PROCESSED_FILE


@pytest.fixture
def run(spark, capsys):
    def run_job(job: str, *flags: str, **options: object) -> str:
        option_pairs = (
            (f"--{name.replace('_', '-')}", str(value))
            for name, value in options.items()
        )
        main([job, *flags, *(arg for pair in option_pairs for arg in pair)])
        return capsys.readouterr().out

    return run_job


def test_every_job_has_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            main([job.__name__.replace("_", "-"), "--help"])
        assert (
            exc_info.value.code == 0
            and job.__doc__.split()[0] in capsys.readouterr().out
        )


def test_rejects_malformed_date_before_job_starts(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "backfill-table",
                "--source",
                "in",
                "--target",
                "out",
                "--start",
                "1/1/2025",
                "--end",
                "2025-01-02",
            ]
        )
    assert "--start" in capsys.readouterr().err


def test_loads_generated_export_into_star_schema(run, tmp_path, setting):
    setting(PARTITION_GRAIN_KEY, "month")
    stores_path = write_export(
        tmp_path, "store_id,store_location\n1,Quay\n", "stores.csv"
    )
    catalogue_path = write_export(
        tmp_path,
        "product_category,product_type,product_detail\nTea,Chai,Masala Lg\n",
        "menu.csv",
    )
    export_path, table_path, star_path = (
        tmp_path / name for name in ("export", "table", "star")
    )
    run(
        "generate-export",
        stores=stores_path,
        catalogue=catalogue_path,
        target=export_path,
        start="2025-01-01",
        end="2025-01-02",
    )
    daily_reports = json.loads(
        run("catch-up-table", source=export_path, target=table_path, days=1)
    )
    assert [report["period"] for report in daily_reports] == [
        "2025-01-01_2025-01-01",
        "2025-01-02_2025-01-02",
    ]
    assert json.loads(
        run("increment-table", source=export_path, target=table_path)
    ) == {"caught_up": True}
    assert (
        json.loads(run("increment-star", source=table_path, target=star_path))[
            "inserted"
        ]
        == daily_reports[0]["inserted"]
    )
    compaction_report = json.loads(
        run("compact-target", target=table_path, kind="table")
    )
    assert (compaction_report["rows_moved"], len(compaction_report["expired"])) == (
        sum(report["inserted"] for report in daily_reports),
        2,
    )


def test_streaming_job_applies_cleaning_options(spark, run, tmp_path, target):
    (tmp_path / "inbox").mkdir()
    raw_rows = [
        make_raw_line(1, "1", "01/02/2025"),
        make_raw_line(2, "VOID", "01/02/2025"),
    ]
    pq.write_table(
        make_arrow_table(raw_rows, RAW_EXPORT), tmp_path / "inbox" / "lines.parquet"
    )
    mapping_path = write_export(tmp_path, '{"Harbour": "Port"}', "names.json")
    cleaning_options = {
        "locations": mapping_path,
        "rate": 2,
        "date_formats": "MM/dd/yyyy",
    }
    run(
        "stream-into-table",
        "--once",
        source=tmp_path / "inbox",
        target=target,
        **cleaning_options,
    )
    loaded_rows = collect_sorted_rows(
        read_operational_rows(spark, target),
        "transaction_id",
        "store_location",
        "unit_price",
    )
    assert loaded_rows == [("1_20250102", "Port", 6)]
    assert "bad_id" in run("show-rejects", target=target)


def test_imports_existing_processed_file_and_resumes_incremental_load(
    spark, run, tmp_path, target
):
    csv_text = (
        f"{HEADER.replace(';', ',')}\n1_20250104,2025-01-04,,1.0,9.0,Quay,3,45.0,,,\n"
    )
    existing_path = write_export(tmp_path, csv_text, "old.csv")
    assert (
        json.loads(run("import-processed-file", source=existing_path, target=target))
        == 1
    )
    assert collect_sorted_rows(
        CsvFolder(spark, target, PROCESSED_FILE).read(), "transaction_qty", "store_id"
    ) == [(1, 9)]
    report = json.loads(
        run("increment-files", source=write_export(tmp_path), target=target)
    )
    assert (report["period"], report["inserted"]) == ("2025-01-05_2025-01-05", 1)
    stored_df = CsvFolder(spark, target, PROCESSED_FILE).read()
    assert collect_sorted_rows(stored_df, "transaction_id") == [
        ("1_20250104",),
        ("7_20250105",),
    ]


def test_quarantine_supports_export_without_line_numbers(spark, run, tmp_path, target):
    valid_path = str(tmp_path / "passed")
    run(
        "quarantine-export",
        source=write_export(tmp_path),
        target=target,
        passed=valid_path,
    )
    quarantined_rows = collect_sorted_rows(
        StoredTable(spark, target, QUARANTINE).read(), "row_seq", "reasons"
    )
    assert quarantined_rows == [(5, "bad_time"), (6, "bad_date"), (7, "bad_id")]
    assert collect_sorted_rows(
        StoredTable(spark, valid_path, VALID_LINES).read(), "row_seq"
    ) == list(zip([1, 2, 3, 4, 8, 9, 10]))
