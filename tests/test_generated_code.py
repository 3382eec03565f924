"""Tests that the code Spark generates to process raw lines stays within the JVM's JIT method size limit."""

from __future__ import annotations

import re

from tests.samples import write_export
from tillhouse.operators.cleaning import clean_sales
from tillhouse.sources.raw_files import read_raw_export

# HotSpot interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def test_parsing_and_cleaning_codegen_stays_within_jit_limit(
    spark, tmp_path, setting, capsys
):
    setting("spark.sql.adaptive.enabled", "false")
    clean_sales(read_raw_export(spark, write_export(tmp_path))).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES
