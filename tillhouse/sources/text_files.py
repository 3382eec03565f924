"""Read text files as numbered lines, merging lines spanned by a quoted field into one record.

Whether a line continues a quoted field depends on all preceding lines, so Spark reads a multiline CSV file in a
single task. This module keeps large files splittable. A fast first pass, which does not parse fields, records
each split's line count, first line and the lines that affect the quote state. That summary determines every line
number and the few lines that form multiline records; no other lines are shuffled or copied.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    first,
    inline,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from tillhouse.functions.text import has_unclosed_quote
from tillhouse.operators.joins import join_with_size_check, lookup
from tillhouse.operators.merging import keep_first
from tillhouse.runtime import new_scratch_path, pin_partitions
from tillhouse.storage import Folder, written

LINE_KEY = ("file_name", "line_no")

# A file may arrive as a folder matching this pattern, whose part files are read in name order.
MULTIPART_FILE_PATTERN = "file_name=([^/]*)/[^/]*"

_SPLIT_KEY = ("path", "block")
# The parser state between lines is either the starting line number of the open record or one of these sentinels.
_OUTSIDE, _AS_BEFORE = 0, -1


class TextFiles(NamedTuple):
    """All lines and each file's first line, both with the columns `file_name`, `line_no` and `line_text`."""

    lines: DataFrame
    first_lines: DataFrame


def _decode_path(encoded_path: Column) -> Column:
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _relative_file_name(root: str) -> Column:
    """Return a file's path relative to `root`, the URI of a folder, a glob pattern or the file itself."""
    scheme_pattern = "^[^/]*(//[^/]*)?"
    folder = re.sub(r"/[^/]*[*?\[{].*", "", re.sub(scheme_pattern, "", root)) + "/"
    path = _decode_path(regexp_replace("path", scheme_pattern, ""))
    relative_path = substr(path, lit(len(folder) + 1))
    name = when(path.startswith(folder), relative_path).otherwise(
        substring_index(path, "/", -1)
    )
    return when(
        name.rlike(f"^{MULTIPART_FILE_PATTERN}$"),
        _decode_path(regexp_extract(name, MULTIPART_FILE_PATTERN, 1)),
    ).otherwise(name)


def _quote_transition(
    line_no: Column, from_outside: Column, from_inside: Column
) -> Column:
    outside, inside = (
        coalesce(state, lit(_OUTSIDE)).cast("long")
        for state in (from_outside, from_inside)
    )
    return struct(
        line_no.alias("line_no"),
        outside.alias("from_outside"),
        inside.alias("from_inside"),
    )


def _summarize_splits(
    scan_df: DataFrame, root: str, delimiter: str | None
) -> DataFrame:
    """Return one summary row per file split. `shift` is the offset from scan position to line number.

    `steps` lists the state transitions, with the next state from outside (`from_outside`) or inside (`from_inside`) quotes.
    """
    text = col("line_text")
    position = col("place")
    may_be_first = lit(True)
    opens_quote = lit(False)
    stays_quoted = lit(True)
    if delimiter is not None:
        may_be_first = ~text.isin("", "\r")
        has_quote = text.contains('"')
        opens_quote = has_quote & has_unclosed_quote(text, delimiter)
        stays_quoted = ~has_quote | has_unclosed_quote(
            concat(lit('"'), text), delimiter
        )
    marker = when(
        opens_quote | ~stays_quoted,
        struct(position, opens_quote.alias("opens"), stays_quoted.alias("stays")),
    )
    splits_df = scan_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("size"),
        F.max(position).alias("last_place"),
        first(when(may_be_first, struct(position, text)), ignorenulls=True).alias(
            "first"
        ),
        collect_list(marker).alias("marks"),
    )

    def to_transition(line: Column) -> Column:
        line_no = line.place + col("shift")
        return _quote_transition(
            line_no, when(line.opens, line_no), when(line.stays, _AS_BEFORE)
        )

    file_window = Window.partitionBy("file_name").orderBy(*_SPLIT_KEY)
    return (
        splits_df.withColumn("file_name", _relative_file_name(root))
        .withColumn("last_line", F.sum("size").over(file_window))
        .withColumn("first", when(count("first").over(file_window) == 1, col("first")))
        .withColumn("shift", col("last_line") - col("last_place"))
        .withColumn("steps", transform(sort_array("marks"), to_transition))
        .drop("marks", "last_place")
    )


def _with_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the parser `state` after each transition.

    A transition either resets the in-quotes flag to a fixed value, toggles it or leaves it unchanged. The flag is
    therefore the value of the last reset, inverted once for each toggle since.
    """
    opens_quote = col("from_outside") != _OUTSIDE
    stays_quoted = col("from_inside") != _OUTSIDE
    flipped = col("flipped")
    last_reset = last(
        when(opens_quote == stays_quoted, opens_quote != flipped), ignorenulls=True
    ).over(window)
    new_state = when(
        col("was_inside"), nullif("from_inside", lit(_AS_BEFORE))
    ).otherwise(col("from_outside"))
    return (
        transitions_df.withColumn(
            "flipped", count_if(opens_quote & ~stays_quoted).over(window) % 2 == 1
        )
        .withColumn("inside", coalesce(last_reset, lit(False)) != flipped)
        .withColumn("was_inside", lag("inside", default=False).over(window))
        .withColumn("state", last(new_state, ignorenulls=True).over(window))
    )


def _find_multiline_records(splits_df: DataFrame) -> DataFrame:
    """Return the lines that belong to multiline records, with the record's first line number as `start`."""

    def get_end_state(initial_state: int) -> Column:
        def apply_transition(state: Column, transition: Column) -> Column:
            from_inside = when(transition.from_inside == _AS_BEFORE, state).otherwise(
                transition.from_inside
            )
            return when(state == _OUTSIDE, transition.from_outside).otherwise(
                from_inside
            )

        return aggregate("steps", lit(initial_state).cast("long"), apply_transition)

    file_window = Window.partitionBy("file_name").orderBy(*_SPLIT_KEY)
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    end_states_df = splits_df.withColumns(
        {
            "from_outside": get_end_state(_OUTSIDE),
            "from_inside": get_end_state(_AS_BEFORE),
        }
    )
    entry_states_df = _with_quote_state(
        end_states_df.drop("steps"), file_window
    ).select(*_SPLIT_KEY, lag("state").over(file_window).alias("entry"))
    entry_transition = _quote_transition(
        col("last_line") - col("size"), col("entry"), col("entry")
    )
    transitions_df = splits_df.join(entry_states_df, list(_SPLIT_KEY)).select(
        *_SPLIT_KEY,
        "file_name",
        "last_line",
        inline(concat(array(entry_transition), "steps")),
    )
    line_ranges_df = _with_quote_state(transitions_df, split_window).select(
        "file_name",
        col("state").alias("start"),
        expr("line_no + if(state = line_no AND from_inside <= 0, 0, 1) AS low"),
        coalesce(lead("line_no").over(split_window), "last_line").alias("high"),
    )
    return line_ranges_df.filter("start > 0 AND low <= high").selectExpr(
        "file_name", "explode(sequence(low, high)) AS line_no", "start"
    )


def _merge_multiline_records(
    files: TextFiles, splits_df: DataFrame, scratch_path: str
) -> TextFiles:
    multiline_df = written(
        _find_multiline_records(splits_df), f"{scratch_path}/spanned"
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line_text"))).line_text, "\n"
    )
    merged_df = (
        join_with_size_check(files.lines, multiline_df, LINE_KEY, "inner")
        .groupBy("file_name", "start")
        .agg(record_text)
    )
    merged_df = written(merged_df.toDF(*files.lines.columns), f"{scratch_path}/joined")
    candidates_df = merged_df.withColumn("rank", lit(0)).unionByName(
        files.first_lines.withColumn("rank", lit(1))
    )
    return TextFiles(
        join_with_size_check(
            files.lines, multiline_df.drop("start"), LINE_KEY, "left_anti"
        ).union(merged_df),
        written(
            keep_first(candidates_df, ["file_name"], ["line_no", "rank"]).drop("rank"),
            f"{scratch_path}/first-lines",
        ),
    )


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    return lines.withColumn(
        "line_text",
        when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text),
    )


def read_text_files(
    spark: SparkSession,
    path: str,
    delimiter: str | None = None,
    include_paths: Sequence[str] | None = None,
    scratch_path: str | None = None,
) -> TextFiles:
    """Read the files at or under `path` as numbered lines. Raise `FileNotFoundError` if nothing matches.

    Args:
        delimiter: The field delimiter, if quoted fields may span lines. Such lines are merged into one record
            numbered by its starting line, and a file's first line is then its first non-empty line.
        include_paths: The URIs of the files or folders under `path` to read. Defaults to all.
        scratch_path: A new folder for first-pass output, which must exist for as long as the result is used.
    """
    root = Folder(spark, path).uri()
    scratch_path = scratch_path or new_scratch_path(spark, "text-files")
    paths = (
        [root]
        if include_paths is None
        else [re.sub(r"([\\*?\[\]{}])", r"\\\1", uri) for uri in include_paths]
    )
    scan_df = pin_partitions(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    observation = Observation()
    open_quote_splits = count_if(array_max("steps.from_outside") > 0).alias("openings")
    splits_df = written(
        _summarize_splits(scan_df, root, delimiter).observe(
            observation, open_quote_splits
        ),
        f"{scratch_path}/pieces",
    )
    numbered_df = lookup(
        scan_df, splits_df.select(*_SPLIT_KEY, "file_name", "shift"), _SPLIT_KEY
    )
    files = TextFiles(
        numbered_df.selectExpr("file_name", "place + shift AS line_no", "line_text"),
        splits_df.filter("first IS NOT NULL").selectExpr(
            "file_name", "first.place + shift AS line_no", "first.line_text"
        ),
    )
    return TextFiles(
        *map(
            _strip_carriage_return,
            (
                _merge_multiline_records(files, splits_df, scratch_path)
                if observation.get["openings"]
                else files
            ),
        )
    )
