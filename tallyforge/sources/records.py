"""Reassemble multiline CSV records, whose quoted values contain line breaks.

A line with an odd number of quotes opens or closes a multiline value, and opening and closing
lines alternate within a file. Only these boundary lines are sorted, and only the lines they span
are shuffled, so files remain splittable.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.ordering import with_group_row_index
from tallyforge.operators.skew import broadcast_or_salted_join
from tallyforge.runtime import materialize
from tallyforge.sources.places import (
    FILE_SPLIT_COLUMN,
    with_row_numbers,
    with_file_split,
)

LINE_NUMBER_COLUMN = "file_line"


def has_multiline_records(spark: SparkSession, path: str, sep: str) -> bool:
    """Return whether any quoted value in the files may contain a line break."""
    return spark.read.text(path).filter(_has_boundary_quote(sep)).count() > 0


def read_multiline_records(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Return each non-header ``record`` with its starting line number.

    An unterminated quoted value stops at the end of its line. Raises ``ValueError`` if the files
    have different headers.
    """
    lines_df = with_row_numbers(
        with_file_split(spark.read.text(path, lineSep="\n")), LINE_NUMBER_COLUMN
    )
    lines_df = lines_df.select(
        F.col(FILE_SPLIT_COLUMN)["file_path"].alias("file"), LINE_NUMBER_COLUMN, "value"
    )
    boundaries_df = materialize(lines_df.filter(_has_boundary_quote(sep)).drop("value"))
    boundary_pairs = with_group_row_index(
        boundaries_df, "file", [LINE_NUMBER_COLUMN], "turn"
    ).groupBy("file", F.expr("turn div 2"))
    spans_df = boundary_pairs.agg(
        F.min(LINE_NUMBER_COLUMN).alias("first"),
        F.max(LINE_NUMBER_COLUMN).alias("last"),
    )
    span_lines_df = materialize(
        spans_df.select(
            "first", F.explode(F.sequence("first", "last")).alias(LINE_NUMBER_COLUMN)
        )
    )

    joined_df = broadcast_or_salted_join(
        lines_df, span_lines_df, LINE_NUMBER_COLUMN, span_lines_df.count(), "left"
    )
    concatenated = F.expr(
        f"listagg(value, '\\n') WITHIN GROUP (ORDER BY {LINE_NUMBER_COLUMN})"
    )
    multiline_df = (
        joined_df.filter("first IS NOT NULL").groupBy("first").agg(concatenated)
    )
    records_df = (
        joined_df.filter("first IS NULL")
        .select(LINE_NUMBER_COLUMN, "value")
        .union(multiline_df)
    )

    record = F.rtrim("value", F.lit("\r"))
    headers_df = (
        lines_df.filter(record != "")
        .groupBy("file")
        .agg(F.min_by(record, LINE_NUMBER_COLUMN).alias("header"))
    )
    headers = [row.header for row in headers_df.select("header").distinct().take(2)]
    if len(headers) > 1:
        raise ValueError(f"the files in {path} have different headers: {headers}")
    return records_df.filter(~record.isin("", *headers)).select(
        LINE_NUMBER_COLUMN, record.alias("record")
    )


def _has_boundary_quote(sep: str) -> Column:
    """Match lines that open or close a multiline value, ignoring a lone quote mid-field."""
    line, sep_pattern = F.col("value"), re.escape(sep)
    has_odd_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    return (
        line.contains('"')
        & has_odd_quotes
        & line.rlike(f'(^|{sep_pattern})"|"({sep_pattern}|$)')
    )
