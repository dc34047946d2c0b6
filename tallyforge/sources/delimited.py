"""Readers for CSV files whose columns are identified by header or by position.

Compressed files need no option: Spark picks the codec by extension, and splits bzip2 files.
"""

import csv
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyforge.runtime import scratch_folder
from tallyforge.sources.places import (
    FILE_SPLIT_COLUMN,
    with_row_numbers,
    with_file_split,
)
from tallyforge.sources.records import (
    LINE_NUMBER_COLUMN,
    has_multiline_records,
    read_multiline_records,
)

# Quotes inside a quoted field are doubled, and a backslash is a literal character (RFC 4180).
CSV_DIALECT = {"quote": '"', "escape": '"'}

# Non-finite floats as written by Python and pandas. "NaN" and "Infinity" are also accepted.
SPECIAL_FLOATS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'

# The parser ends a record at U+FFFF and skips a leading U+FEFF, so escape both before parsing.
ESCAPE = "\ue000"
ESCAPE_SEQUENCES = {
    ESCAPE: f"{ESCAPE}0",
    "\uffff": f"{ESCAPE}1",
    "\ufeff": f"{ESCAPE}2",
}


def normalize_names(names: Sequence[str]) -> list[str]:
    """Normalize header names for use as column names.

    Dots and spaces become underscores, and duplicate names are suffixed with their position.
    Raises ``ValueError`` if any names still collide.
    """
    sanitized = [re.sub(r"[. ]", "_", name) for name in names]
    counts = Counter(name.lower() for name in sanitized)
    unique = [
        f"{name}{i}" if counts[name.lower()] > 1 else name
        for i, name in enumerate(sanitized)
    ]
    if len({name.lower() for name in unique}) < len(unique):
        raise ValueError(f"column names collide once normalized: {list(names)}")
    return unique


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of ``df`` using :func:`normalize_names`."""
    return df.toDF(*normalize_names(df.columns))


def read_header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Return the raw column names from the first line of the files at ``path``."""
    header_row = spark.read.text(path).first()
    if header_row is None:
        raise ValueError(f"no header line in {path}")
    return next(csv.reader([header_row.value], delimiter=sep))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    sep: str = ",",
    multi_line: bool = True,
    place: str | None = None,
) -> DataFrame:
    """Read CSV files that share the same header, splitting large files across tasks.

    Returns the ``schema`` columns found in the header, matched case-insensitively by normalized
    name. Values that cannot be parsed as their type become null. Without a schema, all columns
    are returned and their types are inferred, which requires an extra scan. If the column named
    by ``place`` is missing from the files, it is added as an ID that increases in record order.

    Quoted values may contain line breaks. Detecting them requires a separate scan; disable
    ``multi_line`` to skip it for files that are known to have none.
    """
    header = read_header(spark, path, sep)
    names = normalize_names(header)
    declared = {field.name.lower(): field for field in schema or []}
    types = [
        declared[n.lower()].dataType if n.lower() in declared else StringType()
        for n in names
    ]
    options = {"sep": sep, **CSV_DIALECT, **SPECIAL_FLOATS}
    is_multiline = multi_line and has_multiline_records(spark, path, sep)
    if is_multiline:
        df = _parse_records(
            read_multiline_records(spark, path, sep), names, schema and types, options
        )
    else:
        reader = spark.read.options(header=True, inferSchema=True, **options)
        # Spark can validate each file's header against the first only if the names are unique.
        check_header = len({name.lower() for name in header}) == len(header)
        read_schema = schema and StructType(
            [*map(StructField, header if check_header else names, types)]
        )
        df = with_file_split(
            reader.csv(path, read_schema, enforceSchema=not check_header)
        )
        df = df.toDF(*names, FILE_SPLIT_COLUMN)

    if place and place not in map(str.lower, names):
        df = (
            df.withColumnRenamed(LINE_NUMBER_COLUMN, place)
            if is_multiline
            else with_row_numbers(df, place)
        )
    present = {name.lower() for name in df.columns}
    projection = [
        F.col(key).alias(field.name)
        for key, field in declared.items()
        if key in present
    ]
    return (
        df.select(*projection)
        if schema
        else df.drop(FILE_SPLIT_COLUMN, LINE_NUMBER_COLUMN)
    )


def field_count(line: Column) -> Column:
    """Count the comma-separated fields in ``line``, ignoring commas inside quoted fields."""
    without_quoted = F.regexp_replace(line, QUOTED_FIELD_PATTERN, "")
    return F.size(
        F.split(F.when(line.contains('"'), without_quoted).otherwise(line), ",")
    )


def parse_fields(
    records_df: DataFrame, schema: StructType, options: Mapping[str, str] = CSV_DIALECT
) -> DataFrame:
    """Parse the CSV ``record`` column and add the fields of ``schema``. Supports streaming.

    The parsed struct is expanded by a generator so that downstream filters do not each parse the
    record again.
    """
    record = F.col("record")
    for character, escaped in ESCAPE_SEQUENCES.items():
        record = F.replace(record, F.lit(character), F.lit(escaped))
    parsed_df = records_df.select(
        "*", F.inline(F.array(F.from_csv(record, schema.toDDL(), options)))
    )
    string_columns = (field.name for field in schema if field.dataType == StringType())
    return parsed_df.withColumns(
        {name: _unescape_text(parsed_df[name]) for name in string_columns}
    )


def parse_positional(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the lines in ``value``, dropping those whose field count does not match ``schema``.

    Spark's CSV reader pads or truncates such lines and no longer detects them after column
    pruning, so fields are counted on the raw line. Supports streaming.
    """
    valid_df = lines_df.where(field_count(F.col("value")) == len(schema))
    return parse_fields(valid_df.select(F.col("value").alias("record")), schema).drop(
        "record"
    )


def read_data_lines(
    spark: SparkSession, path: str, *, header: bool = False
) -> DataFrame:
    """Read text lines into ``value``. If ``header`` is set, drop all lines equal to the first."""
    lines_df = spark.read.text(path)
    header_row = lines_df.first() if header else None
    return (
        lines_df
        if header_row is None
        else lines_df.where(F.col("value") != header_row.value)
    )


def read_positional_csv(
    spark: SparkSession, path: str, schema: StructType, *, header: bool = False
) -> DataFrame:
    """Read comma-separated files by field position, dropping lines with the wrong field count."""
    return parse_positional(read_data_lines(spark, path, header=header), schema)


def _parse_records(
    records_df: DataFrame,
    names: list[str],
    types: list[DataType] | None,
    options: dict[str, str],
) -> DataFrame:
    """Parse CSV records into columns, inferring their types if none are given.

    Spark infers types only from files, so inference first writes the records out, one per line.
    """
    spark = records_df.sparkSession
    if types is None:
        folder = scratch_folder(spark, "records")
        records_df.select(F.translate("record", "\r\n", "__")).write.text(folder)
        inferred_df = spark.read.csv(folder, inferSchema=True, **options)
        types = [field.dataType for field in inferred_df.schema]
    padded_types = chain(types, repeat(StringType()))
    schema = StructType([*map(StructField, names, padded_types)])
    return parse_fields(records_df, schema, options).drop("record")


def _unescape_text(text: Column) -> Column:
    unescaped = text
    for character, escaped in reversed(ESCAPE_SEQUENCES.items()):
        unescaped = F.replace(unescaped, F.lit(escaped), F.lit(character))
    return F.when(text.contains(ESCAPE), unescaped).otherwise(text)
