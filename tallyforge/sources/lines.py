"""Line-oriented inputs: dumps of one tagged document per line, and page-category links."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sources.places import with_row_numbers, with_file_split

# Document line format: <doc id="ID" url="..." title="...">TEXT</doc>
ID_START = 'id="'
ID_END = '" url='
TEXT_START = '">'
CLOSING_TAG_LENGTH = len("</doc>")

# A link line starts with two non-empty CSV fields, each optionally quoted.
LINK_FIELD_PATTERN = r'("(?:[^"]++|"")++"|[^,"]++)'
LINK_PATTERN = rf"\A{LINK_FIELD_PATTERN},{LINK_FIELD_PATTERN}(?:,|\z)"


def read_text_lines(
    spark: SparkSession, path: str, first_line_no: int | None = 1
) -> DataFrame:
    """Read lines as ``(line_no, raw_line)``, numbered in order of file name and position.

    Numbering requires a checkpoint. If ``first_line_no`` is ``None``, ``line_no`` is null.
    """
    lines_df = spark.read.text(path)
    if first_line_no is None:
        lines_df = lines_df.withColumn("line_no", F.lit(None).cast("long"))
    else:
        lines_df = with_row_numbers(with_file_split(lines_df), "line_no", first_line_no)
    return lines_df.select("line_no", F.col("value").alias("raw_line"))


def parse_documents(lines_df: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with ``doc_id`` and ``text``, skipping malformed lines.

    A valid line contains the three delimiters in order, followed by room for a closing tag.
    The text is everything after the third delimiter except the last six characters, which are
    assumed to be the closing tag and are not validated.
    """
    line = F.col("raw_line")
    id_delim_pos = F.position(F.lit(ID_START), line)
    id_start = id_delim_pos + len(ID_START)
    id_end = F.position(F.lit(ID_END), line, id_start)
    text_delim_pos = F.position(F.lit(TEXT_START), line, id_end + len(ID_END))
    text_start = text_delim_pos + len(TEXT_START)
    text_length = F.length(line) - CLOSING_TAG_LENGTH - text_start + 1
    return (
        lines_df.filter(
            (id_delim_pos > 0)
            & (id_end > 0)
            & (text_delim_pos > 0)
            & (text_length >= 0)
        )
        .withColumn("doc_id", line.substr(id_start, id_end - id_start))
        .withColumn("text", line.substr(text_start, text_length))
        .drop("raw_line")
    )


def parse_links(lines_df: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with ``doc_id`` and ``category``, skipping malformed lines.

    Commas and quotes inside quoted fields are preserved. Values are not trimmed, and extra fields
    are ignored.
    """
    line = F.col("raw_line")
    capture_groups = {"doc_id": 1, "category": 2}
    # Make the fields non-nullable so that null checks added by joins do not repeat the extraction.
    fields = {
        name: F.coalesce(F.regexp_extract(line, LINK_PATTERN, group), F.lit(""))
        for name, group in capture_groups.items()
    }
    links_df = (
        lines_df.filter(line.rlike(LINK_PATTERN)).withColumns(fields).drop("raw_line")
    )
    return links_df.withColumns(
        {name: _unquote(F.col(name)) for name in capture_groups}
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
