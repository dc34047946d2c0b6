"""Jobs that merge incremental batches into a stored table.

The table records the ID (``delivery``) of every applied batch. Merges are idempotent, so an
interrupted job can be retried with the same arguments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import letter_tokens
from tallyforge.functions.vectors import bag_of_words
from tallyforge.operators.ranking import top_k_per_group
from tallyforge.operators.trips import clean_trips, earnings_totals, mean_earnings
from tallyforge.sources.datasets import read_pages, read_trips
from tallyforge.sources.local import create_local_df
from tallyforge.sources.stored_table import BatchId, StoredTable
from tallyforge.sources.tables import is_parquet_path


def merge_earnings(
    spark: SparkSession, trips_path: str, delivery: str, table_folder: str
) -> DataFrame:
    """Merge a batch of trips into the table of per-minute earnings by taxi driver.

    The table stores counts and sums rather than means, so trips are weighted equally across
    batches. Returns ``(hack_license, n_trips, per_minute)`` after the merge.
    """
    table = StoredTable(spark, table_folder)
    totals = earnings_totals(clean_trips(read_trips(spark, trips_path)), "hack_license")
    table.add(totals, ["hack_license"], BatchId(delivery))
    return mean_earnings(table.read())


def merge_term_index(
    spark: SparkSession, pages_path: str, delivery: str, table_folder: str
) -> DataFrame:
    """Upsert a batch of new and revised pages into the index of term counts per page.

    The revision with the highest ``line_no`` is kept regardless of arrival order, so the batch
    must be a Parquet table with the dump's original line numbers. Each page is stored as one row,
    which a newer revision fully replaces even if it has no terms. Returns
    ``(doc_id, term, line_no, n)`` after the merge.
    """
    if not is_parquet_path(pages_path):
        raise ValueError(
            f"text files have no line numbers to order revisions by: {pages_path}"
        )
    table = StoredTable(spark, table_folder)
    terms = bag_of_words(letter_tokens(F.col("text"))).alias("terms")
    pages = read_pages(spark, pages_path).select("doc_id", "line_no", terms)
    latest = top_k_per_group(pages, "doc_id", 1, F.desc("line_no")).drop("rank")
    table.upsert(latest, "doc_id", "line_no", BatchId(delivery))
    entries = table.read().select("doc_id", "line_no", F.inline("terms"))
    return entries.select("doc_id", "term", "line_no", "n")


def list_superseded(spark: SparkSession, table_folder: str) -> DataFrame:
    """List the folders that a stored table no longer uses.

    They are safe to delete when nothing is writing to the table or reading an older version of it.
    """
    folders = StoredTable(spark, table_folder).superseded_folders()
    return create_local_df(spark, zip(folders), "path string")
