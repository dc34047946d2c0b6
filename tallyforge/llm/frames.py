"""DataFrame helpers shared by several operators. All of them run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.ordering import unique_column_name
from tallyforge.operators.ranking import top_k_per_group
from tallyforge.runtime import fits_broadcast, materialize


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def prepare_join_lookup(lookup: DataFrame, weight: Column | None = None) -> DataFrame:
    """Materialize the lookup side of a join, and add a broadcast hint if it is small enough.

    For sizing, each row counts as ``weight`` narrow rows. Larger lookups use a sort-merge join,
    where adaptive query execution splits skewed partitions.
    """
    materialized = materialize(lookup)
    n_rows = (
        materialized.count()
        if weight is None
        else materialized.agg(F.sum(weight)).first()[0] or 0
    )
    return materialized.hint(
        "broadcast" if fits_broadcast(lookup.sparkSession, n_rows) else "merge"
    )


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on identically named keys using null-safe equality."""
    aliases = {key: unique_column_name(df, f"matched_{key}") for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def deduplicate_by_key(df: DataFrame, key: str, *extra_keys: str) -> DataFrame:
    """Keep the minimum row per ``key`` and ``extra_keys``. Only duplicate-key rows are shuffled."""
    duplicate_keys = prepare_join_lookup(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return df
    candidates = null_safe_join(df, duplicate_keys, [key], "left_semi")
    deduped = candidates.groupBy(key, *extra_keys).agg(
        F.min(F.struct("*")).alias("row")
    )
    return null_safe_join(df, duplicate_keys, [key], "left_anti").union(
        deduped.select("row.*")
    )


def sample_texts(labelled: DataFrame, labels: Sequence[object], size: int) -> DataFrame:
    """Sample at most ``size`` distinct texts for each of ``labels``, as ``(label, text)``.

    Sampling is based on a hash of the text and filters rows before any text is shuffled. The
    sampling rate depends on the distinct text count, so duplicates do not affect the sample.
    """
    hashed = labelled.filter(F.col("label").isin(*labels)).withColumn(
        "text", F.xxhash64("text")
    )
    totals = materialize(
        hashed.groupBy("label").agg(F.count_distinct("text").alias("n"))
    )
    is_sampled = F.pmod(F.xxhash64("text"), "n") < size
    sampled = labelled.join(F.broadcast(totals), "label").filter(is_sampled)
    distinct_texts = sampled.select("label", "text").distinct()
    return top_k_per_group(distinct_texts, "label", size, F.hash("text"), "text").drop(
        "rank"
    )
