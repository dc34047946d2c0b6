"""Streaming queries over taxi trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.operators.fare_models import fare_line
from tallyforge.operators.ranking import SCORE_DECIMALS
from tallyforge.operators.skew import broadcast_or_salted_join
from tallyforge.operators.trips import clean_trips, leaderboard_totals, leaderboards
from tallyforge.runtime import materialize
from tallyforge.sources.stored_table import BatchId, StoredTable
from tallyforge.streaming.sinks import append_stream, for_each_batch, publish_aggregate


def start_clean_trips_stream(
    trips: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Append valid trips to a table. Read it with ``read_appended``."""
    return append_stream(clean_trips(trips), folder, every)


def keep_fare_line(
    trips: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``(n_trips, slope, intercept)`` of fare regressed on distance. State is one row."""
    return publish_aggregate(fare_line(trips), folder, every)


def keep_leaderboards(
    trips: DataFrame, folder: str, *, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Maintain ``(ranking, rank, code, score)`` for the top ``k`` taxis and drivers.

    Any code may enter the top ``k`` later, so a second table stores the totals of all codes. Each
    batch ranks only the previous leaders and the codes it updated. A full re-rank is needed only
    if a leader has dropped far enough that an unchanged code may now outrank it.
    """

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        top_k_table = StoredTable(batch.sparkSession, folder)
        totals_table = StoredTable(batch.sparkSession, f"{folder}/totals")
        deltas = materialize(leaderboard_totals(batch))
        totals_table.add(deltas, ["ranking", "code"], batch_id)
        if top_k_table.exists():
            top_k_table.replace(
                _refresh_leaderboards(
                    top_k_table.read(), deltas, totals_table.read(), k
                )
            )
        else:
            top_k_table.replace(leaderboards(totals_table.read(), k))

    return for_each_batch(clean_trips(trips), process_batch, folder, every)


def keep_daily_activity(
    trips: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``(medallion, pickup_date, n_trips, takings)``, clustered by date.

    Late-arriving trips update their pickup date, and each batch writes only the dates it contains.
    """

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        daily_totals = batch.groupBy("medallion", "pickup_date").agg(
            F.count("*").alias("n_trips"), F.sum("total_amount").alias("takings")
        )
        StoredTable(batch.sparkSession, folder).add(
            daily_totals, ["pickup_date", "medallion"], batch_id
        )

    pickup_date = F.col("pickup_datetime").cast("date").alias("pickup_date")
    dated_trips = clean_trips(trips).select("medallion", pickup_date, "total_amount")
    return for_each_batch(dated_trips.dropna(), process_batch, folder, every)


def _refresh_leaderboards(
    previous: DataFrame, deltas: DataFrame, totals: DataFrame, k: int
) -> DataFrame:
    codes = deltas.select("code").union(previous.select("code")).distinct()
    candidates = broadcast_or_salted_join(
        totals, codes, "code", deltas.count() + previous.count(), "left_semi"
    )
    updated = materialize(leaderboards(candidates, k))
    old_cutoffs = _get_leaderboard_cutoffs(previous)
    new_cutoffs = _get_leaderboard_cutoffs(updated.filter(F.col("rank") == k))
    cutoffs_met = all(
        name in new_cutoffs and new_cutoffs[name] <= old_cutoffs[name]
        for name in old_cutoffs
    )
    return updated if cutoffs_met else leaderboards(totals, k)


def _get_leaderboard_cutoffs(top_k: DataFrame) -> dict[str, tuple]:
    """Return the sort key of the last entry in each ranking. Smaller keys rank higher."""
    sort_key = F.struct(-F.round("score", SCORE_DECIMALS), "code")
    return dict(top_k.groupBy("ranking").agg(F.max(sort_key)).collect())
