"""Running totals of app events by business date and app."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daylake.functions import dates
from daylake.functions.amounts import text_cents
from daylake.operators.keyed import lookup
from daylake.runtime import as_struct, materialize
from daylake.sources import tables
from daylake.streaming.batches import BATCH, RollingTable, run_batches

_BUSINESS_DATE = "business_date"
_TOTALS_SCHEMA = (
    f"{_BUSINESS_DATE} date, app_id string, n_events long, revenue_cents long"
)
_EVENT_SCHEMA = f"event_id string, event_ts timestamp_ntz, app_id string, revenue string, {_BUSINESS_DATE} date"


def keep_totals(
    events: DataFrame, totals_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Add each new event to the totals for its business date, however late it arrives.

    Events are deduplicated on ID, time, app and revenue. Duplicates can arrive arbitrarily late,
    so all events are retained in a table partitioned by business date instead of in streaming
    state, and each batch reads only the partitions it needs. Each batch derives a new snapshot of
    the totals from the previous one, so replays do not double count.
    """
    totals_table = RollingTable(totals_path, _TOTALS_SCHEMA)
    valid_events_df = (
        events.withColumn("event_ts", dates.parse_utc_time("event_time"))
        .filter(F.isnotnull("event_id") & F.isnotnull("event_ts"))
        .withColumn(_BUSINESS_DATE, dates.business_date("event_ts"))
        .select(as_struct(_EVENT_SCHEMA).names)
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = _deduplicate_across_batches(
            batch_df, batch_id, f"{totals_path}/_seen"
        ).select(
            _BUSINESS_DATE,
            "app_id",
            F.lit(1).alias("n_events"),
            F.zeroifnull(text_cents("revenue")).alias("revenue_cents"),
        )
        updated_totals_df = (
            totals_table.read(batch_df.sparkSession, batch_id - 1)
            .unionByName(new_events_df)
            .groupBy(_BUSINESS_DATE, "app_id")
            .agg(*(F.sum(name).alias(name) for name in ("n_events", "revenue_cents")))
        )
        totals_table.write(updated_totals_df, batch_id)

    return run_batches(valid_events_df, update_totals, checkpoint, every)


def read_current_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Read the totals as of the latest batch."""
    return RollingTable(totals_path, _TOTALS_SCHEMA).read(spark)


def _deduplicate_across_batches(
    batch_df: DataFrame, batch_id: int, seen_path: str
) -> DataFrame:
    """Record and return the distinct events not seen in any earlier batch."""
    incoming_df = materialize(batch_df.distinct(), "events")
    schema = f"{_EVENT_SCHEMA}, {BATCH} long"
    business_dates = tables.collect_distinct_dates(incoming_df, _BUSINESS_DATE)
    seen_df = tables.read_days(
        batch_df.sparkSession, seen_path, schema, business_dates, _BUSINESS_DATE
    )
    prior_events_df = seen_df.filter(F.col(BATCH) < batch_id).drop(BATCH)
    new_events_df = materialize(
        lookup(incoming_df, prior_events_df, incoming_df.columns, "left_anti"),
        "new-events",
    )
    output_df = tables.rebalance(new_events_df, _BUSINESS_DATE).withColumn(
        BATCH, F.lit(batch_id)
    )
    tables.overwrite_partitions(output_df, seen_path, (_BUSINESS_DATE, BATCH))
    return new_events_df
