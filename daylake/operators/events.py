"""Clean and aggregate raw app events, whose fields are all strings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.functions.amounts import text_cents
from daylake.functions.text import parse_flag
from daylake.schemas import EVENT_FIELDS, LOAD_DATE

# Raw field -> (typed column name, parser).
CONVERSIONS = {
    "is_lat": ("limits_tracking", parse_flag),
    "event_time": ("event_ts", dates.parse_utc_time),
    "revenue": ("revenue_cents", text_cents),
}


def event_business_date() -> Column:
    """Return the event's business date, or null if its timestamp is invalid."""
    return dates.business_date(dates.parse_utc_time("event_time"))


def cast_event_fields(events: DataFrame) -> DataFrame:
    """Add ``limits_tracking``, ``event_ts``, ``revenue_cents`` and ``problems`` columns.

    ``problems`` is a comma-separated list of non-null fields that failed to parse, or null if none.
    """
    typed_events = events.withColumns(
        {
            typed_col: parse(raw_col)
            for raw_col, (typed_col, parse) in CONVERSIONS.items()
        }
    )
    failed_fields = [
        F.when(F.col(raw_col).isNotNull() & F.col(typed_col).isNull(), raw_col)
        for raw_col, (typed_col, _) in CONVERSIONS.items()
    ]
    return typed_events.withColumn(
        "problems", F.nullif(F.concat_ws(",", *failed_fields), F.lit(""))
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate on ``event_id``, keeping the first load, and add ``n_copies`` and ``last_loaded``.

    Ties within a load date are broken by field values, nulls last, so the result does not depend on
    row order. Events with a null id cannot be deduplicated, so all are kept and skip the shuffle.
    """
    fields = [field for field in EVENT_FIELDS if field != "event_id"]
    sort_keys = [F.col(LOAD_DATE)]
    for field in fields:
        sort_keys += [F.col(field).isNull().alias(f"no_{field}"), F.col(field)]
    deduped_events = (
        events.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.min(F.struct(*sort_keys)).alias("kept"),
            F.count("*").alias("n_copies"),
            F.max(LOAD_DATE).alias("last_loaded"),
        )
        .select("event_id", "kept.*", "n_copies", "last_loaded")
    )
    null_id_events = events.filter(F.col("event_id").isNull()).withColumns(
        {"n_copies": F.lit(1).cast("long"), "last_loaded": F.col(LOAD_DATE)}
    )
    columns = [*EVENT_FIELDS, LOAD_DATE, "n_copies", "last_loaded"]
    return deduped_events.select(columns).union(null_id_events.select(columns))


def daily_summary(events: DataFrame) -> DataFrame:
    """Count events, distinct devices and customers, and sum revenue per load date and event name."""
    return (
        events.withColumn("cents", text_cents("revenue"))
        .groupBy(LOAD_DATE, "event_name")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("device_id").alias("n_devices"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.zeroifnull(F.sum("cents")).alias("revenue_cents"),
            (F.count("revenue") - F.count("cents")).alias("n_bad_revenue"),
        )
    )


def limited_tracking_share(events: DataFrame) -> DataFrame:
    """Compute the share of events with limited ad tracking per load date, app and platform.

    Events with a null or invalid flag are counted separately and excluded from the denominator.
    """
    flag = F.col("flag")
    return (
        events.withColumn("flag", parse_flag("is_lat"))
        .groupBy(LOAD_DATE, "app_id", F.lower("platform").alias("platform"))
        .agg(
            F.count_if(flag).alias("n_true"),
            F.count_if(~flag).alias("n_false"),
            F.count_if(flag.isNull()).alias("n_unknown"),
        )
        .withColumn(
            "lat_share", F.try_divide("n_true", F.col("n_true") + F.col("n_false"))
        )
    )


def lateness_distribution(events: DataFrame) -> DataFrame:
    """Compute a histogram of event lag (days from business date to load date) per load date.

    ``cumulative_share`` is the fraction of a load covered by a reload with that lookback period.
    Window functions run over the histogram (one row per lag) rather than the raw events.
    """
    lag = F.date_diff(LOAD_DATE, event_business_date()).alias("lag_days")
    histogram = events.groupBy(LOAD_DATE, lag).agg(F.count("*").alias("n_events"))
    n_with_known_lag = F.sum(F.when(F.col("lag_days").isNotNull(), F.col("n_events")))
    day_window = Window.partitionBy(LOAD_DATE)
    share = F.try_divide(
        n_with_known_lag.over(day_window.orderBy("lag_days")),
        n_with_known_lag.over(day_window),
    )
    return histogram.withColumn("cumulative_share", share)
