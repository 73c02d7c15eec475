"""Invoice feed operators. A delivery is a row of ``file_id, store, extract_day, landed_at, body``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions import json_text, variants
from daylake.functions.amounts import parse_json_cents
from daylake.functions.text import sha256
from daylake.operators.json_files import explode_records
from daylake.operators.keyed import earliest_per_key, latest_per_key, filter_by_ids
from daylake.operators.ordered import OrderedGroups
from daylake.runtime import materialize
from daylake.schemas import LOAD_DATE

# A later delivery for the same store and day overwrites the earlier one.
DELIVERY_KEY = ("store", "extract_day")
DELIVERY_ORDER = ("landed_at", "file_id")


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per store and day, selected without reading or sorting ``body``."""
    latest = latest_per_key(
        _select_delivery_metadata(deliveries), DELIVERY_KEY, DELIVERY_ORDER
    )
    return filter_by_ids(deliveries, latest, "file_id")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery per store and day."""
    earliest = earliest_per_key(
        _select_delivery_metadata(deliveries), DELIVERY_KEY, DELIVERY_ORDER
    )
    return filter_by_ids(deliveries, earliest, "file_id")


def control_totals(deliveries: DataFrame) -> DataFrame:
    """Compute invoice, item and amount totals per delivery for reconciliation, without a shuffle."""
    variants.allow_duplicate_keys(deliveries.sparkSession)
    invoices = json_text.parse_records(
        "body", "invoice_id string, total variant, items variant"
    )
    invoice_summaries = F.transform(
        invoices,
        lambda invoice: F.struct(
            invoice["invoice_id"].alias("id"),
            variants.length(invoice["items"]).alias("n_items"),
            parse_json_cents(invoice["total"]).alias("cents"),
        ),
    )

    def count_elements(array_col: Column) -> Column:
        return F.zeroifnull(F.array_size(array_col)).cast("long")

    def sum_elements(array_col: str) -> Column:
        zero = F.lit(0).cast("long")
        return F.zeroifnull(
            F.aggregate(array_col, zero, lambda acc, x: acc + F.zeroifnull(x))
        )

    return deliveries.withColumn("facts", invoice_summaries).select(
        F.col("extract_day").alias(LOAD_DATE),
        "store",
        count_elements(F.col("facts")).alias("n_invoices"),
        count_elements(F.array_distinct(F.array_compact("facts.id"))).alias(
            "n_distinct"
        ),
        sum_elements("facts.n_items").alias("n_items"),
        sum_elements("facts.cents").alias("total_cents"),
        count_elements(F.filter("facts.cents", lambda cents: cents.isNull())).alias(
            "n_without_total"
        ),
    )


def flatten_items(deliveries: DataFrame) -> DataFrame:
    """Explode invoices to one row per item, numbered by position. Empty invoices keep one row."""
    invoices = explode_records(
        deliveries, "invoice_id string, items variant", DELIVERY_KEY
    )
    items = F.posexplode_outer(variants.array_elements("items")).alias(
        "position", "item"
    )
    return invoices.select("*", items).select(
        F.col("extract_day").alias(LOAD_DATE),
        "store",
        "invoice_id",
        (F.col("position") + 1).alias("item_no"),
        variants.as_text("item", "$.sku").alias("sku"),
        variants.as_text("item", "$.description").alias("description"),
        variants.as_number(variants.get_path("item", "$.qty")).alias("qty"),
        parse_json_cents(variants.get_path("item", "$.price")).alias("price_cents"),
    )


def redelivery_diff(deliveries: DataFrame) -> DataFrame:
    """Count the invoices kept, added and removed by each redelivery versus the previous delivery.

    Invoices match on id, status, total and item count, and duplicates are counted individually.
    Both sides are counted in a single aggregation, which avoids a pairwise join of invoices. If a
    store and day has only one delivery, it is not parsed.
    """
    variants.allow_duplicate_keys(deliveries.sparkSession)
    pair_cols = ["file_id", "previous_file_id"]
    history = OrderedGroups.of(
        _select_delivery_metadata(deliveries), DELIVERY_KEY, DELIVERY_ORDER
    )
    pairs = (
        history.with_previous("previous_file_id", F.col("file_id"))
        .rows.select(pair_cols)
        .dropna()
    )
    files_to_compare = materialize(
        pairs.withColumn("side", F.explode(F.array(*pair_cols))), "redeliveries"
    )
    bodies = deliveries.select(F.col("file_id").alias("side"), "body").join(
        files_to_compare, "side"
    )
    invoice_schema = "invoice_id string, status string, total variant, items variant"
    invoice = F.col("invoice")
    is_new = F.col("side") == F.col("file_id")
    invoice_counts = (
        bodies.withColumn("digest", sha256("body"))
        .withColumn(
            "invoice", F.explode_outer(json_text.parse_records("body", invoice_schema))
        )
        .groupBy(
            *pair_cols,
            invoice["invoice_id"],
            invoice["status"],
            parse_json_cents(invoice["total"]),
            variants.length(invoice["items"]),
        )
        .agg(
            F.count_if(invoice.isNotNull() & is_new).alias("n_new"),
            F.count_if(invoice.isNotNull() & ~is_new).alias("n_old"),
            F.min("digest").alias("least_digest"),
            F.max("digest").alias("greatest_digest"),
        )
    )
    n_unchanged = F.sum(F.least("n_new", "n_old"))
    return invoice_counts.groupBy(*pair_cols).agg(
        n_unchanged.alias("n_kept"),
        (F.sum("n_new") - n_unchanged).alias("n_added"),
        (F.sum("n_old") - n_unchanged).alias("n_removed"),
        (F.min("least_digest") == F.max("greatest_digest")).alias("same_bytes"),
    )


def _select_delivery_metadata(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(*DELIVERY_KEY, *DELIVERY_ORDER)
