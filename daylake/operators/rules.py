"""Raw-to-trusted rules, written as Spark SQL expressions so they can be set in a config file."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions import dates, variants
from daylake.functions.amounts import parse_json_cents
from daylake.functions.text import empty_to_null, matches
from daylake.operators.events import event_business_date, cast_event_fields
from daylake.operators.keyed import earliest_per_key, latest_per_key
from daylake.schemas import EVENT_FIELDS, LOAD_DATE, SOURCE_FILE

FAILED_RULES = "broken_rules"
N_SOURCE_ROWS = "_n_source_rows"
IS_TRUSTED = "_is_trusted"


@dataclass(frozen=True)
class Rules:
    """Rules that transform, validate and deduplicate raw rows, applied in the order listed."""

    prepare: Callable[[DataFrame], DataFrame] | None = None
    """Python function that casts the raw columns to their target types."""
    columns: Mapping[str, str] = field(default_factory=dict)
    """Columns to add or replace; each may reference earlier ones."""
    require: Mapping[str, str] = field(default_factory=dict)
    """Named validation conditions. A row is rejected if any is false or null."""
    key: Sequence[str] = ()
    """Deduplication key columns. One row is kept per key."""
    order: Sequence[str] = ()
    """Columns that order the rows within a key."""
    keep_first: bool = False
    """Whether to keep the first row per key instead of the last."""
    publish_if: str = "true"
    """Predicate that selects which deduplicated rows go to the trusted table."""

    def extended(self, **changes) -> "Rules":
        """Return a copy with ``columns`` and ``require`` merged and other given fields replaced."""
        columns = {**self.columns, **changes.pop("columns", {})}
        require = {**self.require, **changes.pop("require", {})}
        return replace(self, columns=columns, require=require, **changes)

    def broken(self) -> Column:
        """Return the comma-separated names of the rules a row fails, or null if all pass."""
        if missing := [
            name for name, condition in self.require.items() if condition is None
        ]:
            raise ValueError(f"there is no condition for the rule {', '.join(missing)}")
        names = [
            F.when(F.expr(condition), None).otherwise(name)
            for name, condition in self.require.items()
        ]
        return empty_to_null(F.concat_ws(",", *names))

    def judge(
        self,
        raw: DataFrame,
        scope: Sequence[str] = (),
        failed_rules: Column | None = None,
    ) -> DataFrame:
        """Validate and deduplicate in one pass, keeping rejected rows and one valid row per key.

        Rejected rows have ``broken_rules`` set. Two helper columns hold whether a row is trusted
        and how many source rows it represents. Several datasets can share the pass: rows are
        deduplicated within ``scope``, and ``failed_rules`` can override :meth:`broken`.
        """
        df = self.prepare(raw) if self.prepare else raw
        for name, expression in self.columns.items():
            df = df.withColumn(name, F.expr(expression))
        df = df.withColumn(
            FAILED_RULES, self.broken() if failed_rules is None else failed_rules
        )
        if self.key:
            # Give each rejected row a unique group so that deduplication does not drop it.
            reject_id = F.when(
                F.isnotnull(FAILED_RULES), F.monotonically_increasing_id()
            )
            deduplicate = earliest_per_key if self.keep_first else latest_per_key
            keys = [*scope, *self.key, "_alone"]
            count = F.count("*").alias(N_SOURCE_ROWS)
            df = deduplicate(
                df.withColumn("_alone", reject_id), keys, self.order, count
            ).drop("_alone")
        else:
            df = df.withColumn(N_SOURCE_ROWS, F.lit(1))
        is_trusted = F.when(F.isnull(FAILED_RULES), F.expr(self.publish_if)).eqNullSafe(
            True
        )
        return df.withColumn(IS_TRUSTED, is_trusted)

    def apply(self, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the trusted rows, and the rejected rows with their ``broken_rules``."""
        helper_columns = N_SOURCE_ROWS, IS_TRUSTED
        rejected = replace(self, key=()).judge(raw).filter(F.isnotnull(FAILED_RULES))
        return self.judge(raw).filter(IS_TRUSTED).drop(
            FAILED_RULES, *helper_columns
        ), rejected.drop(*helper_columns)


def _prepare_events(raw: DataFrame) -> DataFrame:
    events = raw.withColumnRenamed(LOAD_DATE, "first_loaded")
    derived = {
        "business_date": event_business_date(),
        "row_hash": F.xxhash64(*EVENT_FIELDS),
    }
    return cast_event_fields(events).withColumns(derived)


def _prepare_invoices(raw: DataFrame) -> DataFrame:
    def get_text(name: str, path: str = "$") -> Column:
        return variants.as_text(variants.column_as_variant(raw, name), path)

    def parse_item(value: Column) -> Column:
        return F.struct(
            variants.as_text(value, "$.sku").alias("sku"),
            variants.as_text(value, "$.description").alias("description"),
            variants.as_number(variants.get_path(value, "$.qty")).alias("qty"),
            parse_json_cents(variants.get_path(value, "$.price")).alias("price_cents"),
        )

    issued_at = get_text("issued_at")
    timestamp = F.when(
        matches(issued_at, r".+T.+(?:Z|[+-]\d\d:\d\d)"), issued_at.try_cast("timestamp")
    )
    issued_utc = dates.from_epoch_micros(F.unix_micros(timestamp))
    return raw.select(
        *(
            get_text(name).alias(name)
            for name in ("invoice_id", "access_key", "issued_at")
        ),
        issued_utc.alias("issued_at_utc"),
        dates.business_date(issued_utc).alias("business_date"),
        F.lower(F.trim(get_text("status"))).alias("status"),
        get_text("customer", "$.id").alias("customer_id"),
        get_text("customer", "$.tier").alias("customer_tier"),
        *(
            get_text(name).alias(name)
            for name in ("coupon", "channel", "note", "discount", "total")
        ),
        parse_json_cents(variants.column_as_variant(raw, "discount")).alias(
            "discount_cents"
        ),
        parse_json_cents(variants.column_as_variant(raw, "total")).alias("total_cents"),
        F.transform(
            variants.array_elements(variants.column_as_variant(raw, "items")),
            parse_item,
        ).alias("items"),
        SOURCE_FILE,
        "record_no",
        LOAD_DATE,
    )


# Base rules that enforce only what each feed's format requires. Jobs extend them.

EVENT_RULES = Rules(
    prepare=_prepare_events,
    columns={"platform": "lower(trim(platform))"},
    require={
        "has_event_id": "event_id != ''",
        "has_event_time": "event_time IS NOT NULL",
        "values_convert": "problems IS NULL",
    },
    key=["event_id"],
    order=["first_loaded", "row_hash"],
    keep_first=True,
)

DOCUMENT_RULES = Rules(
    require={"body_is_an_object": "body IS NULL OR json_object_keys(body) IS NOT NULL"},
    key=["document_id"],
    order=["written_at", "version_id"],
    publish_if="body IS NOT NULL",
)

INVOICE_RULES = Rules(
    prepare=_prepare_invoices,
    require={
        "has_invoice_id": "invoice_id != ''",
        "has_issue_time": "issued_at_utc IS NOT NULL",
        "total_is_an_amount": "total_cents IS NOT NULL",
        "discount_is_an_amount": "discount IS NULL OR discount_cents IS NOT NULL",
    },
    key=["invoice_id"],
    order=[SOURCE_FILE, "record_no"],
)

RULE_PRESETS = {"events": EVENT_RULES, "documents": DOCUMENT_RULES}
