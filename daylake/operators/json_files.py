"""Validation and recovery for JSON extracts. Input has one row per file, with text in ``body``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daylake.functions import dates, json_schema, json_text, variants
from daylake.functions.text import matches, without_byte_order_mark
from daylake.runtime import Schema, as_struct, materialize
from daylake.schemas import LOAD_DATE
from daylake.sources import tables

# Optional column for files split across rows: the number of the file's records in earlier rows.
RECORD_OFFSET = "records_before"


def profile_files(
    files: DataFrame, keys: Sequence[str], name_column: str, infer: bool = True
) -> DataFrame:
    """Return ``n_files``, ``n_rows`` and the ``malformed`` file names for each group of files.

    ``inferred`` describes all fields in the group's records and is the input to
    ``json_schema.record_schema``.
    """
    variants.allow_duplicate_keys(files.sparkSession)
    n_records = F.col("_n_records")
    records = F.when(F.lit(infer), json_text.parse_record_variants("body", n_records))
    is_first_position = F.zeroifnull("_position") == 0
    return (
        files.withColumn("_n_records", json_text.record_count("body"))
        .select("*", F.posexplode_outer(records).alias("_position", "_record"))
        .groupBy(*keys)
        .agg(
            F.count_if(is_first_position & (_record_offset(files) == 0)).alias(
                "n_files"
            ),
            F.zeroifnull(F.sum(F.when(is_first_position, n_records))).alias("n_rows"),
            F.collect_list(F.when(n_records.isNull(), F.col(name_column))).alias(
                "malformed"
            ),
            F.schema_of_variant_agg("_record").alias("inferred"),
        )
    )


def infer_schema(files: DataFrame) -> StructType:
    """Infer a schema covering every field of every record in the well-formed files."""
    unnamed = files.select("body", F.lit(None).cast("string").alias("name"))
    return json_schema.record_schema(
        profile_files(unnamed, [], "name").first().inferred
    )


def has_malformed_file_name(name_column: str, profiles: Sequence[Row]) -> Column:
    """Return whether :func:`profile_files` reported a file with this name as malformed."""
    return F.col(name_column).isin(
        [name for profile in profiles for name in profile.malformed]
    )


def explode_records(
    files: DataFrame,
    schema: Schema,
    keep_columns: Sequence[str],
    corrupt_column: str | None = None,
    known_sound: Column | bool = False,
) -> DataFrame:
    """Return one row per record with the ``schema`` fields, ``record_no`` and ``keep_columns``.

    A malformed file yields no rows, or one row with its text in ``corrupt_column`` if that is set.
    Files marked ``known_sound`` skip validation. A field whose name collides with another column
    gets a suffix. If an object has duplicate keys, the last value is used.
    """
    variants.allow_duplicate_keys(files.sparkSession)
    schema = as_struct(schema)
    keep_columns = list(keep_columns)
    count = F.col("_count")
    count_expr = F.when(F.lit(known_sound), 1).otherwise(json_text.record_count("body"))
    files = files.withColumns(
        {"_count": count_expr, "_first": _record_offset(files) + 1}
    )
    records = json_text.parse_records("body", schema, count)
    if corrupt_column:
        files = files.withColumn(corrupt_column, F.when(count.isNull(), F.col("body")))
        records = F.when(count.isNull(), F.array(F.lit(None))).otherwise(records)
        keep_columns.append(corrupt_column)
    names = json_schema.column_names(
        schema.names, taken=["record_no", *keep_columns]
    ).values()
    return (
        files.select(
            *keep_columns, "_first", F.posexplode(records).alias("_n", "_record")
        )
        .select("_record.*", F.col("_first") + F.col("_n"), *keep_columns)
        .toDF(*names, "record_no", *keep_columns)
    )


def with_shape(files: DataFrame) -> DataFrame:
    """Add the top-level ``shape`` of each body and the JSON text of all its ``records``.

    The shapes are ``blank``, ``empty`` (an array without elements), ``array``, ``envelope``
    (records wrapped in ``{"data": [...]}``), ``object``, ``json_lines`` and ``malformed``.
    """
    layout = F.col("_layout")
    records = F.col("_found")
    layout_expr = (
        F.when(json_text.is_blank("body"), "blank")
        .when(json_text.record_count("body").isNull(), "malformed")
        .when(~json_text.is_single_value("body"), "json_lines")
        .when(json_text.starts_with_array("body"), "array")
        .otherwise("envelope")
    )
    records_expr = (
        F.when(layout == "array", F.from_json("body", "array<string>"))
        .when(layout == "envelope", json_text.extract_envelope_records("body"))
        .when(layout == "json_lines", json_text.split_json_lines("body"))
    )
    is_object = (layout == "envelope") & records.isNull()
    shape = (
        F.when(is_object, "object")
        .when((layout == "json_lines") & records.isNull(), "malformed")
        .when((layout == "array") & (F.size(records) == 0), "empty")
        .otherwise(layout)
    )
    all_records = F.coalesce(records, F.when(is_object, F.array("body")), F.array())
    return (
        files.withColumns(
            {"_sent": F.col("body"), "body": without_byte_order_mark("body")}
        )
        .withColumn("_layout", layout_expr)
        .withColumn("_found", records_expr)
        .withColumns({"shape": shape, "records": all_records, "body": F.col("_sent")})
        .drop("_sent", "_layout", "_found")
    )


def check_files(files: DataFrame, id_field: str) -> DataFrame:
    """Add each file's shape and record counts: total, skipped by the load, and missing an id."""
    n_records = F.size("records").cast("long")

    def is_missing_id(record: Column) -> Column:
        return F.from_json(record, f"`{id_field}` string")[id_field].isNull()

    counts = {
        "n_records": n_records,
        "n_lost": n_records - _loaded_record_count(),
        "n_without_id": F.size(F.filter("records", is_missing_id)).cast("long"),
    }
    return with_shape(files).withColumns(counts).drop("records")


def find_skipped_records(files: DataFrame) -> DataFrame:
    """Return each ``record`` that a load skips, with its ``record_no`` and the file's ``shape``.

    A load does not unwrap envelopes, and reads only the first line of JSON Lines.
    """
    candidates = with_shape(files.filter(~json_text.starts_with_array("body")))
    other_columns = [name for name in files.columns if name != "body"]
    return (
        candidates.select(
            *other_columns,
            "shape",
            "records",
            _loaded_record_count().alias("_delivered"),
        )
        .select("*", F.posexplode_outer("records").alias("_position", "record"))
        .filter(F.col("_position") >= F.col("_delivered"))
        .select(
            *other_columns,
            (F.col("_position") + 1).alias("record_no"),
            "shape",
            "record",
        )
    )


def detect_schema_drift(files: DataFrame, date_column: str = LOAD_DATE) -> DataFrame:
    """Compare the inferred type of each top-level field between consecutive load dates.

    ``change`` is ``added``, ``removed``, ``retyped`` or ``same``. Days without records are
    skipped. The types are those that Spark's JSON reader would infer from the day's files.
    """
    types = materialize(_infer_field_types(files, date_column), "member-types")
    days = tables.collect_distinct_dates(types, date_column)
    next_day = F.map_from_arrays(
        dates.date_array(days[:-1]), dates.date_array(days[1:])
    )
    fields = types.filter(F.col("field_name").isNotNull())
    previous_fields = (
        fields.withColumn(date_column, next_day[F.col(date_column)])
        .filter(F.isnotnull(date_column))
        .withColumnRenamed("field_type", "previous_type")
    )
    current_type = F.col("field_type")
    previous_type = F.col("previous_type")
    return fields.join(previous_fields, [date_column, "field_name"], "full").withColumn(
        "change",
        F.when(previous_type.isNull(), "added")
        .when(current_type.isNull(), "removed")
        .when(current_type != previous_type, "retyped")
        .otherwise("same"),
    )


def _record_offset(files: DataFrame) -> Column:
    return F.col(RECORD_OFFSET) if RECORD_OFFSET in files.columns else F.lit(0)


def _loaded_record_count() -> Column:
    shape = F.col("shape")
    n_records = F.size("records")
    return (
        F.when(shape == "envelope", 0)
        .when(shape == "json_lines", 1)
        .otherwise(n_records)
    )


def _infer_field_types(files: DataFrame, date_column: str) -> DataFrame:
    """Infer each day's field types. Records without fields yield a null ``field_name``."""
    variants.allow_duplicate_keys(files.sparkSession)
    records = files.select(
        date_column, F.explode(json_text.extract_record_texts("body")).alias("record")
    )
    # The variant distinguishes strings from other types; the text distinguishes 1 from 1.0.
    texts = F.from_json("record", "map<string,string>")
    values = F.from_json("record", "map<string,variant>")
    fields = records.select(
        date_column, texts.alias("texts"), values.alias("values")
    ).select(
        date_column,
        F.inline_outer(
            F.arrays_zip(
                F.map_keys("texts"),
                F.map_values("texts"),
                F.coalesce(F.map_values("values"), F.array()),
            )
        ).alias("field_name", "text", "value"),
    )
    text = F.col("text")
    is_integer = matches(text, "-?[0-9]+")
    value_type = (
        F.when(text.isNull(), None)
        .when(variants.kind("value") == "STRING", "string")
        .when(text.startswith("{"), "struct")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(~is_integer, "double")
        .when(text.try_cast("decimal(19,0)").between(-(2**63), 2**63 - 1), "long")
        .otherwise("decimal")
    )
    value_types = F.col("kinds")

    def has_only_types(*allowed: str) -> Column:
        return F.size(F.array_except(value_types, F.lit(list(allowed)))) == 0

    field_type = (
        F.when(F.size(value_types) == 0, "string")
        .when(F.size(value_types) == 1, F.get(value_types, 0))
        .when(has_only_types("long", "decimal"), "decimal")
        .when(has_only_types("long", "decimal", "double"), "double")
        .otherwise("string")
    )
    return (
        fields.select(date_column, "field_name", value_type.alias("kind"))
        # Deduplicate first so that at most seven types are collected per field.
        .distinct()
        .groupBy(date_column, "field_name")
        .agg(F.collect_list("kind").alias("kinds"))
        .select(date_column, "field_name", field_type.alias("field_type"))
    )
