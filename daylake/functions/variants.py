"""Variant helpers for JSON values of unknown type. Type mismatches return null, not an error."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from daylake.functions.text import ColumnOrName


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variant objects, keeping the last value as struct parsing does.

    Otherwise Spark returns null for the whole value. The setting is read when a plan executes, not
    when it is built, so it must stay enabled for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def to_variant(value: Column, data_type: DataType) -> Column:
    """Convert a value of any type to a variant, preserving its nested structure."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_variant_object(value)
    return value.cast("variant")


def column_as_variant(df: DataFrame, name: str) -> Column:
    """Return column ``name`` (case-sensitive) as a variant; null if not in the inferred schema."""
    if name not in df.columns:
        return F.lit(None).cast("variant")
    return to_variant(F.col(name), df.schema[name].dataType)


def kind(value: ColumnOrName) -> Column:
    """Return the variant's top-level type name, e.g. ``VOID``, ``DECIMAL`` or ``ARRAY``."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


def is_number(value: ColumnOrName) -> Column:
    """Check whether the value is a JSON number."""
    return kind(value).isin("BIGINT", "DECIMAL", "DOUBLE")


def get_path(value: ColumnOrName, path: str) -> Column:
    """Extract the variant at a JSON path such as ``$.price``."""
    return F.try_variant_get(value, path, "variant")


def as_text(value: ColumnOrName, path: str = "$") -> Column:
    """Extract the value at ``path`` as a string, serializing non-string values to JSON."""
    return F.try_variant_get(value, path, "string")


def as_number(value: ColumnOrName) -> Column:
    """Cast a JSON number to a double; null for strings, even numeric ones."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def array_elements(value: ColumnOrName) -> Column:
    """Return the elements of a variant array."""
    return F.try_variant_get(value, "$", "array<variant>")


def length(value: ColumnOrName) -> Column:
    """Return the number of elements in a variant array."""
    return F.array_size(array_elements(value))
