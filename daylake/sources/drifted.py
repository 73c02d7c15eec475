"""Read tables with schema drift across date partitions."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from daylake.functions import json_schema
from daylake.runtime import run_concurrently, create_small_df
from daylake.schemas import LOAD_DATE
from daylake.sources import folders, tables


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read all date partitions with a lossless merged schema, without rewriting any files.

    A default read infers the schema from one file, and ``mergeSchema`` fails on type changes.
    Here, missing columns are filled with nulls and columns with conflicting types become variants,
    which preserve each value's stored type. Partitions with the same schema share a scan, and
    predicate pushdown and column pruning still apply to every scan.
    """
    scans = scans_by_schema(
        spark, path, list(tables.list_date_partitions(spark, path).values())
    )
    if not scans:
        return create_small_df(spark, [], f"{LOAD_DATE} date")
    merged_schema = reduce(_merge_structs, (df.schema[:-1] for df in scans))
    column_names = json_schema.column_names(merged_schema.names)
    conformed_dfs = [
        df.selectExpr(*_conform_fields("", df.schema, merged_schema), LOAD_DATE)
        for df in scans
    ]
    return reduce(
        DataFrame.union,
        (df.toDF(*column_names.values(), LOAD_DATE) for df in conformed_dfs),
    )


def scans_by_schema(
    spark: SparkSession, path: str, partition_paths: list[str]
) -> list[DataFrame]:
    """Group the given date partitions by schema and return one DataFrame per group."""
    patterns = [
        folders.escape_glob(partition_path) for partition_path in partition_paths
    ]
    schemas = run_concurrently(
        spark, lambda pattern: spark.read.parquet(pattern).schema, patterns
    )
    patterns_by_schema = defaultdict(list)
    for pattern, schema in zip(patterns, schemas, strict=True):
        patterns_by_schema[schema.add(LOAD_DATE, DateType())].append(pattern)
    return [
        spark.read.schema(schema).option("basePath", path).parquet(*group_patterns)
        for schema, group_patterns in patterns_by_schema.items()
    ]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _merge_structs(left: StructType, right: StructType) -> StructType:
    types = {field.name: field.dataType for field in left}
    for field in right:
        types[field.name] = _merge_types(
            types.get(field.name, field.dataType), field.dataType
        )
    return StructType([StructField(name, types[name]) for name in sorted(types)])


def _merge_types(left: DataType, right: DataType) -> DataType:
    if left == right:
        return left
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(_merge_types(left.elementType, right.elementType))
    if isinstance(left, StructType) and isinstance(right, StructType):
        merged = _merge_structs(left, right)
        if json_schema.fits_a_struct(merged.names):
            return merged
    return VariantType()


def _conform_fields(prefix: str, source: StructType, target: StructType) -> list[str]:
    """Build a SQL expression for each target field from the source fields under ``prefix``."""

    def build_field_expr(field: StructField) -> str:
        if field.name not in source.names:
            return "NULL"
        return _conform_value(
            prefix + _quote_identifier(field.name),
            source[field.name].dataType,
            field.dataType,
        )

    return [
        f"{build_field_expr(field)} AS {_quote_identifier(field.name)}"
        for field in target
    ]


def _conform_value(expr: str, source: DataType, target: DataType) -> str:
    if source == target:
        return expr
    if isinstance(target, ArrayType):
        return f"transform({expr}, e -> {_conform_value('e', source.elementType, target.elementType)})"
    if isinstance(target, StructType):
        fields_sql = ", ".join(_conform_fields(f"{expr}.", source, target))
        return f"CASE WHEN {expr} IS NOT NULL THEN struct({fields_sql}) END"
    if isinstance(source, (ArrayType, MapType, StructType)):
        return f"to_variant_object({expr})"
    return f"CAST({expr} AS variant)"
