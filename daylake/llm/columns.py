"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD) -> Column:
    """Count the matches of ``pattern``."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression referenced inside an array function's lambda is re-evaluated for
    every element, which is quadratic in the length of the text.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide ``dividend`` by ``divisor``, rounding up to an integer."""
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))


def expand_struct(df: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names."""
    tmp_col = unique_column_name(df, "record")
    tmp_df = df.withColumn(tmp_col, record)
    return (
        tmp_df.drop(*tmp_df.schema[tmp_col].dataType.names)
        .select("*", f"{tmp_col}.*")
        .drop(tmp_col)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
