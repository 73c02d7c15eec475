"""Parse monetary amounts as integer cents, so sums are exact and independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daylake.functions import variants
from daylake.functions.text import ColumnOrName, column, matches

AMOUNT_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]{1,2})?"
AMOUNT_LIMIT = 10**9


def text_cents(text: ColumnOrName) -> Column:
    """Parse a string like ``-12.50`` into cents; null if invalid (e.g. ``12,50`` or padded)."""
    return F.when(matches(text, AMOUNT_PATTERN), _to_cents(column(text)))


def parse_json_cents(value: ColumnOrName) -> Column:
    """Parse a variant holding a string or numeric amount into cents.

    Numbers may have any number of decimal places; half cents are rounded away from zero.
    """
    text = variants.as_text(value)
    is_amount = F.when(
        variants.kind(value) == "STRING", matches(text, AMOUNT_PATTERN)
    ).otherwise(F.abs(text.try_cast("double")) < AMOUNT_LIMIT)
    return F.when(is_amount, _to_cents(text))


def _to_cents(amount: Column) -> Column:
    return (amount.try_cast("decimal(12,2)") * 100).cast("long")
