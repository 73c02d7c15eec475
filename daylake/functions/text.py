"""Helper expressions for string and binary columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Normalize a column or column name to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``; unlike ``$``, reject a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def all_non_empty(*cols: ColumnOrName) -> Column:
    """Check whether all columns are non-null and non-empty. Never returns null."""
    condition = F.lit(True)
    for col in map(column, cols):
        condition = condition & col.isNotNull() & (col != "")
    return condition


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def byte_count(content: ColumnOrName) -> Column:
    """Return the length in bytes as a 64-bit integer."""
    return F.octet_length(content).cast("long")


def sha256(content: ColumnOrName) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(content, 256)


def path_segment(path: ColumnOrName, position: int) -> Column:
    """Return the slash-separated segment at ``position`` (1-based); null if missing or empty."""
    return empty_to_null(F.split_part(path, F.lit("/"), F.lit(position)))


def fill_template(template: ColumnOrName, **values: Column) -> Column:
    """Substitute each ``{name}`` placeholder, leaving other braces and percent signs unchanged."""
    rendered = column(template)
    for name, value in values.items():
        rendered = F.replace(rendered, F.lit(f"{{{name}}}"), value)
    return rendered


def parse_flag(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case and padding; null otherwise."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized == "true", True).when(normalized == "false", False)


def without_byte_order_mark(text: ColumnOrName) -> Column:
    """Strip a single leading byte-order mark (BOM), if present."""
    text = column(text)
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)
