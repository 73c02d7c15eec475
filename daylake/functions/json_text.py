"""Column expressions for parsing records from whole-file JSON.

Like Spark's multi-line reader, a load reads only the first JSON value in a file body. An array of
objects yields one record per element, an object yields one record and a blank body yields none.
Anything else is malformed. A leading byte-order mark is ignored. When a record is returned as
text, its fractional numbers have been round-tripped through a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from daylake.functions.text import ColumnOrName, matches, without_byte_order_mark
from daylake.runtime import Schema, as_struct

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(body: ColumnOrName) -> Column:
    """Check whether the body is empty or contains only whitespace."""
    return matches(body, r"\uFEFF?+\s*+")


def starts_with_array(body: ColumnOrName) -> Column:
    """Check whether the body's first JSON value starts with ``[``."""
    return F.rlike(body, F.lit(r"\A\uFEFF?+\s*+\["))


def record_count(body: ColumnOrName) -> Column:
    """Count the records in a body; null if it is malformed.

    Parsing into empty structs validates the syntax without materializing any values. Parsing with
    a full schema would not work, because Spark tolerates errors inside requested fields.
    """
    objects = _parse(body, "array<struct<>>")
    n_records = F.aggregate(
        objects, F.lit(0), lambda acc, x: F.when(x.isNotNull(), acc + 1)
    )
    return F.coalesce(n_records, F.when(is_blank(body), 0))


def parse_records(
    body: ColumnOrName, schema: Schema, n_records: Column | None = None
) -> Column:
    """Parse the body into an array of ``schema`` structs; null if it is empty or malformed.

    Pass a precomputed :func:`record_count` as ``n_records`` to avoid validating the body again.
    """
    n_records = record_count(body) if n_records is None else n_records
    return F.when(n_records > 0, _parse(body, ArrayType(as_struct(schema))))


def parse_record_variants(body: ColumnOrName, n_records: Column) -> Column:
    """Parse a body with ``n_records`` records into an array of variants for schema inference.

    Fails if a record cannot be represented as a variant, since its fields would otherwise be
    missing from the inferred schema.
    """
    text = without_byte_order_mark(body)
    records = F.from_json(text, "array<variant>", {"mode": "FAILFAST"})
    return F.when(
        n_records > 0,
        F.when(starts_with_array(body), records).otherwise(F.array(F.parse_json(text))),
    )


def extract_record_texts(body: ColumnOrName) -> Column:
    """Extract each record as a JSON string; null if the body has no records or is malformed."""
    records = F.when(starts_with_array(body), _parse(body, "array<string>")).otherwise(
        F.array(F.get_json_object(without_byte_order_mark(body), "$"))
    )
    return F.when(record_count(body) > 0, records)


def is_single_value(body: ColumnOrName) -> Column:
    """Check whether only whitespace follows the body's first JSON value.

    Spark's parsers ignore trailing text, so the body is wrapped in an object and followed by a
    sentinel key that it cannot contain: its own hash. The sentinel is parsed as the next key only
    if there is no trailing content.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit('{"value":'), body, F.lit(',"'), sentinel, F.lit('":0}'))
    return F.json_object_keys(wrapped).eqNullSafe(F.array(F.lit("value"), sentinel))


def extract_envelope_records(body: ColumnOrName) -> Column:
    """Extract the records from ``{"data": [...]}``; null unless ``data`` is an array of objects."""
    data = F.from_json(body, "data string")["data"]
    return F.when(
        record_count(data).isNotNull(), F.from_json(body, "data array<string>")["data"]
    )


def split_json_lines(body: ColumnOrName) -> Column:
    """Split a body into non-blank lines; null unless every line is exactly one JSON object."""

    def is_object(line: Column) -> Column:
        return (
            ~starts_with_array(line)
            & record_count(line).isNotNull()
            & is_single_value(line)
        )

    lines = F.filter(F.split(body, r"[\r\n]"), lambda line: ~is_blank(line))
    return F.when(F.forall(lines, is_object), lines)


def _parse(body: ColumnOrName, schema: ArrayType | str) -> Column:
    return F.from_json(without_byte_order_mark(body), schema, STANDARD_JSON)
