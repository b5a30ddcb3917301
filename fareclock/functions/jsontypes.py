"""JSON validation on Spark's VARIANT type.

Bodies and topic values are parsed once with ``try_parse_json`` (invalid
text, a byte-order mark or truncation give null; of a repeated name the last
value counts). Field types
come from ``schema_of_variant`` so that a quoted number is told apart from a
number and an absent field from a JSON null, which a typed ``from_json``
schema cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that is a JSON object: optional JSON white space, then an opening brace.
OBJECT_START = r"^[ \t\n\r]*\{"

# A decimal number written as text, e.g. "412.50", "-3", ".5".
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def with_parsed_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the JSON in ``text`` as a VARIANT, null if it is malformed.

    Spark's own default rejects objects that repeat a name, so this turns on the
    session's setting that accepts them."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(name, F.try_parse_json(text))


def is_json_object_text(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed as JSON and its top level is an object."""
    return F.coalesce(parsed.isNotNull() & text.rlike(OBJECT_START), F.lit(False))


def json_field(v: Column, path: str) -> Column:
    """The variant found at ``path`` (SQL null when absent)."""
    return F.variant_get(v, path, "variant")


def json_type(v: Column, path: str | None = None) -> Column:
    """Type name of the value at ``path``: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (a JSON null), OBJECT<...>, ARRAY<...>; SQL null when absent."""
    target = v if path is None else json_field(v, path)
    return F.schema_of_variant(target)


def is_number_type(type_name: Column) -> Column:
    """True for a JSON number of any form."""
    return F.coalesce(type_name.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.lit(False))


def is_integer_type(type_name: Column) -> Column:
    """True for a JSON integer literal."""
    return F.coalesce(type_name.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT)$"), F.lit(False))


def is_decimal_text(text: Column) -> Column:
    """True when a string holds a plain decimal number."""
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
