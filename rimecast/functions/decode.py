"""Strict string parsing. Invalid input becomes null and never raises an error or produces NaN.

Spark's casts are more lenient than these formats (``70F`` casts to a double, ``2025-1`` to a timestamp), so each cast
is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DECIMAL = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"[+-]\d\d:\d\d"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_finite(number: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a numeric column with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, fraction, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(is_finite(number) & _full_match(text, _DECIMAL), number)


def switch_state(text: Column) -> Column:
    """Map exactly ``on`` to 1, exactly ``off`` to 0, and anything else to null."""
    return F.when(text == "on", 1.0).when(text == "off", 0.0)


def iso_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with optional fractional seconds and optional ``Z`` or offset (default UTC)."""
    pattern = f"{_DATE}T{_TIME}"
    zoned_text = F.when(_full_match(text, f"{pattern}(?:Z|{_OFFSET})"), text).when(
        _full_match(text, pattern), F.concat(text, F.lit("Z"))
    )
    return zoned_text.try_cast("timestamp")


def parse_offset_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with optional fractional seconds and a required offset."""
    return F.when(_full_match(text, f"{_DATE} {_TIME}{_OFFSET}"), text).try_cast(
        "timestamp"
    )


def parse_wall_time(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM`` wall time as if it were UTC."""
    return F.when(
        _full_match(text, rf"{_DATE}T\d\d:\d\d"), F.concat(text, F.lit(":00Z"))
    ).try_cast("timestamp")


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse JSON with the given DDL schema, returning null unless the entire string is one valid document.

    On its own, ``from_json`` returns partial results for truncated input and ignores trailing content. Parsing the text
    as a field of a wrapper object makes both errors, reported in the ``broken`` corrupt record field. Trailing content
    that adds a field to the wrapper fails the key count check. Trailing content that closes the wrapper early cuts off
    the ``seal`` field, a checksum of the input.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"body":'), text, F.lit(',"seal":'), checksum.cast("string"), F.lit("}")
    )
    parsed = F.from_json(
        wrapped, f"body {schema}, seal bigint, broken string", _STRICT_JSON
    )
    # Bind the result to a lambda variable so that the JSON is parsed once, however the optimizer rewrites the plan.
    validated = F.transform(
        F.array(parsed),
        lambda x: F.when((x.seal == checksum) & x.broken.isNull(), x.body),
    )
    return F.when(F.size(F.json_object_keys(wrapped)) == 2, F.get(validated, 0))


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown, to avoid evaluating them repeatedly.

    The optimizer inlines a plain projection into every downstream filter on it, but cannot push those filters through
    a generator.
    """
    packed_df = df.withColumn(
        "decoded", F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    return packed_df.selectExpr("* EXCEPT (decoded)", "inline(array(decoded))")
