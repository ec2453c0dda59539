"""Typed access to JSON values held as Spark VARIANT.

A statistic counts as numeric when the JSON value is a number or a boolean.
Numeric text such as ``"8"`` is *not* numeric, so a plain cast (which would
turn it into 8.0) cannot be used; the variant's own type is tested first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scalar variant type names that count as numbers (integers, decimals,
# floating point) or booleans.
NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "BOOLEAN")


def variant_type(v: Column) -> Column:
    """Type name of a variant value, e.g. ``BIGINT`` or ``OBJECT<...>``."""
    return F.schema_of_variant(v)


def is_numeric(v: Column) -> Column:
    """True for a JSON number or boolean, false otherwise (null for SQL null).
    One type lookup per value: decimals print as ``DECIMAL(p,s)``."""
    return variant_type(v).rlike("^(" + "|".join(NUMERIC_VARIANT_TYPES) + ")$|^DECIMAL\\(")


def as_double(v: Column) -> Column:
    """Numeric variant as double; booleans become 1.0 / 0.0."""
    return F.try_variant_get(v, "$", "double")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_object(v: Column) -> Column:
    """Variant object as ``map<string, variant>``; null when not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def numeric_stats(obj: Column, prefix: str) -> Column:
    """``map<string,double>`` of the keys of ``obj`` that start with ``prefix``
    (case-sensitive) and hold a JSON number or boolean."""
    kept = F.map_filter(obj, lambda k, v: k.startswith(prefix) & F.coalesce(is_numeric(v), F.lit(False)))
    return F.transform_values(kept, lambda k, v: as_double(v))


def shirt_text(player: Column) -> Column:
    """Shirt number as text: a number as its integer text, text as is,
    ``N/A`` when the key is absent and null when the value is JSON null."""
    sv = F.try_element_at(player, F.lit("shirtNumber"))
    return (
        F.when(~F.coalesce(F.map_contains_key(player, "shirtNumber"), F.lit(False)), F.lit("N/A"))
        .when(F.coalesce(is_numeric(sv), F.lit(False)), F.try_variant_get(sv, "$", "bigint").cast("string"))
        .otherwise(as_string(sv))
    )
