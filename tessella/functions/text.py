"""Reading numbers out of raw text columns, JVM-side.

Feeds deliver coordinates as text with dirt: padding, empty strings, ``NaN``,
``N/A``, doubled signs, two decimal points. A value is accepted only when the
trimmed text is a plain decimal: optional sign, digits, optional fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``: a one-element
    ``transform``, so Catalyst sees a single expression instead of copies of
    ``value`` wherever the body uses it. Within a body that visits each element
    of an array, such a copy would compute the whole array again every time."""
    return F.transform(F.array(value), body)[0]


def decimal_or_null(c) -> Column:
    """Trimmed text read as a double when it is a plain decimal, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def exact_decimal_or_null(c, scale: int = 16) -> Column:
    """Trimmed text read as an exact decimal (for cell keys that must not round)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal(38,{scale})"))


def coordinate_run(c) -> Column:
    """Split a ``x1,y1,x2,y2,...`` run into trimmed tokens (null text gives null)."""
    return F.transform(F.split(_col(c), ","), lambda t: F.trim(t))


def run_is_readable(tokens: Column, min_tokens: int = 2) -> Column:
    """All tokens decimal, an even count, and at least ``min_tokens`` of them."""
    return (
        tokens.isNotNull()
        & (F.size(tokens) >= min_tokens)
        & (F.size(tokens) % 2 == 0)
        & F.forall(tokens, lambda t: t.rlike(DECIMAL_PATTERN))
    )


def run_to_vertices(tokens: Column) -> Column:
    """Pair consecutive tokens into ``array<struct<x, y>>``."""

    def pairs(t: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), (F.size(t) / 2).cast("int") - 1),
            lambda i: F.struct(
                t[i * 2].try_cast("double").alias("x"),
                t[i * 2 + 1].try_cast("double").alias("y"),
            ),
        )

    return let(tokens, pairs)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)
