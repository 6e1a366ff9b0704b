"""Scalar column helpers for money, time, distance and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def planar_distance(x1, y1, x2, y2) -> Column:
    """Euclidean distance on the flat plane: sqrt(dx*dx + dy*dy)."""
    dx = _c(x1) - _c(x2)
    dy = _c(y1) - _c(y2)
    return F.sqrt(dx * dx + dy * dy)


def round_cents(x) -> Column:
    """Round to two decimals, half to even, the way NumPy's ``round`` does:
    ``rint(x * 100) / 100``. Spark's ``round`` (half up) and ``bround`` (decimal
    arithmetic) both differ from it on some doubles."""
    return F.rint(_c(x) * F.lit(100.0)) / F.lit(100.0)


def amount_cents(x) -> Column:
    """An amount as whole cents: x * 100 rounded to the nearest integer. Sums of money
    are taken over cents so that they are exact and do not depend on order."""
    return F.round(_c(x) * F.lit(100.0)).cast("long")


def ieee_greater(x, limit: float) -> Column:
    """``x > limit`` as IEEE arithmetic has it: NaN and null are never greater.
    (Spark orders NaN above every number, so a bare ``>`` is true for NaN.)"""
    col = _c(x)
    return F.coalesce((col > F.lit(limit)) & ~F.isnan(col), F.lit(False))


def offset_timestamp(origin, seconds) -> Column:
    """``origin`` plus a whole number of seconds; negative offsets go back in time."""
    return F.timestamp_add("SECOND", _c(seconds), _c(origin))


def batch_start(ts="TX_DATETIME", seconds="TX_TIME_SECONDS") -> Column:
    """The date a transaction's batch began: its timestamp minus its second offset."""
    return F.to_date(F.timestamp_add("SECOND", -_c(seconds), _c(ts)))


def split_tokens(line) -> Column:
    """Split at every single space, keeping empty tokens: k spaces give k+1 tokens."""
    return F.split(_c(line), " ", -1)


def python_quoted(text) -> Column:
    """A string as a Python 3 literal: in single quotes, or in double quotes if it holds a
    single but no double one. Backslashes, the enclosing quote and characters that do not
    print are escaped; the space and all letters stay."""
    t = _c(text)
    quote = F.when(t.contains("'") & ~t.contains('"'), '"').otherwise("'")
    unprintable = r"[\p{C}\p{Z}&&[^ ]]"

    def escaped(c):
        digits = F.lower(F.hex(F.ascii(c)))
        code = F.when(F.length(digits) <= 2, F.concat(F.lit("\\x"), F.lpad(digits, 2, "0"))).when(
            F.length(digits) <= 4, F.concat(F.lit("\\u"), F.lpad(digits, 4, "0"))).otherwise(
            F.concat(F.lit("\\U"), F.lpad(digits, 8, "0")))
        return (F.when((c == "\\") | (c == quote), F.concat(F.lit("\\"), c))
                .when(c == "\t", "\\t").when(c == "\n", "\\n").when(c == "\r", "\\r")
                .when(c.rlike(unprintable), code).otherwise(c))

    inside = F.when(t.rlike(r"['\\]|" + unprintable), F.array_join(F.transform(F.split(t, ""), escaped), "")).otherwise(t)
    return F.concat(quote, inside, quote)
