"""Scalar column expressions.

Rounding is done on integers so that Spark and any SQL engine agree to the
last digit: money is carried in cents and every rounded ratio is computed
as an integer quotient, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ms_to_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds to UTC wall-clock time (TIMESTAMP_NTZ), whatever the
    session time zone."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", c, F.expr(EPOCH_NTZ))


def ntz_to_ms(ts: Column | str) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) to epoch milliseconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), c)


def cents(amount: Column | str) -> Column:
    """A DECIMAL(p,2) amount as a whole number of cents (LONG)."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return (c * 100).cast(T.LongType())


def round_ratio(num: Column, den: Column, scale: int, precision: int) -> Column:
    """round(num / den, scale), half away from zero, for integer columns.

    Returns DECIMAL(precision, scale); null when den is 0 or either is null.
    The quotient (2*|num|*10^scale + den) div (2*den) is exact in integers.
    """
    n = num.cast(T.LongType())
    d = den.cast(T.LongType())
    whole = F.call_function("div", F.abs(n) * (2 * 10**scale) + d, d * 2)
    q = F.when(d > 0, F.signum(n).cast(T.LongType()) * whole)
    return unscaled(q, scale, precision)


def unscaled(q: Column, scale: int, precision: int) -> Column:
    """An integer count of 10^-scale units as DECIMAL(precision, scale)."""
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(T.DecimalType(scale + 1, scale))
    return (q.cast(T.DecimalType(min(38, precision), 0)) * unit).cast(T.DecimalType(precision, scale))


def money_from_cents(c: Column, precision: int = 22) -> Column:
    """Cents (LONG) back to DECIMAL(precision, 2)."""
    return unscaled(c, 2, precision)


def spend_segment(spend: Column | str) -> Column:
    """Lifetime spending segment with strict bounds: above 500 WHALE, above 50
    DOLPHIN, above 1 MINNOW, otherwise (or null) FREE_TO_PLAY."""
    s = F.col(spend) if isinstance(spend, str) else spend
    return (
        F.when(s > 500, "WHALE")
        .when(s > 50, "DOLPHIN")
        .when(s > 1, "MINNOW")
        .otherwise("FREE_TO_PLAY")
    )


def declared_segment(spend: Column | str) -> Column:
    """Segment of self-declared spend, inclusive bounds: above 500 WHALE, at
    least 50 DOLPHIN, at least 1 MINNOW, else FREE_TO_PLAY; null stays null."""
    s = F.col(spend) if isinstance(spend, str) else spend
    return (
        F.when(s.isNull(), F.lit(None).cast(T.StringType()))
        .when(s > 500, "WHALE")
        .when(s >= 50, "DOLPHIN")
        .when(s >= 1, "MINNOW")
        .otherwise("FREE_TO_PLAY")
    )


def arena_level(trophies: Column | str) -> Column:
    """Arena from trophies: 1 + trophies div 400, clamped to 1..20."""
    t = F.col(trophies) if isinstance(trophies, str) else trophies
    level = F.least(F.greatest(F.lit(1) + F.floor(t / 400).cast(T.IntegerType()), F.lit(1)), F.lit(20))
    return F.when(t.isNotNull(), level).cast(T.IntegerType())
