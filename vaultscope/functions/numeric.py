"""Numeric helpers: scaling raw amounts, year lengths and yield formulas."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year lengths in use; each formula keeps its own.
SECONDS_PER_YEAR = 31_536_000  # 365 days, reward and gauge rates
SECONDS_PER_JULIAN_YEAR = 31_556_952  # 365.2425 days, management fee accrual
SECONDS_PER_BLOCK = 13.25  # block time assumed by the linear share-price return
BLOCKS_PER_YEAR_LENDING = 2_102_400  # 15-second blocks, lending market rates
WEEKS_PER_YEAR = 52
ONE_E18 = 1e18


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled(value: str | Column, decimals: str | Column | int) -> Column:
    """Raw integer amount divided by ``10^decimals`` as a double."""
    d = F.lit(decimals) if isinstance(decimals, int) else col_(decimals)
    return col_(value).cast("double") / F.pow(F.lit(10.0), d.cast("double"))


def per_1e18(value: str | Column) -> Column:
    return col_(value).cast("double") / F.lit(ONE_E18)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (never raises under ANSI mode)."""
    return F.when(den == 0, F.lit(None)).otherwise(F.try_divide(num, den))


def apr_from_apy(apy: Column, periods: int = WEEKS_PER_YEAR) -> Column:
    """``n × ((1 + apy)^(1/n) − 1)``; null below −1, where the root is undefined."""
    return F.when(apy >= -1, F.lit(float(periods)) * (F.pow(F.lit(1.0) + apy, F.lit(1.0 / periods)) - 1))


def apy_from_apr(apr: Column, periods: int) -> Column:
    """``(1 + apr / n)^n − 1``."""
    return F.pow(F.lit(1.0) + apr / F.lit(float(periods)), F.lit(float(periods))) - 1


def version_array(col: str | Column) -> Column:
    """Semantic version string as an integer array, ordered element by element."""
    c = col_(col)
    return F.transform(F.split(F.regexp_replace(c, "[^0-9.]", ""), r"\."), lambda x: x.cast("int"))


def version_at_least(col: str | Column, version: str) -> Column:
    target = F.array(*[F.lit(int(p)) for p in version.split(".")])
    return version_array(col) >= target


AMOUNT = "decimal(38,0)"


def floor_share(value: str | Column, times: str | Column, by: str | Column) -> Column:
    """``floor(value × times / by)`` exactly, for whole numbers; null if it has over 38 digits or ``by`` is not positive.

    ``value`` is an amount of up to 38 digits, ``times`` and ``by`` are rates under 100,000.
    The product may pass 38 digits, so the amount is divided in three parts of 13 digits,
    the highest first, each with the rest of the one before.
    """
    digits = F.lpad(col_(value).cast(AMOUNT).cast("string"), 39, "0")
    times, by = col_(times).cast("long"), F.when(col_(by) > 0, col_(by).cast("long"))
    rest, total = F.lit(0).cast("long"), F.lit(0).cast(AMOUNT)
    for start, unit in ((1, 10**26), (14, 10**13), (27, 1)):
        part = rest * F.lit(10**13) + F.substring(digits, start, 13).cast("long") * times
        rest, quotient = part % by, F.call_function("div", part, by)
        total = F.try_add(total, F.try_multiply(quotient.cast("decimal(19,0)"), F.lit(Decimal(unit))))
    return total
