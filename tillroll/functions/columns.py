"""Column helpers.  Everything is a built-in expression, so plans stay in the JVM
and inside whole-stage code generation; nothing here is a Python UDF."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MONEY", "money", "to_money", "round_money", "ratio", "pct", "dec", "local_date", "local_month",
    "utc_month", "whole_days", "whole_hours", "hours_between", "blank_to_null", "id_text",
    "first_of", "region_of", "EU27", "newest", "oldest", "col_or_lit",
]

MONEY = "decimal(18,4)"

# Member states of the European Union (27) by ISO code, for regional splits.
EU27 = ["AT", "BE", "BG", "HR", "CY", "CZ", "DK", "EE", "FI", "FR", "DE", "GR", "HU", "IE", "IT",
        "LV", "LT", "LU", "MT", "NL", "PL", "PT", "RO", "SK", "SI", "ES", "SE"]


def col_or_lit(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def money(c) -> Column:
    """Text amount to decimal(18,4); NULL when absent or unparsable."""
    return col_or_lit(c).try_cast(MONEY)


def to_money(c) -> Column:
    """Any numeric expression to decimal(18,4) without rounding beyond the scale."""
    return col_or_lit(c).cast(MONEY)


def round_money(c, scale: int = 4) -> Column:
    """Round half up to ``scale`` places and store as decimal(18,4)."""
    return F.round(col_or_lit(c), scale).cast(MONEY)


def dec(c) -> Column:
    """Exact decimal view of a count or amount, so ratios round exactly."""
    return col_or_lit(c).cast("decimal(28,4)")


_WHOLE = "decimal(38,0)"


def ratio(num, den, scale: int = 4, factor: int | None = None) -> Column:
    """num / den rounded half up (away from zero) to ``scale`` places; NULL
    when den is 0 or NULL.  ``factor`` multiplies before dividing (x100 for
    percentages).

    Both sides are taken at 8 places (exact for amounts, counts and products
    of two amounts) and scaled to whole numbers, and the quotient is rounded
    with one exact integral division.  A decimal division would first cut the
    quotient to the few places Spark keeps for wide operands and then round a
    second time.
    """
    n = (col_or_lit(num).cast("decimal(38,8)") * 10 ** 8).cast(_WHOLE)
    d = (col_or_lit(den).cast("decimal(38,8)") * 10 ** 8).cast(_WHOLE)
    top = F.abs(n) * (2 * (10 ** scale) * (factor or 1)) + F.abs(d)
    twice_d = F.abs(d) * 2
    magnitude = ((top - top % twice_d) / twice_d).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    step = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    return F.when(d != 0, (signed * step).cast(MONEY))


def pct(num, den, scale: int = 2) -> Column:
    return ratio(num, den, scale, factor=100)


def local_date(ts, tz: str) -> Column:
    """Calendar date of a UTC timestamp in the shop's zone."""
    return F.to_date(F.from_utc_timestamp(col_or_lit(ts), tz))


def local_month(ts, tz: str) -> Column:
    return F.trunc(local_date(ts, tz), "month")


def utc_month(ts) -> Column:
    return F.trunc(F.to_date(col_or_lit(ts)), "month")


def _micros(ts) -> Column:
    return F.unix_micros(col_or_lit(ts))


def whole_days(later, earlier) -> Column:
    """Elapsed whole days between two instants, truncated toward zero."""
    return F.try_divide(_micros(later) - _micros(earlier), F.lit(86_400_000_000)).cast("int")


def whole_hours(later, earlier) -> Column:
    return F.try_divide(_micros(later) - _micros(earlier), F.lit(3_600_000_000)).cast("int")


def hours_between(later, earlier, scale: int = 2) -> Column:
    diff = (_micros(later) - _micros(earlier)).cast("decimal(28,4)")
    return round_money(diff / F.lit(3_600_000_000), scale)


def blank_to_null(c) -> Column:
    c = col_or_lit(c)
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def id_text(c) -> Column:
    """Numeric id as text; NULL stays NULL."""
    return col_or_lit(c).cast("string")


def first_of(arr) -> Column:
    """First element of an array; NULL for NULL or empty arrays."""
    return F.get(col_or_lit(arr), 0)


def region_of(country) -> Column:
    """UK / USA / EU27 / ROW from an ISO country code; NULL falls in ROW."""
    c = F.upper(col_or_lit(country))
    return (F.when(c == "GB", "UK").when(c == "US", "USA")
            .when(c.isin(EU27), "EU27").otherwise("ROW"))


def newest(df, keys: list[str], order: list[Column | str], value_cols: list[str] | None = None):
    """One row per key: the row with the greatest ``order`` tuple.

    Uses ``max_by`` so that copies are combined map-side before the shuffle;
    every key's work is a running maximum, so a hot key never needs its rows
    gathered in one place.
    """
    value_cols = value_cols or [c for c in df.columns if c not in keys]
    ordering = F.struct(*[col_or_lit(o) for o in order])
    picked = F.max_by(F.struct(*value_cols), ordering).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*keys, "_v.*")


def oldest(df, keys: list[str], order: list[Column | str], value_cols: list[str] | None = None):
    value_cols = value_cols or [c for c in df.columns if c not in keys]
    ordering = F.struct(*[col_or_lit(o) for o in order])
    picked = F.min_by(F.struct(*value_cols), ordering).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*keys, "_v.*")
