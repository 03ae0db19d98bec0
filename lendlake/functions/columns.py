"""Column expressions.  All are built-in Spark expressions, so they stay inside
whole-stage code generation and need no Python at run time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.config import BUSINESS_ZONE


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def full_name(last: Column | str, first: Column | str, nulls: str = "propagate") -> Column:
    """Family name, one space, given name.

    ``nulls``: ``"propagate"`` gives NULL when a part is NULL (Spark concat);
    ``"empty"`` treats a NULL part as empty and keeps the space;
    ``"skip"`` drops NULL parts and their separator.
    """
    last, first = _c(last), _c(first)
    if nulls == "propagate":
        return F.concat(last, F.lit(" "), first)
    if nulls == "empty":
        return F.concat(F.coalesce(last, F.lit("")), F.lit(" "), F.coalesce(first, F.lit("")))
    if nulls == "skip":
        return F.concat_ws(" ", last, first)
    raise ValueError(f"unknown null handling {nulls!r}")


def date_key(col: Column | str) -> Column:
    """Date or timestamp to a yyyyMMdd integer; NULL stays NULL."""
    d = F.to_date(_c(col))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def business_time(utc_time: Column | str) -> Column:
    """Wall time at UTC+7 of a UTC timestamp (without zone)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(BUSINESS_ZONE), _c(utc_time).cast("timestamp_ntz"))


def business_date(utc_time: Column | str) -> Column:
    return F.to_date(business_time(utc_time))


def fiscal_year(col: Column | str, start_month: int = 7) -> Column:
    """Fiscal year: months from ``start_month`` on belong to the next year."""
    d = _c(col)
    return (F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)).cast("int")


def calendar_parts(col: Column | str) -> dict[str, Column]:
    """Day, month, calendar year, quarter, ISO week and English weekday name."""
    d = _c(col)
    return {
        "Day": F.dayofmonth(d), "Month": F.month(d), "Year": F.year(d),
        "Quarter": F.quarter(d), "WeekOfYear": F.weekofyear(d),
        "Weekday": F.date_format(d, "EEEE"),
    }


def json_encode(cols: Sequence[str]) -> Column:
    """A JSON object of the named columns; NULLs are written as JSON null and
    dates as yyyy-MM-dd."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]),
                     {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd",
                      "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def uuid_column(seed: str | int, *cols: Column | str) -> Column:
    """A deterministic UUID-shaped string from a seed and the row's identity."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[_c(c).cast("string") for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def seeded_unit(seed: str | int, salt: str, *cols: Column | str) -> Column:
    """A uniform draw in [0, 1) from the seed, a salt and the row's identity."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(salt), *[_c(c).cast("string") for c in cols]))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(2 ** 52))


def seeded_int(seed, salt, low: int, high: int, *cols) -> Column:
    """Inclusive integer in [low, high], a bigint."""
    return F.lit(low).cast("long") + F.floor(seeded_unit(seed, salt, *cols) * F.lit(float(high - low + 1)))


def seeded_amount(seed, salt, low: float, high: float, *cols) -> Column:
    """Two-decimal amount, uniform in [low, high]."""
    cents = seeded_int(seed, salt, int(round(low * 100)), int(round(high * 100)), *cols)
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)")


def seeded_choice(seed, salt, values: Sequence[str], *cols) -> Column:
    """One member of ``values``."""
    idx = seeded_int(seed, salt, 1, len(values), *cols).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def seeded_date(seed, salt, start, days: int, *cols) -> Column:
    """A date from ``start`` up to ``days`` days later."""
    return F.date_add(F.lit(start).cast("date"), seeded_int(seed, salt, 0, days, *cols).cast("int"))


def changed(old: Column, new: Column, null_safe: bool = True) -> Column:
    """True when a tracked value differs.  Null-safe compares NULL as a value;
    the legacy form counts only non-null, unequal pairs."""
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def any_changed(pairs: Sequence[tuple[Column, Column]], null_safe: bool = True) -> Column:
    out = F.lit(False)
    for old, new in pairs:
        out = out | changed(old, new, null_safe)
    return out
