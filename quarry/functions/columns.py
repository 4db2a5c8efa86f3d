"""Column expressions: recoding, labelling, bins, whole-unit time spans and null tokens.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation.  Time arithmetic works on UTC microseconds so results do not
depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_else_null(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map known codes to labels; any other value (and null) becomes null."""
    c = _col(col)
    out = None
    for code, label in mapping.items():
        out = F.when(c == F.lit(code), F.lit(label)) if out is None else out.when(c == F.lit(code), F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def recode_else_keep(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace known aliases by their canonical value and keep every other value."""
    c = _col(col)
    out = c
    for alias, canonical in reversed(list(mapping.items())):
        out = F.when(c == F.lit(alias), F.lit(canonical)).otherwise(out)
    return out


def classify_first_match(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Label a row by the first predicate that holds; ``default`` (or null) when none does."""
    out = None
    for pred, label in rules:
        out = F.when(pred, F.lit(label)) if out is None else out.when(pred, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default)) if default is not None else out


def bin_right_closed(col: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label right-closed bins ``(e[i], e[i+1]]``; the lowest edge belongs to the first bin.

    Values outside ``[edges[0], edges[-1]]`` and nulls get a null label.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    c = _col(col)
    out = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = (c >= F.lit(lo)) & (c <= F.lit(hi)) if i == 0 else (c > F.lit(lo)) & (c <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def extract_leading_amount(col: Column | str) -> Column:
    """The whole number after a leading ``$`` (fraction dropped); null when there is none."""
    digits = F.regexp_extract(_col(col), r"^\$(\d+)", 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def null_tokens(col: Column | str, tokens: Iterable[str] = ("NULL", "null", "")) -> Column:
    """Null out values that are exactly one of the missing-value tokens; keep the rest byte for byte."""
    c = _col(col)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def truncated_mod(col: Column | str, divisor: int) -> Column:
    """``floor(x) % divisor`` as bigint with the remainder taking the dividend's sign."""
    return F.floor(_col(col)).cast("bigint") % F.lit(divisor).cast("bigint")


def _utc_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(_utc_day(_col(ts)).cast("int"))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp instant."""
    return F.trunc(utc_date(ts), "month")


def _calendar_key(ts: Column) -> tuple[Column, Column]:
    """(year, month-day-time key) of an instant in UTC; the key orders instants within a year."""
    micros = F.unix_micros(ts)
    day = _utc_day(ts)
    date = F.date_from_unix_date(day.cast("int"))
    time_of_day = micros - day * F.lit(MICROS_PER_DAY)
    key = (F.month(date) * 100 + F.dayofmonth(date)).cast("bigint") * F.lit(MICROS_PER_DAY) + time_of_day
    return F.year(date).cast("bigint"), key


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Complete calendar years from ``start`` to ``end`` (UTC), negative if ``end`` comes first.

    A year is complete when the month, day and time of day of ``end`` reach those of
    ``start``; so a 29 February start completes a year on 1 March of a common year.
    """
    sy, sk = _calendar_key(_col(start))
    ey, ek = _calendar_key(_col(end))
    forward = ey - sy - F.when(ek < sk, 1).otherwise(0)
    backward = ey - sy + F.when(ek > sk, 1).otherwise(0)
    return F.when((ey > sy) | ((ey == sy) & (ek >= sk)), forward).otherwise(backward).cast("bigint")


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole hours from ``start`` to ``end``, truncated toward zero (may be negative)."""
    delta = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return _int_div(delta, MICROS_PER_HOUR)


def _int_div(numerator: Column, divisor: int) -> Column:
    # Integral division that truncates toward zero, as Java long division does.
    return F.when(numerator >= 0, F.floor(numerator / F.lit(divisor))).otherwise(
        -F.floor(-numerator / F.lit(divisor))
    ).cast("bigint")
