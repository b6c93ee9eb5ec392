"""Date parsing and period numbering as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Java's \s: tab, line feed, vertical tab, form feed, carriage return (and space).
_CONTROL_BLANKS = "\t\n\u000b\f\r"


def strip_blanks(col: Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _trim_digit_key(col: Column) -> Column:
    """``strip_blanks`` for keys that must be digits and dashes only.

    Blanks are mapped to spaces with ``translate`` and trimmed, far cheaper
    per row than a regular expression. An inner blank becomes a space, which
    fails the digit check exactly as the blank itself would.
    """
    return F.trim(F.translate(col, _CONTROL_BLANKS, " " * len(_CONTROL_BLANKS)))


def _calendar_date(y: Column, m: Column, d: Column) -> Column:
    """DATE from integer parts, NULL unless they name a real calendar day.

    Nested conditions keep ``make_date`` from ever seeing an impossible
    month or day, so the expression never raises under ANSI mode.
    """
    month_ok = (m >= 1) & (m <= 12)
    last = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, F.when((d >= 1) & (d <= last), F.make_date(y, m, d)))


def _ymd_parts(s: Column) -> tuple[Column, Column, Column]:
    """Year, month and day digits of ``yyyyMMdd`` or ``yyyy-MM-dd`` text, else NULL."""
    compact = (F.length(s) == 8) & s.rlike(r"^\d{8}$")
    dashed = (F.length(s) == 10) & s.rlike(r"^\d{4}-\d{2}-\d{2}$")

    def digits(start_compact: int, start_dashed: int, width: int) -> Column:
        return (F.when(compact, F.substring(s, start_compact, width))
                .when(dashed, F.substring(s, start_dashed, width)).cast("int"))

    return digits(1, 1, 4), digits(5, 6, 2), digits(7, 9, 2)


def parse_ymd(col: Column) -> Column:
    """Year-month-day text to DATE, as one expression.

    Accepts ``yyyyMMdd`` and ``yyyy-MM-dd`` after trimming, and only when the
    text names a real calendar day; anything else (``20170230``, month 13,
    ``14/07/2018``, a trailing time) is NULL. For large tables prefer
    ``with_ymd_day``, which evaluates each step once per row.
    """
    y, m, d = _ymd_parts(_trim_digit_key(col))
    return _calendar_date(y, m, d)


def with_ymd_day(df: DataFrame, source: str, out: str) -> DataFrame:
    """Add ``out``: ``parse_ymd`` of ``source``, computed in stages.

    Trimming, digit extraction and the calendar check are separate
    projections, so each runs once per row instead of once per use. Drop
    invalid rows after an aggregation where possible: a filter on ``out``
    would be pushed below these projections and repeat all of them.
    """
    staged = df.withColumn("_ymd_text", _trim_digit_key(F.col(source)))
    y, m, d = _ymd_parts(F.col("_ymd_text"))
    parts = staged.withColumn("_ymd_y", y).withColumn("_ymd_m", m).withColumn("_ymd_d", d)
    return (parts.withColumn(out, _calendar_date(F.col("_ymd_y"), F.col("_ymd_m"), F.col("_ymd_d")))
            .drop("_ymd_text", "_ymd_y", "_ymd_m", "_ymd_d"))


def parse_mdy(col: Column) -> Column:
    """Month-day-year text such as ``01 9, 2014`` to DATE, else NULL.

    Month and day take one or two digits; ``M d, yyyy`` accepts both where a
    two-letter pattern would reject one-digit days.
    """
    s = strip_blanks(col)
    return F.when(s.rlike(r"^\d{1,2} \d{1,2}, \d{4}$"),
                  F.try_to_date(s, "M d, yyyy"))


def elapsed_week(day: Column, origin: Column) -> Column:
    """Seven-day blocks counted from ``origin`` (week 1 holds the origin day)."""
    return (F.floor(F.datediff(day, origin) / 7) + 1).cast("int")


def week_of_year(day: Column) -> Column:
    """Seven-day blocks counted from 1 January of the day's own year, 1..53.

    1-7 January is week 1 and 31 December is week 53. Unlike ISO
    ``weekofyear`` it never assigns early January to the previous year.
    """
    return (F.floor((F.dayofyear(day) - 1) / 7) + 1).cast("int")


def year_start(day: Column) -> Column:
    """1 January of the day's year."""
    return F.make_date(F.year(day), F.lit(1), F.lit(1))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")
