"""Scalar Column expressions.

Every function returns a JVM-side Column expression, so it stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """An empty string becomes NULL (as in databases that store '' as NULL).

    Only the empty string: a string of spaces is kept.
    """
    return F.nullif(_col(c), F.lit(""))


def fold_case(c: ColumnOrName) -> Column:
    """Unicode upper case, no trimming."""
    return F.upper(_col(c))


def to_day(c: ColumnOrName) -> Column:
    """Drop the time of day: a timestamp becomes its calendar date."""
    return F.to_date(_col(c))


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


# Months and days that a calendar can have.
_DIGITS = {"MM": "(0[1-9]|1[0-2])", "dd": "(0[1-9]|[12][0-9]|3[01])"}


def _shape(fmt: str) -> str:
    """Regex that a text must match for ``fmt``: each pattern letter is one digit."""
    return "^" + re.sub(r"MM|dd|[A-Za-z]", lambda m: _DIGITS.get(m[0], "[0-9]"), fmt) + r"\z"


def _read_day(text: Column, fmt: str) -> Column:
    """The date in a text of the shape of ``fmt``, NULL if its month has no such day.

    Plain year-month-day formats are put in the order of a date literal, whose
    cast costs a fraction of a pattern parser.
    """
    if sorted(re.split("[-/ ]", fmt)) != ["MM", "dd", "yyyy"]:
        return F.try_to_date(text, fmt)
    parts = [F.substring(text, fmt.index(part) + 1, len(part)) for part in ("yyyy", "MM", "dd")]
    return F.concat_ws("-", *parts).try_cast("date")


def parse_date_attempts(c: ColumnOrName, formats: list[str]) -> list[Column]:
    """One parsed date per format (NULL where the text does not fit it).

    The text is stripped of surrounding white space, must have exactly the
    digit counts of the format and must name a valid calendar day (02-30-2022
    gives NULL rather than a clamped day).  A thirteenth month fails by its
    shape: a parser would raise and catch an exception for each such text.
    """
    text = strip_whitespace(c)
    return [F.when(text.rlike(_shape(fmt)), _read_day(text, fmt)) for fmt in formats]


def parse_date(c: ColumnOrName, formats: list[str]) -> Column:
    """Text to date with the first format of an ordered list that fits."""
    return F.coalesce(*parse_date_attempts(c, formats))


def month_abbrev(c: ColumnOrName) -> Column:
    """Three-letter upper-case English month: JAN .. DEC."""
    return F.upper(F.date_format(_col(c), "MMM"))


def year_number(c: ColumnOrName) -> Column:
    return F.year(_col(c)).cast("long")


def month_number(c: ColumnOrName) -> Column:
    return F.month(_col(c))


def quarter_number(c: ColumnOrName) -> Column:
    return F.quarter(_col(c))


def indicator(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (a NULL predicate gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def percent(part: ColumnOrName, whole: ColumnOrName, scale: int = 2) -> Column:
    """100 x part / whole rounded half up to ``scale`` places, in exact decimals.

    Inputs are cast to decimal(18,0) so the quotient keeps 16 fractional digits
    before the single HALF_UP rounding (doubles would turn 23/160 into 14.37).
    A zero or NULL whole gives NULL instead of an error.
    """
    numerator = _col(part).cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)")
    denominator = F.nullif(_col(whole).cast("decimal(18,0)"), F.lit(0).cast("decimal(18,0)"))
    return F.round(numerator / denominator, scale).cast(f"decimal(18,{scale})")


def round_to_integer(c: ColumnOrName) -> Column:
    """Round half up (away from zero) to a whole number, as storing into an integer column."""
    return F.round(_col(c), 0).cast("long")


def load_timestamp(run_ts: dt.datetime) -> Column:
    """The run's load instant as a zone-less timestamp, fixed once per run.

    Passed as text so no calendar or time-zone conversion touches it.
    """
    return F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")
