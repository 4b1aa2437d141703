"""Calendar arithmetic in whole months, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit, make_date, to_date, trunc

# The month indexes of January of year 1 and December of year 9999, the range of a SQL date.
FIRST_MONTH = 12
LAST_MONTH = 9999 * 12 + 11


def month_start(year: Column | str, month: Column | str) -> Column:
    """Return the first day of the given year and month."""
    return make_date(year, month, lit(1))


def month_of(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time), "month")


def month_index(time: Column | str) -> Column:
    """Return a consecutive month index, so that subtracting two indexes gives the difference in months."""
    return F.year(time) * 12 + F.month(time) - 1


def months_since_january(time: Column | str, year: Column) -> Column:
    """Return the number of calendar months since January of ``year``."""
    return month_index(time) - year * 12


def year_fraction(time: Column | str) -> Column:
    """Return the start of the month as a fractional year, e.g. 2000.5 for July 2000."""
    return F.year(time) + (F.month(time) - 1) / 12


def calendar_parts(time: Column | str, offset: int = 0) -> dict[str, Column]:
    """Return the year, month and fractional year of a date shifted by ``offset`` months."""
    shifted_date = add_months(time, offset)
    return {
        "year": F.year(shifted_date),
        "month": F.month(shifted_date),
        "year_fraction": year_fraction(shifted_date),
    }
