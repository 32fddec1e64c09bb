"""Calendar expressions: local trade dates, integer keys and fiscal labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of an instant in zone ``tz``, whatever the session zone."""
    shifted = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def date_key(d: Column) -> Column:
    """Integer yyyymmdd key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def _fiscal_end_year(d: Column, start_month: int) -> Column:
    return F.when(F.month(d) >= start_month, F.year(d) + 1).otherwise(F.year(d))


def financial_year(d: Column, start_month: int = 4) -> Column:
    """Label such as FY2025-26 for a year starting in ``start_month``."""
    end = _fiscal_end_year(d, start_month)
    return F.concat(F.lit("FY"), (end - 1).cast("string"), F.lit("-"),
                    F.lpad((end % 100).cast("string"), 2, "0"))


def financial_quarter(d: Column, start_month: int = 4) -> Column:
    """Label such as Q4FY26: quarter within the fiscal year, then its ending year."""
    end = _fiscal_end_year(d, start_month)
    q = (F.floor(F.pmod(F.month(d) - start_month, F.lit(12)) / 3) + 1).cast("int")
    return F.concat(F.lit("Q"), q.cast("string"), F.lit("FY"),
                    F.lpad((end % 100).cast("string"), 2, "0"))
