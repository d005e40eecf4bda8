"""Calendar months as job parameters.

Months are written ``yyyy-MM``. They are validated on the driver and turned
into literals, never pasted into SQL text. Range filters compare the stored
timestamp with month bounds so Parquet can push them down.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH = re.compile(r"^(\d{4})-(0[1-9]|1[0-2])$")


def check_month(month: str) -> str:
    """Return ``month`` if it is written ``yyyy-MM``; raise otherwise."""
    if not isinstance(month, str) or not _MONTH.match(month):
        raise ValueError(f"month must be written yyyy-MM, got {month!r}")
    return month


def month_index(month: str) -> int:
    """Months since year 0, so months can be compared and stepped as integers."""
    m = _MONTH.match(check_month(month))
    return int(m.group(1)) * 12 + int(m.group(2)) - 1


def month_from_index(index: int) -> str:
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def add_months(month: str, n: int) -> str:
    return month_from_index(month_index(month) + n)


def month_range(first: str, last: str) -> list[str]:
    """Every month from ``first`` to ``last`` inclusive."""
    a, b = month_index(first), month_index(last)
    if b < a:
        raise ValueError(f"empty month range {first}..{last}")
    return [month_from_index(i) for i in range(a, b + 1)]


def normalise_months(months: Iterable[str]) -> list[str]:
    """Validate a month list, drop repeats and sort it. An empty list is rejected."""
    if isinstance(months, str):
        months = [months]
    checked = sorted({check_month(m) for m in months})
    if not checked:
        raise ValueError("the month list is empty")
    return checked


def month_start(month: str) -> Column:
    """First instant of ``month`` as a ``timestamp_ntz`` literal."""
    return F.lit(f"{check_month(month)}-01 00:00:00").cast("timestamp_ntz")


def month_start_date(month: str) -> Column:
    """First day of ``month`` as a ``date`` literal."""
    return F.lit(f"{check_month(month)}-01").cast("date")


def next_month_start(month: str) -> Column:
    return month_start(add_months(month, 1))


def in_month(ts: Column, month: str) -> Column:
    """``ts`` falls in calendar ``month`` (null never does)."""
    return (ts >= month_start(month)) & (ts < next_month_start(month))


def before_month(ts: Column, month: str) -> Column:
    """``ts`` lies strictly before the first instant of ``month`` (null never does)."""
    return ts < month_start(month)
