"""Column expressions that classify and measure one invoice line.

All of them are Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.settings import DEFAULT_RULES, LineRules


def is_cancellation(invoice: str | Column = "invoice", rules: LineRules = DEFAULT_RULES) -> Column:
    """True when the invoice starts with the cancellation prefix; false for null."""
    col = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(col.startswith(rules.cancel_prefix), F.lit(False))


def cancel_flag(invoice: str | Column = "invoice", rules: LineRules = DEFAULT_RULES) -> Column:
    """``'C'`` for a cancellation line, ``'P'`` for every other line (null invoice included)."""
    return F.when(is_cancellation(invoice, rules), F.lit("C")).otherwise(F.lit("P"))


def month_text(ts: str | Column = "invoice_date") -> Column:
    """Calendar month ``yyyy-MM`` of a wall-clock timestamp; null stays null."""
    return F.date_format(ts, "yyyy-MM")


def day_text(ts: str | Column = "invoice_date") -> Column:
    """Calendar day ``yyyy-MM-dd`` of a wall-clock timestamp; null stays null."""
    return F.date_format(ts, "yyyy-MM-dd")


def day_of(ts: str | Column = "invoice_date") -> Column:
    """Calendar day as a ``date``; ``timestamp_ntz`` converts with no time-zone shift."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("date")


def month_of(ts: str | Column = "invoice_date") -> Column:
    """First day of the calendar month as a ``date``."""
    return F.trunc(day_of(ts), "MM")


def postage_flag(stock_code: str | Column = "stock_code", rules: LineRules = DEFAULT_RULES) -> Column:
    """``'Postage'`` when the stock code equals the postage code exactly, else ``'No_postage'``."""
    col = F.col(stock_code) if isinstance(stock_code, str) else stock_code
    return F.when(col == F.lit(rules.postage_code), F.lit("Postage")).otherwise(F.lit("No_postage"))


def line_spend(quantity: str = "quantity", price: str = "price") -> Column:
    """Exact signed spend, ``quantity * price`` in decimal; null when either is null."""
    return F.col(quantity) * F.col(price)


def home_market_flag(country: str | Column = "country", rules: LineRules = DEFAULT_RULES) -> Column:
    """1 when the country equals the home market exactly, else 0 (null gives 0)."""
    col = F.col(country) if isinstance(country, str) else country
    return F.when(col == F.lit(rules.home_country), F.lit(1)).otherwise(F.lit(0))
