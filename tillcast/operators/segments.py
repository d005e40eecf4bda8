"""RFM segmentation: recency, frequency and monetary scores as of a month.

Each customer with purchase history before the month gets

* ``recency_days``: days from the last buying day to the first day of the month,
* ``frequency``: distinct buying days, and
* ``monetary``: purchase spend,

and a 1-5 score per measure from its exact position among all customers
(5 for the most recent, most frequent and highest spend fifth; ties broken by
customer id), plus the three scores as one segment code such as ``"545"``.
Positions come from range-partitioned sorts, so no task orders all customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import lines as L
from tillcast.functions.months import month_start_date
from tillcast.operators.features import dated_identified_lines
from tillcast.operators.ranking import global_position
from tillcast.settings import DEFAULT_RULES, LineRules
from tillcast.sources.tables import checkpointed

RFM_COLUMNS = (
    "customer_id",
    "recency_days",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_segment",
)


def _score(position: str, n: Column) -> Column:
    """5 for the first fifth of positions down to 1 for the last."""
    return (F.lit(5) - F.floor(F.lit(5) * (F.col(position) - 1) / n)).cast("int")


def rfm_segments(lines: DataFrame, month: str, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Recency, frequency and monetary measures and scores as of ``month``."""
    purchases = dated_identified_lines(lines, month).where(~L.is_cancellation("invoice", rules))
    days = purchases.groupBy("customer_id", L.day_of("invoice_date").alias("day")).agg(F.sum(L.line_spend()).alias("spend"))
    base = checkpointed(
        days.groupBy("customer_id").agg(
            F.datediff(month_start_date(month), F.max("day")).alias("recency_days"),
            F.count("day").alias("frequency"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("double").alias("monetary"),
        )
    )
    n = F.lit(base.count())
    ranked = global_position(base, "recency_days", "_r", descending=False, tiebreak=("customer_id",))
    ranked = global_position(ranked, "frequency", "_f", descending=True, tiebreak=("customer_id",))
    ranked = global_position(ranked, "monetary", "_m", descending=True, tiebreak=("customer_id",))
    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score("_r", n).alias("r_score"),
        _score("_f", n).alias("f_score"),
        _score("_m", n).alias("m_score"),
    ).withColumn("rfm_segment", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))
