"""Joins against a side whose size is known only at run time.

Buyer sets, exported invoices and customers touched by late lines are derived
from the data, so their size is unknown when the plan is built. Left to
adaptive execution, such a join shuffles the large side first and only then
notices that the other side is small. Here the small side is materialised in
the shared checkpoint folder and counted; when it has at most ``max_rows`` rows
it is broadcast, so the large side is never shuffled; otherwise the join is a
normal shuffle join (with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.tables import checkpointed

# Largest key set broadcast to every executor (a few tens of MB of ids).
BROADCAST_MAX_ROWS = 2_000_000


def size_checked_join(
    large: DataFrame, small: DataFrame, on, how: str, max_rows: int = BROADCAST_MAX_ROWS, written: bool = False
) -> DataFrame:
    """``large.join(small, on, how)`` with ``small`` broadcast only under a checked row bound.

    ``written`` says that ``small`` is stored already and need not be written again.
    """
    fixed = small if written else checkpointed(small)
    if fixed.count() <= max_rows:
        return large.join(F.broadcast(fixed), on, how)
    return large.join(fixed, on, how)
