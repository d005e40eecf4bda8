"""Business rules and default job parameters.

The rules are plain values kept together so a team can see at a glance what
marks a cancellation, a postage line and the home market.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LineRules:
    """How invoice lines are classified.

    cancel_prefix: an invoice number starting with this text (case-sensitive)
        is a cancellation; every other line is a purchase.
    postage_code: the stock code that charges postage (exact match).
    home_country: the country that counts as the home market (exact match).
    """

    cancel_prefix: str = "C"
    postage_code: str = "POST"
    home_country: str = "United Kingdom"


DEFAULT_RULES = LineRules()


@dataclass(frozen=True)
class PropensityPlan:
    """Default months of the propensity jobs.

    training_months: target months stacked into the training set.
    holdout_month: the out-of-time month scored by the fitted models.
    seed: seed of the customer split and of the tree learners.
    train_share: percentage of hash buckets (0-99) that go to training.
    """

    training_months: tuple[str, ...] = ("2011-05", "2011-06", "2011-07", "2011-08", "2011-09")
    holdout_month: str = "2011-11"
    seed: int = 42
    train_share: int = 70
    tree_count: int = 10
    tree_depth: int = 5
    max_bins: int = 32
    step_size: float = 0.1
    max_categories: int = 4


DEFAULT_PLAN = PropensityPlan()

# The twelve snapshot features, in vector order.
FEATURE_COLUMNS = (
    "total_spend",
    "total_quantity",
    "total_distinct_items",
    "total_distinct_month",
    "total_buying_days",
    "delay_between_2_buying_act",
    "delay_in_month_between_2_buying_act",
    "total_spend_c",
    "total_quantity_c",
    "total_distinct_items_c",
    "total_distinct_month_c",
    "total_invoice_c",
)
