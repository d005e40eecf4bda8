"""Shared fixtures: one local Spark session, the table folder and a hand-made line table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tillcast import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillcast-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tillcast-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillcast-test-")


def _ts(text: str | None):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


LOADED = dt.datetime(2011, 5, 1, 3, 0, 0)

# Hand-made invoice lines (made up for the test): two invoices on one day,
# postage, a cancellation, month boundaries, duplicate lines, a customer who
# only cancels in March, a cancellation-only history, a customer first seen in
# March, lower-case 'c' and 'post', null item, price, invoice and country, and
# a line without customer.
HAND_LINES = [
    ("1001", "A", 2, "2011-01-01 09:00:00", "5.00", "1", "United Kingdom"),
    ("1001", "POST", 1, "2011-01-01 09:00:00", "3.00", "1", "United Kingdom"),
    ("1002", "A", 1, "2011-01-01 17:30:00", "5.00", "1", "United Kingdom"),
    ("1003", "B", 4, "2011-01-11 10:00:00", "2.50", "1", "United Kingdom"),
    ("C1004", "B", -1, "2011-01-12 10:00:00", "2.50", "1", "United Kingdom"),
    ("1005", "A", 1, "2011-02-10 12:00:00", "5.00", "1", "United Kingdom"),
    ("1006", "A", 1, "2011-03-01 00:00:00", "5.00", "1", "United Kingdom"),
    ("2001", "A", 3, "2011-02-28 23:59:59", "5.00", "2", "France"),
    ("2001", "A", 3, "2011-02-28 23:59:59", "5.00", "2", "France"),
    ("3001", "B", 2, "2011-01-20 08:00:00", "2.50", "3", "Germany"),
    ("C3002", "B", -2, "2011-03-05 08:00:00", "2.50", "3", "Germany"),
    ("C4001", "A", -1, "2011-01-15 11:00:00", "5.00", "4", "United Kingdom"),
    ("4002", "A", 1, "2011-03-10 11:00:00", "5.00", "4", "United Kingdom"),
    ("5001", "B", 1, "2011-03-15 14:00:00", "2.50", "5", "Spain"),
    ("6001", "A", 9, "2011-01-05 10:00:00", "5.00", None, "United Kingdom"),
    ("c7001", None, 2, "2011-01-07 10:00:00", None, "6", None),
    (None, "post", 1, "2011-04-02 10:00:00", "1.00", "6", "united kingdom"),
]


def hand_rows(rows=HAND_LINES, loaded_at=LOADED):
    out = []
    for invoice, item, qty, ts, price, customer, country in rows:
        out.append(
            (invoice, item, "item " + str(item), qty, _ts(ts), None if price is None else Decimal(price),
             customer, country, loaded_at)
        )
    return out


@pytest.fixture()
def hand_lines(spark):
    """The hand-made lines in the invoice line schema (price 0 when the source has none)."""
    rows = [r if r[5] is not None else (*r[:5], Decimal("0.00"), *r[6:]) for r in hand_rows()]
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)
