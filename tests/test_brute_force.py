"""The one-pass engine against a plain-Python reading of the definitions.

Lines are random and made up for the test; they include null customers, null
dates, null items, lower-case 'c' invoices and exact repeats.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tillcast import schemas
from tillcast.operators import cohorts, features

MONTHS = ["2010-11", "2010-12", "2011-01", "2011-02", "2011-03", "2011-04"]


def _random_lines(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        customer = rnd.choice([None, "1", "2", "3", "4", "5", "6", "7", "30007", "30007", "30007"])
        kind = rnd.random()
        invoice = ("C" if kind < 0.2 else "c" if kind < 0.25 else "") + str(rnd.randrange(40))
        day = None if rnd.random() < 0.05 else dt.datetime(2010, 10, 1) + dt.timedelta(
            days=rnd.randrange(200), hours=rnd.randrange(24), seconds=rnd.randrange(3600))
        item = None if rnd.random() < 0.05 else rnd.choice(["A", "B", "C", "POST", "D"])
        qty = rnd.randrange(-5, 20)
        price = Decimal(rnd.randrange(-100, 1000)) / 100
        row = (invoice, item, "x", qty, day, price, customer, "UK", dt.datetime(2012, 1, 1))
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    return rows


def _month(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m")


def brute_snapshot(rows, month: str):
    start = dt.datetime.strptime(month + "-01", "%Y-%m-%d")
    out = {}
    dated = [r for r in rows if r[6] is not None and r[4] is not None]
    buyers = {r[6] for r in dated if _month(r[4]) == month}
    for cid in {r[6] for r in dated}:
        hist = [r for r in dated if r[6] == cid and r[4] < start]
        p = [r for r in hist if not (r[0] or "").startswith("C")]
        c = [r for r in hist if (r[0] or "").startswith("C")]
        if not p:
            continue
        days = sorted({r[4].date() for r in p})
        delay = (days[-1] - days[0]).days / len(days)
        out[cid] = (
            float(sum(r[3] * r[5] for r in p)),
            sum(r[3] for r in p),
            len({r[1] for r in p if r[1] is not None}),
            len({_month(r[4]) for r in p}),
            len(days),
            delay,
            delay / 30,
            float(sum(r[3] * r[5] for r in c)),
            sum(r[3] for r in c),
            len({r[1] for r in c if r[1] is not None}),
            len({_month(r[4]) for r in c}),
            len({r[0] for r in c}),
            int(cid in buyers),
        )
    return out


def brute_counts(rows, month: str):
    start = dt.datetime.strptime(month + "-01", "%Y-%m-%d")
    dated = [r for r in rows if r[6] is not None and r[4] is not None]
    hist = [r for r in dated if r[4] < start]
    buyers = {r[6] for r in dated if _month(r[4]) == month}
    with_hist = {r[6] for r in hist}
    snap = {r[6] for r in hist if not (r[0] or "").startswith("C")}
    return (len(hist), len(buyers), len(buyers & with_hist), len(with_hist - buyers), len(snap), len(snap & buyers))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_snapshots_match_brute_force(spark, seed):
    rows = _random_lines(seed)
    lines = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    got = {}
    for r in features.snapshots(lines, MONTHS).collect():
        got.setdefault(r["target_month"], {})[r["customer_id"]] = tuple(r)[2:]
    for m in MONTHS:
        want = brute_snapshot(rows, m)
        have = got.get(m, {})
        assert set(have) == set(want), m
        for cid, values in want.items():
            assert have[cid] == pytest.approx(values, rel=1e-9, abs=1e-9), (m, cid)


@pytest.mark.parametrize("seed", [4, 5])
def test_cohort_counts_match_brute_force(spark, seed):
    rows = _random_lines(seed)
    lines = spark.createDataFrame(rows, schemas.INVOICE_LINES)
    got = {r["target_month"]: tuple(r)[1:] for r in cohorts.cohort_counts(lines, MONTHS + ["2012-06"]).collect()}
    for m in MONTHS + ["2012-06"]:
        assert got[m] == brute_counts(rows, m), m
