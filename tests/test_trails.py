"""Earliest arrival of stolen money against a plain search in time order."""

import datetime as dt
import random

import pytest
from compare import differences
from paystar.operators import trails
from paystar.plans import jobs

T0 = dt.datetime(2025, 3, 1)


def _plain_search(transfers):
    first = {}
    changed = True
    while changed:
        changed = False
        for source, target, at, stolen in transfers:
            if (stolen or first.get(source, dt.datetime.max) <= at) and at < first.get(target, dt.datetime.max):
                first[target], changed = at, True
    return first


@pytest.mark.parametrize("seed", range(4))
def test_earliest_times_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)

    def name():
        return "hub" if rng.random() < 0.1 else f"C{rng.randint(0, 40)}"

    rows = [(name(), name(), T0 + dt.timedelta(seconds=rng.randint(0, 60)), rng.random() < 0.03) for _ in range(250)]
    # A chain and a cycle within one instant, listed backwards, and a transfer just too early.
    late = T0 + dt.timedelta(days=1)
    rows += [(f"K{i}", f"K{i + 1}", late, i == 0) for i in reversed(range(6))] + [("K6", "K2", late, None), ("K6", "L", late - dt.timedelta(seconds=1), False)]
    transfers = spark.createDataFrame(rows + [(None, "x", T0, True), ("x", None, T0, True), ("x", "y", None, True)], "source string, target string, at timestamp_ntz, stolen boolean")
    found = {r.account: r.first_reached for r in trails.earliest_reached(transfers).collect()}
    assert found == _plain_search(rows)
    assert "L" not in found and found["K6"] == late


def test_no_stolen_money(spark):
    empty = spark.createDataFrame([], "source string, target string, at timestamp_ntz, stolen boolean")
    assert trails.earliest_reached(empty).collect() == []


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_trail_equals_its_sql(spark, data_dir, tables):
    found = jobs.stolen_money_trail(spark, f"{data_dir}/{tables}")
    assert found.count() > 0
    assert differences(found, f"{data_dir}/{tables}", trails.STOLEN_MONEY_TRAIL_SQL) == []
