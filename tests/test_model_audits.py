"""Audits of a model's scores, against plain loops over readings and trees made up for the tests."""

import random
from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.operators import forest as FO
from plantaudit.operators.equity import equity_rollup
from plantaudit.operators.sampling import deal_folds

# The first tree has a split without a threshold and one without a right child.
TREES = [
    (0, 0, "torque_nm", 40.0, 1, 2, 70.0, 30.0), (0, 1, "speed_rpm", 1500.0, 3, 4, 50.0, 10.0), (0, 2, "osf_risk", None, 5, 6, 20.0, 20.0),
    (0, 3, None, None, None, None, 40.0, 2.0), (0, 4, "tool_wear_min", 100.0, 7, None, 10.0, 8.0), (0, 5, None, None, None, None, 5.0, 1.0),
    (0, 6, None, None, None, None, 15.0, 19.0), (0, 7, None, None, None, None, 10.0, 8.0),
    (1, 0, "torque_nm", 55.0, 1, 2, 80.0, 20.0), (1, 1, None, None, None, None, 75.0, 5.0), (1, 2, None, None, None, None, 5.0, 15.0),
]


@pytest.fixture(scope="module")
def trees(spark):
    return spark.createDataFrame(TREES, S.FOREST_NODES)


@pytest.fixture(scope="module")
def prepared(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1200):
        torque, rpm, wear = rng.uniform(10, 80), rng.uniform(1200, 2000), rng.uniform(0, 240)
        failed = int(torque > 60 or rng.random() < 0.02)
        rows.append((i, rng.choice("LMH"), rng.randrange(3), 300.0, 310.0, 10.0, rpm, torque, wear, torque * rpm / 9.55, wear * torque,
                     wear * torque / 12000, failed))
    names = ["reading_id long", "machine_type string", *[f"{f} {'int' if f == 'type_code' else 'double'}" for f in S.FEATURES], "failure int"]
    return spark.createDataFrame(rows, ", ".join(names)).cache()


def test_rollup_equals_counts_of_every_grouping(spark):
    rng = random.Random(1)
    rows = [(rng.choice("AB"), datetime(2026, rng.randrange(1, 4), rng.randrange(1, 28)), rng.choice(["L", "M", None]),
             int(rng.random() < 0.3), int(rng.random() < 0.4)) for _ in range(500)]
    scored = spark.createDataFrame(rows, "site string, ts timestamp, machine_type string, failure int, prediction int")
    expected = Counter()
    for (site, ts, kind, y, p), (a, b, c) in product(rows, product([True, False], repeat=3)):
        if kind or not c:
            expected[site if a else None, ts.date().replace(day=1) if b else None, kind if c else None, y, p] += 1
    found = equity_rollup(scored).collect()
    assert len(found) == len({k[:3] for k in expected})
    for r in found:
        tp, fp, fn, tn = (expected[r["site"], r["month"], r["machine_type"], y, p] for y, p in ((1, 1), (0, 1), (1, 0), (0, 0)))
        assert (r["tp"], r["fp"], r["fn"], r["tn"], r["rows"]) == (tp, fp, fn, tn, tp + fp + fn + tn)
        assert r["false_negative_rate"] == pytest.approx(fn / (fn + tp) if fn + tp else 0)
        assert r["predicted_failure_rate"] == pytest.approx((tp + fp) / r["rows"])
    assert equity_rollup(scored.limit(0)).collect() == []


def test_folds_are_even_and_depend_on_ids_only(spark, prepared):
    dealt = {r["reading_id"]: (r["failure"], r["fold"]) for r in deal_folds(prepared).collect()}
    again = {r["reading_id"]: (r["failure"], r["fold"]) for r in deal_folds(prepared.orderBy(F.desc("reading_id")).repartition(7)).collect()}
    assert dealt == again and len(dealt) == 1200
    sizes = Counter(dealt.values())
    for label in (0, 1):
        of_class = [sizes[label, fold] for fold in range(5)]
        assert min(of_class) > 0 and max(of_class) - min(of_class) <= 1


def test_nodes_count_the_readings_that_pass(trees, prepared):
    nodes = {n[1]: n for n in TREES if n[0] == 0}
    passed, failures = Counter(), Counter()
    for row in prepared.collect():
        node = 0
        while node is not None:
            passed[node] += 1
            failures[node] += row["failure"]
            _, _, feature, threshold, left, right, *_ = nodes[node]
            node = None if feature is None else left if threshold is not None and row[feature] <= threshold else right
    whole = {r["node_id"]: r for r in FO.inspect_tree(trees, prepared).collect()}
    assert {i: (r["readings"], r["failures"]) for i, r in whole.items()} == {i: (passed[i], failures[i]) for i in nodes}
    assert [tuple(c) for c in whole[7]["path"]] == [("torque_nm", "<=", 40.0), ("speed_rpm", ">", 1500.0), ("tool_wear_min", "<=", 100.0)]
    top = {r["node_id"]: r["readings"] for r in FO.inspect_tree(trees, prepared, max_depth=1).collect()}
    assert top == {i: passed[i] for i in (0, 1, 2)}
    assert FO.inspect_tree(trees, prepared, tree_id=9).collect() == []
