"""Operator tests on small inputs built here (including odd rows), with brute-force checks."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantaudit import schema as S
from plantaudit.functions.columns import fixed, percent_text
from plantaudit.operators import documents as DO
from plantaudit.operators import equity as E
from plantaudit.operators import features as FE
from plantaudit.operators import forest as FO
from plantaudit.operators import ingest as IN
from plantaudit.operators import ordered
from plantaudit.operators import sampling as SA
from plantaudit.operators.ordered import exact_medians, exact_quantiles

NODE_SCHEMA = "tree_id int, node_id int, feature string, threshold double, left_child int, right_child int, " \
              "w0 double, w1 double"

# A hand-written two-tree forest; tree 1 splits twice on power_w.
SMALL_FOREST = [
    (0, 0, "wear_torque", 11000.0, 1, 4, 80.0, 20.0), (0, 1, "temp_diff", 8.55, 2, 3, 78.0, 12.0),
    (0, 2, None, None, None, None, 4.0, 6.0), (0, 3, None, None, None, None, 74.0, 6.0),
    (0, 4, None, None, None, None, 2.0, 8.0),
    (1, 0, "power_w", 3500.0, 1, 2, 80.0, 20.0), (1, 1, None, None, None, None, 1.0, 9.0),
    (1, 2, "power_w", 9000.0, 3, 4, 79.0, 11.0), (1, 3, None, None, None, None, 78.0, 2.0),
    (1, 4, None, None, None, None, 1.0, 9.0),
]


def _row(**kv):
    x = np.zeros(len(S.FEATURES))
    for k, v in kv.items():
        x[S.FEATURES.index(k)] = v
    return x


def test_scores_with_missing_thresholds_and_children():
    names = ["tree_id", "node_id", "feature", "threshold", "left_child", "right_child", "w0", "w1"]
    # Past a null threshold all go right; where a child is missing, the node itself answers.
    nodes = [(0, 0, "power_w", None, 1, 2, 8.0, 2.0), (0, 1, None, None, None, None, 0.0, 1.0),
             (0, 2, "power_w", 5.0, 3, None, 3.0, 1.0), (0, 3, None, None, None, None, 1.0, 1.0)]
    cf = FO.compile_forest([dict(zip(names, n, strict=True)) for n in nodes])
    X = np.stack([_row(power_w=5), _row(power_w=6), _row(power_w=np.nan)])
    assert FO.predict_proba(cf, X).tolist() == [0.5, 0.25, 0.25]


def test_small_forest_scores_and_attributions(spark):
    nodes = spark.createDataFrame(SMALL_FOREST, NODE_SCHEMA)
    cf = FO.compile_forest(FO.load_nodes(nodes))
    x = _row(wear_torque=12000, temp_diff=10, power_w=6000)[None, :]
    assert FO.predict_proba(cf, x)[0] == pytest.approx(0.4125)
    phi = FO.shap_values(cf, x)[0]
    assert phi[S.FEATURES.index("wear_torque")] == pytest.approx(0.313125)
    assert phi[S.FEATURES.index("temp_diff")] == pytest.approx(-0.013125)
    assert phi[S.FEATURES.index("power_w")] == pytest.approx(-0.0875)
    base = {r["class_label"]: r["base_value"] for r in FO.shap_base_value(nodes).collect()}
    assert base[1] == pytest.approx(0.2)
    assert base[0] == pytest.approx(0.8)


def _tree_value(nodes, tree, x, subset):
    """v(S): follow x on features in S, average children by cover elsewhere."""
    by = {(r[0], r[1]): r for r in nodes}

    def go(nid):
        r = by[(tree, nid)]
        if r[2] is None:
            return r[7] / (r[6] + r[7])
        j = S.FEATURES.index(r[2])
        left, right = by[(tree, r[4])], by[(tree, r[5])]
        if j in subset:
            return go(r[4] if x[j] <= r[3] else r[5])
        c = r[6] + r[7]
        return ((left[6] + left[7]) * go(r[4]) + (right[6] + right[7]) * go(r[5])) / c

    return go(0)


def _brute_shapley(nodes, x):
    trees = sorted({r[0] for r in nodes})
    m = len(S.FEATURES)
    used = sorted({S.FEATURES.index(r[2]) for r in nodes if r[2] is not None})
    phi = np.zeros(m)
    for t in trees:
        for i in used:
            others = [j for j in used if j != i]
            for k in range(len(others) + 1):
                for sub in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(len(used) - k - 1) / math.factorial(len(used))
                    phi[i] += w * (_tree_value(nodes, t, x, set(sub) | {i}) - _tree_value(nodes, t, x, set(sub)))
    return phi / len(trees)


def test_tree_shap_equals_brute_force_on_saved_trees(spark, sf001):
    from plantaudit.sources.tables import read_forest_nodes
    rows = read_forest_nodes(spark, sf001).where(F.col("tree_id") < 3).collect()
    nodes = [tuple(r) for r in rows]
    cf = FO.compile_forest(rows)
    rng = np.random.default_rng(7)
    X = np.column_stack([rng.integers(0, 3, 4), rng.normal(300, 2, 4), rng.normal(310, 2, 4), rng.normal(10, 1, 4),
                         rng.normal(1500, 150, 4), rng.normal(40, 10, 4), rng.integers(0, 250, 4),
                         rng.normal(6000, 1500, 4), rng.normal(5000, 3000, 4), rng.uniform(0, 1.2, 4)])
    phi = FO.shap_values(cf, X)
    for r in range(len(X)):
        np.testing.assert_allclose(phi[r], _brute_shapley(nodes, X[r]), atol=1e-12)


def test_attributions_of_many_rows_equal_the_direct_integral(spark, sf001):
    from plantaudit.sources.tables import read_forest_nodes
    rows = read_forest_nodes(spark, sf001).where(F.col("tree_id") < 10).collect()
    cf, direct = FO.compile_forest(rows), FO.compile_forest(rows)
    for group in direct.leaf_groups:
        group.table = None
    rng = np.random.default_rng(3)
    splits = [cf.thr[cf.feat == j] for j in range(len(S.FEATURES))]
    X = np.column_stack([rng.choice(t if len(t) else np.zeros(1), 5000) + rng.choice([0.0, 0.5, -0.5], 5000) for t in splits])
    np.testing.assert_allclose(FO.shap_values(cf, X), FO.shap_values(direct, X), atol=1e-12)


def test_attributions_are_looked_up_for_several_leaves_at_once(spark, sf001):
    from plantaudit.sources.tables import read_forest_nodes
    cf = FO.compile_forest(read_forest_nodes(spark, sf001).where(F.col("tree_id") < 10).collect())
    leaves = sum(np.count_nonzero(g.value) for g in cf.leaf_groups)
    _, blocks = FO._leaf_blocks(cf)
    assert len(blocks) * 3 < leaves
    assert all(len(table) <= FO.BLOCK_CELLS for _, table in blocks)


def test_scores_from_leaf_masks_equal_walks(spark, sf001, monkeypatch):
    from plantaudit.sources.tables import read_forest_nodes
    cf = FO.compile_forest(FO.load_nodes(read_forest_nodes(spark, sf001)))
    rng = np.random.default_rng(6)
    # Half of the values are thresholds themselves, some are missing.
    X = np.stack([rng.choice(np.append(cf.thr[cf.feat == j], [np.nan, np.inf, -np.inf]), 700) + rng.integers(0, 2, 700) * 1e-3
                  for j in range(len(cf.features))], axis=1)
    walked = FO._walked_values(cf, np.where(np.isnan(X), np.inf, X)).sum(axis=1) / cf.n_trees
    monkeypatch.setattr(FO, "_walked_values", None)
    assert FO.predict_proba(cf, X).tolist() == walked.tolist()


def test_feature_derivations_and_imputation(spark):
    # Made-up readings: one documented example, a NULL torque, a NaN air temperature, odd type spellings.
    rows = [(1, " l\t", 298.1, 308.6, 1551, 42.8, 100), (2, "M\n", 300.0, 310.0, 1400, None, 50),
            (3, "h", float("nan"), 309.0, None, 30.0, 10), (4, None, 299.0, 309.5, 1500, 10.0, 200),
            (5, "X", 301.0, 311.0, 1600, 50.0, 0)]
    raw = spark.createDataFrame(rows, "reading_id long, machine_type string, air_temp_k double, "
                                      "process_temp_k double, speed_rpm int, torque_nm double, tool_wear_min int")
    raw = raw.select("*", *[F.lit(0).alias(c) for c in ["failure", "twf", "hdf", "pwf", "osf", "rnf"]],
                     F.lit(7).cast("long").alias("machine_id"), F.lit("site-a").alias("site"),
                     F.to_timestamp(F.lit("2026-02-01 00:00:00")).alias("ts"))
    clean = IN.clean_readings(raw)
    d = {r["reading_id"]: r for r in FE.derive_features(clean).collect()}
    assert d[1]["machine_type"] == "L" and d[1]["type_code"] == 0
    assert d[1]["temp_diff"] == pytest.approx(10.5)
    assert d[1]["power_w"] == pytest.approx(6951.590560, abs=1e-6)
    assert d[1]["wear_torque"] == pytest.approx(4280)
    assert d[1]["osf_risk"] == pytest.approx(4280 / 11000)
    assert d[2]["osf_risk"] == 0.0 and d[2]["power_w"] is None
    assert d[3]["air_temp_k"] is None
    assert d[4]["type_code"] is None and d[5]["type_code"] is None and d[5]["machine_type"] == "X"
    prepared = {r["reading_id"]: r for r in FE.prepare_features(clean).collect()}
    # torque values 42.8, 30, 10, 50 -> median 36.4; type codes 0, 1, 2 tie -> 0.
    assert prepared[2]["torque_nm"] == pytest.approx(36.4)
    assert prepared[4]["type_code"] == 0
    assert all(prepared[i][f] is not None for i in prepared for f in S.FEATURES)


def test_only_rows_with_a_copy_are_compared(spark, monkeypatch):
    rows = [(i, i % 7, "a") for i in range(300)] + [(5, 5, "a"), (5, 5, "a"), (6, 0, "a"), (None, 1, None), (None, 1, None), (None, 2, "b")]
    delivered = spark.createDataFrame(rows, "reading_id long, x int, site string")
    found = IN.drop_copies(delivered)
    assert sorted(map(str, found.collect())) == sorted(map(str, delivered.distinct().collect()))
    compared = []
    distinct = type(delivered).distinct
    monkeypatch.setattr(type(delivered), "distinct", lambda df: compared.append(df) or distinct(df))
    IN.drop_copies(delivered)
    assert 8 <= compared[0].count() < 20


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 50, 3000).astype(float), np.full(500, 7.0), rng.normal(0, 1, 1000)])
    df = spark.createDataFrame([("a", float(v)) for v in vals] + [("b", 1.0), ("b", 2.0), ("b", 3.0), ("b", 10.0),
                                                                   ("b", None)], "feature string, value double")
    q = {(r["feature"], r["p"]): r["q"] for r in exact_quantiles(df, ["feature"], "value", [0.25, 0.5, 0.75]).collect()}
    for p in (0.25, 0.5, 0.75):
        assert q[("a", p)] == pytest.approx(np.quantile(vals, p), abs=1e-12)
    assert q[("b", 0.5)] == pytest.approx(2.5)


def test_values_are_placed_among_many_cuts(spark):
    values = np.random.default_rng(4).integers(0, 900, 2000) / 4
    counts = spark.createDataFrame([("a", float(v), 1) for v in np.unique(values)], "k string, x double, n int")
    placed = ordered._approx_bucket(counts, ["k"], "x", 150)
    assert placed.columns == ["k", "x", "n", ordered.BUCKET]
    cuts = counts.agg(F.percentile_approx("x", [i / 150 for i in range(1, 150)], 1500)).first()[0]
    assert all(r[ordered.BUCKET] == sum(c < r["x"] for c in cuts) for r in placed.collect())


def test_exact_medians_by_selection(spark):
    rng = np.random.default_rng(8)
    n = 6001
    cols = {"plain": rng.normal(0, 1, n), "ties": rng.integers(0, 3, n).astype(float), "same": np.full(n, 5.0),
            "some": np.where(rng.random(n) < 0.5, np.nan, rng.random(n))}
    rows = [[None if np.isnan(x) else float(x) for x in r] + [None, i % 3] for i, r in enumerate(zip(*cols.values()))]
    data = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*cols, "none"]) + ", code int")
    expected = {c: float(np.nanmedian(v)) for c, v in cols.items()}
    found, counts = exact_medians(data, [*cols, "none"], whole="code")
    assert found == expected and {r.value: r.n for r in counts.where("feature = 'code'").collect()} == {0: 2001, 1: 2000, 2: 2000}
    # Brackets taken from rows that lie elsewhere miss the medians and are widened.
    assert exact_medians(data, [*cols, "none"], rough=data.where("plain > 1"))[0] == expected
    even = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "x double")
    assert exact_medians(even, ["x"])[0] == {"x": 3.0} and exact_medians(even.limit(0), ["x"])[0] == {}


def test_medians_count_a_row_once_for_all_columns(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(ordered, "cut_lineage", lambda df: counted.append(df) or df)
    rng = np.random.default_rng(5)
    cols = [f"c{i}" for i in range(8)]
    values = rng.normal(0, 1, (4000, 8))
    found, _ = exact_medians(spark.createDataFrame(values.tolist(), cols), cols)
    assert found == dict(zip(cols, np.median(values, axis=0))) and counted[0].agg(F.sum("n")).first()[0] < 1.2 * 4000


def test_stratified_split_sizes_and_determinism(spark):
    rows = [(i, 1 if i % 29 == 0 else 0) for i in range(1, 5001)]
    df = spark.createDataFrame(rows, "reading_id long, failure int")
    s1 = SA.stratified_split(df)
    counts = {(r["failure"], r["split"]): r["count"] for r in s1.groupBy("failure", "split").count().collect()}
    n1 = sum(1 for _, y in rows if y == 1)
    t = math.ceil(0.2 * 5000)
    assert counts[(0, "test")] + counts[(1, "test")] == t
    assert abs(counts[(1, "test")] - t * n1 / 5000) < 1
    s2 = SA.stratified_split(df.repartition(7).orderBy(F.rand(1)))
    a = {r["reading_id"]: r["split"] for r in s1.collect()}
    b = {r["reading_id"]: r["split"] for r in s2.collect()}
    assert a == b


def test_single_row_class_falls_back_to_random_split(spark):
    df = spark.createDataFrame([(i, 1 if i == 3 else 0) for i in range(1, 101)], "reading_id long, failure int")
    s = SA.stratified_split(df)
    assert s.where(F.col("split") == "test").count() == 20


def test_balanced_weights_sum_per_class(spark):
    df = spark.createDataFrame([(i, 1 if i % 10 == 0 else 0) for i in range(1, 201)], "reading_id long, failure int")
    w = SA.balanced_weights(df).groupBy("failure").agg(F.sum("weight").alias("s")).collect()
    for r in w:
        assert r["s"] == pytest.approx(100.0)


def test_segment_weights_multipliers(spark):
    rows = [(1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1), (5, 2, 0), (6, 2, 1)]
    df = spark.createDataFrame(rows, "reading_id long, type_code int, failure int")
    w = {r["reading_id"]: r["weight"] for r in SA.segment_weights(df).collect()}
    assert [w[i] for i in range(1, 7)] == pytest.approx([1, 1, 1, 1.2, 1, 8])


def test_fnr_disparity_flags_a_perfect_model(spark):
    scored = spark.createDataFrame([("L", 1, 1), ("L", 0, 0), ("M", 1, 1), ("M", 0, 0)],
                                   "machine_type string, failure int, prediction int")
    r = E.fnr_disparity(E.segment_metrics(E.confusion_by_segment(scored))).collect()[0]
    assert math.isinf(r["fnr_ratio"]) and r["bias_detected_due_to_fnr"] and r["worst_type"] == "L"


def test_fnr_disparity_per_group_matches_brute_force(spark):
    # Site A has two types; site B only one (no verdict); a NULL type is left out.
    rows = [("A", "L", 1, 0), ("A", "L", 1, 1), ("A", "L", 0, 0), ("A", "M", 1, 1), ("A", "M", 1, 1),
            ("A", "H", 0, 1), ("A", None, 1, 0), ("B", "L", 1, 0), ("B", "L", 0, 0)]
    scored = spark.createDataFrame(rows, "site string, machine_type string, failure int, prediction int")
    metrics = E.segment_metrics(E.confusion_by_segment(scored, by=["site"]), by=["site"])
    got = {r["site"]: r for r in E.fnr_disparity(metrics, by=["site"]).collect()}
    assert set(got) == {"A"}
    fnr = {}
    for t in ("L", "M", "H"):
        pos = [p for s_, m, y, p in rows if s_ == "A" and m == t and y == 1]
        # A type with no actual failures has rate 0 (zero denominator).
        fnr[t] = (sum(1 for p in pos if p == 0) / len(pos)) if pos else 0.0
    known = list(fnr.values())
    r = got["A"]
    assert (r["min_fnr"], r["max_fnr"]) == (min(known), max(known))
    assert r["worst_type"] == "L" and math.isinf(r["fnr_ratio"]) and r["by_difference"]
    assert r["fnr_by_type"] == fnr


def test_equity_report_counts_rows_without_a_type_overall_only(spark):
    rows = [("L", 1, 0), ("L", 1, 1), ("L", 0, 0), ("M", 1, 1), ("M", 0, 0), (None, 0, 1)]
    scored = spark.createDataFrame(rows, "machine_type string, failure int, prediction int")
    r = E.equity_report(scored).collect()[0]
    assert r["overall_accuracy"] == pytest.approx(4 / 6) and r["overall_recall"] == pytest.approx(2 / 3)
    assert r["demographic_parity"] == pytest.approx(1 / 2 - 1 / 3)
    assert set(r["by_type"]) == {"L", "M"} and r["by_type"]["L"]["actual_proportion"] == pytest.approx(0.5)
    assert r["by_type"]["L"]["false_negative_rate"] == pytest.approx(0.5)
    assert r["bias_detected"] and r["fnr_analysis"]["warning"] == "Highest miss rate in type L"
    fine = E.equity_report(scored.where("failure = 0 and prediction = 0")).collect()[0]
    assert fine["bias_detected"] and math.isinf(fine["fnr_analysis"]["fnr_ratio"])  # no misses anywhere: ratio by rule
    assert E.equity_report(scored.limit(0)).count() == 0


def test_document_validity_and_current_write(spark):
    # Made-up documents: a valid object, a truncated one, a null body, bare Infinity, two CSV shapes.
    docs = spark.createDataFrame([
        (1, 1, "model_metrics", "2026-01-01 00:00:00", '{"accuracy": 0.5}'),
        (2, 1, "model_metrics", "2026-01-02 00:00:00", '{"accuracy": 0.9, "feature'),
        (3, 2, "fairness_report", "2026-01-01 00:00:00", None),
        (4, 3, "fairness_report", "2026-01-01 00:00:00", '{"demographic_parity": Infinity}'),
        (5, 3, "drift_report", "2026-01-01 00:00:00", "feature,drift_detected,p_value\na,True,0.01\nb,False,0.5\n"),
        (6, 4, "drift_report", "2026-01-01 00:00:00", "feature,drift_detected,p_value\na,True\n"),
    ], "doc_id long, run_id long, kind string, written_at string, body string") \
        .withColumn("written_at", F.to_timestamp("written_at"))
    v = {(r["run_id"], r["kind"]): (r["doc_id"], r["valid"]) for r in DO.load_run_documents(docs).collect()}
    assert v[(1, "model_metrics")] == (2, False)
    assert v[(2, "fairness_report")] == (3, False)
    assert v[(3, "fairness_report")] == (4, True)
    assert v[(3, "drift_report")] == (5, True)
    assert v[(4, "drift_report")] == (6, False)
    s = {r["run_id"]: r for r in DO.run_summary(docs, DO.current_documents(docs)).collect()}
    assert s[3]["drift"] == "50.0% (1/2 features)"
    assert s[1]["test_accuracy"] == "N/A" and s[4]["equity"] == "N/A"


def test_half_up_text(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (0.991,), (None,)], "x double")
    got = [tuple(r) for r in df.select(fixed(F.col("x"), 2), percent_text(F.col("x"))).collect()]
    assert got[0] == ("0.13", "12.50%") and got[1] == ("2.68", "267.50%") and got[2][1] == "99.10%"
