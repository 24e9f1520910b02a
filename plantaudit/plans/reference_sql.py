"""Reference SQL (DuckDB dialect) stating what several queries return, over the input tables as views.

These are independent statements of the results, used by the tests to check
the Spark plans; they are written for clarity, not for scale.
"""

from __future__ import annotations

_FEATURE_CASE = """CASE n.feature WHEN 'type_code' THEN p.type_code WHEN 'air_temp_k' THEN p.air_temp_k
  WHEN 'process_temp_k' THEN p.process_temp_k WHEN 'temp_diff' THEN p.temp_diff WHEN 'speed_rpm' THEN p.speed_rpm
  WHEN 'torque_nm' THEN p.torque_nm WHEN 'tool_wear_min' THEN p.tool_wear_min WHEN 'power_w' THEN p.power_w
  WHEN 'wear_torque' THEN p.wear_torque WHEN 'osf_risk' THEN p.osf_risk END"""

CLEAN_READINGS_CTE = r"""clean AS (
  SELECT DISTINCT reading_id, machine_id, product_id,
    upper(regexp_replace(machine_type, '^\s+|\s+$', '', 'g')) AS machine_type, site, ts, received_at,
    CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air_temp_k,
    CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS process_temp_k,
    speed_rpm,
    CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
    tool_wear_min, failure, twf, hdf, pwf, osf, rnf
  FROM readings)"""

DERIVED_CTE = CLEAN_READINGS_CTE + """,
derived AS (
  SELECT *, coalesce(try_cast(wear_torque / CASE machine_type WHEN 'L' THEN 11000.0 WHEN 'M' THEN 12000.0
                                           WHEN 'H' THEN 13000.0 END AS DOUBLE), 0.0) AS osf_risk
  FROM (SELECT *, CASE machine_type WHEN 'L' THEN 0 WHEN 'M' THEN 1 WHEN 'H' THEN 2 END AS type_code,
          process_temp_k - air_temp_k AS temp_diff,
          torque_nm * speed_rpm * 2 * pi() / 60 AS power_w,
          tool_wear_min * torque_nm AS wear_torque
        FROM clean))"""

PREPARED_CTE = DERIVED_CTE + """,
fills AS (
  SELECT coalesce(median(air_temp_k), 0) AS air_temp_k, coalesce(median(process_temp_k), 0) AS process_temp_k,
    coalesce(median(temp_diff), 0) AS temp_diff, coalesce(median(speed_rpm::DOUBLE), 0) AS speed_rpm,
    coalesce(median(torque_nm), 0) AS torque_nm, coalesce(median(tool_wear_min::DOUBLE), 0) AS tool_wear_min,
    coalesce(median(power_w), 0) AS power_w, coalesce(median(wear_torque), 0) AS wear_torque,
    coalesce(median(osf_risk), 0) AS osf_risk,
    coalesce((SELECT type_code FROM derived WHERE type_code IS NOT NULL GROUP BY type_code
              ORDER BY count(*) DESC, type_code LIMIT 1), 0) AS type_code
  FROM derived),
prepared AS (
  SELECT d.reading_id, d.machine_id, d.machine_type, d.site, d.ts,
    coalesce(d.type_code, f.type_code)::INTEGER AS type_code,
    coalesce(d.air_temp_k, f.air_temp_k) AS air_temp_k, coalesce(d.process_temp_k, f.process_temp_k) AS process_temp_k,
    coalesce(d.temp_diff, f.temp_diff) AS temp_diff, coalesce(d.speed_rpm::DOUBLE, f.speed_rpm) AS speed_rpm,
    coalesce(d.torque_nm, f.torque_nm) AS torque_nm, coalesce(d.tool_wear_min::DOUBLE, f.tool_wear_min) AS tool_wear_min,
    coalesce(d.power_w, f.power_w) AS power_w, coalesce(d.wear_torque, f.wear_torque) AS wear_torque,
    coalesce(d.osf_risk, f.osf_risk) AS osf_risk, d.failure
  FROM derived d CROSS JOIN fills f)"""

SCORED_CTE = PREPARED_CTE + f""",
nodes AS (SELECT DISTINCT * FROM forest_nodes),
trees AS (SELECT DISTINCT tree_id FROM nodes),
walk AS (
  WITH RECURSIVE w(reading_id, tree_id, node_id, next_id) AS (
    SELECT p.reading_id, n.tree_id, 0,
      CASE WHEN n.feature IS NULL THEN NULL WHEN {_FEATURE_CASE} <= n.threshold THEN n.left_child ELSE n.right_child END
    FROM prepared p CROSS JOIN nodes n WHERE n.node_id = 0
    UNION ALL
    SELECT w.reading_id, w.tree_id, n.node_id,
      CASE WHEN n.feature IS NULL THEN NULL WHEN {_FEATURE_CASE} <= n.threshold THEN n.left_child ELSE n.right_child END
    FROM w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.next_id
      JOIN prepared p ON p.reading_id = w.reading_id)
  SELECT * FROM w WHERE next_id IS NULL),
leaf_values AS (
  SELECT w.reading_id, avg(n.w1 / (n.w0 + n.w1)) AS failure_prob
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  GROUP BY w.reading_id),
scored AS (
  SELECT p.*, l.failure_prob, 1 - l.failure_prob AS no_failure_prob,
    CASE WHEN l.failure_prob > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM prepared p JOIN leaf_values l USING (reading_id))"""

DATASET_SIZE_GRADE = "WITH " + CLEAN_READINGS_CTE + """
SELECT count(*) AS row_count,
  CASE WHEN count(*) < 20 THEN 'too_small' WHEN count(*) < 100 THEN 'below_recommended' ELSE 'adequate' END AS grade
FROM clean"""

CLASS_DISTRIBUTION = "WITH " + CLEAN_READINGS_CTE + """
SELECT failure, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
  count(*) OVER () < 2 AS single_class
FROM clean GROUP BY failure"""

FAILURE_MODE_TOTALS = "WITH " + CLEAN_READINGS_CTE + """
SELECT mode, total, total / n AS share FROM (
  SELECT 'twf' AS mode, sum(twf) AS total, count(*) AS n FROM clean UNION ALL
  SELECT 'hdf', sum(hdf), count(*) FROM clean UNION ALL
  SELECT 'pwf', sum(pwf), count(*) FROM clean UNION ALL
  SELECT 'osf', sum(osf), count(*) FROM clean UNION ALL
  SELECT 'rnf', sum(rnf), count(*) FROM clean)"""

DATASET_PROFILE = "WITH " + CLEAN_READINGS_CTE + """
SELECT segment, row_count, row_count / (SELECT count(*) FROM clean) AS share, 18 AS column_count, 10 AS feature_count
FROM (SELECT coalesce(machine_type, '(missing)') AS segment, count(*) AS row_count FROM clean GROUP BY 1
      UNION ALL SELECT 'ALL', count(*) FROM clean)"""

ENCODE_MACHINE_TYPE = "WITH " + CLEAN_READINGS_CTE + """
SELECT machine_type,
  CASE machine_type WHEN 'L' THEN 0 WHEN 'M' THEN 1 WHEN 'H' THEN 2 END AS code_documented,
  (dense_rank() OVER (ORDER BY machine_type COLLATE "C") - 1)::INTEGER AS code_sorted, count(*) AS row_count
FROM clean WHERE machine_type IS NOT NULL GROUP BY machine_type"""

NULL_PROFILE = "WITH " + DERIVED_CTE + """,
m AS (SELECT count(*) AS n,
  count(*) - count(type_code) AS type_code, count(*) - count(air_temp_k) AS air_temp_k,
  count(*) - count(process_temp_k) AS process_temp_k, count(*) - count(temp_diff) AS temp_diff,
  count(*) - count(speed_rpm) AS speed_rpm, count(*) - count(torque_nm) AS torque_nm,
  count(*) - count(tool_wear_min) AS tool_wear_min, count(*) - count(power_w) AS power_w,
  count(*) - count(wear_torque) AS wear_torque, count(*) - count(osf_risk) AS osf_risk FROM derived),
l AS (UNPIVOT m ON type_code, air_temp_k, process_temp_k, temp_diff, speed_rpm, torque_nm, tool_wear_min,
      power_w, wear_torque, osf_risk INTO NAME feature VALUE missing_count)
SELECT feature, missing_count, sum(missing_count) OVER () AS total_missing,
  CASE WHEN n = 0 THEN 0 ELSE 100.0 * sum(missing_count) OVER () / (n * 10) END AS missing_pct
FROM l"""

PREPARE_FEATURES = "WITH " + PREPARED_CTE + "\nSELECT * FROM prepared"

FAILURE_RULE_FLAGS = "WITH " + PREPARED_CTE + """
SELECT reading_id, temp_diff < 8.6 AND speed_rpm < 1380 AS hdf_rule, power_w < 3500 OR power_w > 9000 AS pwf_rule,
  osf_risk > 1 AS osf_rule,
  (temp_diff < 8.6 AND speed_rpm < 1380) OR power_w < 3500 OR power_w > 9000 OR osf_risk > 1 AS any_rule
FROM prepared"""

HOT_MACHINE_PROFILE = "WITH " + CLEAN_READINGS_CTE + """,
t AS (SELECT machine_id, machine_type, count(*) AS c FROM clean WHERE machine_type IS NOT NULL GROUP BY ALL),
top AS (SELECT machine_id, arg_min(machine_type, (-c, machine_type)) AS machine_type FROM t GROUP BY machine_id)
SELECT c.machine_id, top.machine_type, count(*) AS readings, count(*) / sum(count(*)) OVER () AS share,
  sum(failure) AS failures, sum(twf) AS twf, sum(hdf) AS hdf, sum(pwf) AS pwf, sum(osf) AS osf, sum(rnf) AS rnf,
  avg(torque_nm) AS mean_torque, avg(tool_wear_min) AS mean_wear, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean c LEFT JOIN top USING (machine_id) GROUP BY c.machine_id, top.machine_type"""

SCORE_WITH_FOREST = "WITH " + SCORED_CTE + """
SELECT reading_id, machine_type, failure, failure_prob, no_failure_prob, prediction FROM scored"""

CONFUSION_BY_SEGMENT = "WITH " + SCORED_CTE + """
SELECT machine_type, count(*) AS rows, count(*) FILTER (failure = 1 AND prediction = 1) AS tp,
  count(*) FILTER (failure = 0 AND prediction = 1) AS fp, count(*) FILTER (failure = 1 AND prediction = 0) AS fn,
  count(*) FILTER (failure = 0 AND prediction = 0) AS tn
FROM scored WHERE machine_type IS NOT NULL GROUP BY machine_type"""

EQUITY_BY_SITE_MONTH = "WITH " + SCORED_CTE + """,
c AS (
  SELECT site, CAST(date_trunc('month', ts) AS DATE) AS month, machine_type, count(*) AS rows,
    count(*) FILTER (failure = 1 AND prediction = 1) AS tp, count(*) FILTER (failure = 0 AND prediction = 1) AS fp,
    count(*) FILTER (failure = 1 AND prediction = 0) AS fn, count(*) FILTER (failure = 0 AND prediction = 0) AS tn
  FROM scored WHERE machine_type IS NOT NULL GROUP BY ALL)
SELECT site, month, machine_type, rows, tp, fp, fn, tn,
  coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate,
  coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate,
  coalesce((tp + fp) / nullif(rows, 0), 0) AS predicted_failure_rate
FROM c"""

OVERALL_METRICS = "WITH " + SCORED_CTE + """,
c AS (SELECT count(*) FILTER (failure = 1 AND prediction = 1) AS tp,
  count(*) FILTER (failure = 0 AND prediction = 1) AS fp, count(*) FILTER (failure = 1 AND prediction = 0) AS fn,
  count(*) FILTER (failure = 0 AND prediction = 0) AS tn FROM scored)
SELECT tp, fp, fn, tn, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c"""

DRIFT_MOMENTS = "WITH " + PREPARED_CTE + """,
l AS (UNPIVOT (SELECT ts < TIMESTAMPTZ '2026-04-01 00:00:00+00' AS base, type_code::DOUBLE AS type_code, air_temp_k,
      process_temp_k, temp_diff, speed_rpm, torque_nm, tool_wear_min, power_w, wear_torque, osf_risk FROM prepared)
      ON COLUMNS(* EXCLUDE (base)) INTO NAME feature VALUE v)
SELECT feature, avg(v) FILTER (base) AS base_mean, avg(v) FILTER (NOT base) AS current_mean,
  stddev_pop(v) FILTER (base) AS base_std, stddev_pop(v) FILTER (NOT base) AS current_std
FROM l GROUP BY feature"""

KS_STATISTIC = "WITH " + PREPARED_CTE + """,
l AS (UNPIVOT (SELECT ts < TIMESTAMPTZ '2026-04-01 00:00:00+00' AS base, type_code::DOUBLE AS type_code, air_temp_k,
      process_temp_k, temp_diff, speed_rpm, torque_nm, tool_wear_min, power_w, wear_torque, osf_risk FROM prepared)
      ON COLUMNS(* EXCLUDE (base)) INTO NAME feature VALUE v),
c AS (SELECT feature, v, count(*) FILTER (base) AS nb, count(*) FILTER (NOT base) AS nc FROM l GROUP BY feature, v),
r AS (SELECT feature, sum(nb) OVER w AS cb, sum(nc) OVER w AS cc, sum(nb) OVER (PARTITION BY feature) AS n_base,
      sum(nc) OVER (PARTITION BY feature) AS n_current
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT feature, n_base::BIGINT AS n_base, n_current::BIGINT AS n_current, max(abs(cb / n_base - cc / n_current)) AS ks_statistic
FROM r WHERE n_base > 0 AND n_current > 0 GROUP BY feature, n_base, n_current"""

INGEST_OVERSIGHT_LOG = r"""
SELECT DISTINCT log_id, logged_at, reading_id,
  upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action,
  regexp_replace(reason, '^\s+|\s+$', '', 'g') AS reason,
  upper(regexp_replace(model_prediction, '^\s+|\s+$', '', 'g')) AS model_prediction,
  upper(regexp_replace(human_decision, '^\s+|\s+$', '', 'g')) AS human_decision
FROM oversight_log"""

OVERSIGHT_VS_LABELS = "WITH log AS (" + INGEST_OVERSIGHT_LOG + "), " + CLEAN_READINGS_CTE + """
SELECT action, model_prediction, human_decision, failure, count(*) AS decisions,
  count(*) FILTER ((model_prediction = 'FAILURE' AND failure = 1) OR (model_prediction = 'NO_FAILURE' AND failure = 0))
    AS model_right,
  count(*) FILTER ((human_decision = 'FAILURE' AND failure = 1) OR (human_decision = 'NO_FAILURE' AND failure = 0))
    AS human_right
FROM log JOIN clean USING (reading_id) GROUP BY ALL"""

OVERSIGHT_OVERRIDE_RATES = "WITH log AS (" + INGEST_OVERSIGHT_LOG + """)
SELECT date_trunc('week', timezone('UTC', logged_at))::DATE AS week, model_prediction, count(*) AS decisions,
  count(*) FILTER (action = 'OVERRIDE') AS overrides,
  count(*) FILTER (human_decision IS NOT NULL AND human_decision IS DISTINCT FROM model_prediction) AS disagreements,
  count(*) FILTER (action = 'OVERRIDE') / count(*) AS override_rate
FROM log WHERE logged_at IS NOT NULL GROUP BY ALL"""

IMPURITY_IMPORTANCE = """
WITH n AS (SELECT DISTINCT * FROM forest_nodes),
g AS (SELECT *, (w0 + w1) * (1 - (w0 / (w0 + w1)) ^ 2 - (w1 / (w0 + w1)) ^ 2) AS wg FROM n),
d AS (SELECT p.tree_id, p.feature, coalesce(p.wg, 0) - coalesce(l.wg, 0) - coalesce(r.wg, 0) AS dec
      FROM g p LEFT JOIN g l ON l.tree_id = p.tree_id AND l.node_id = p.left_child
      LEFT JOIN g r ON r.tree_id = p.tree_id AND r.node_id = p.right_child WHERE p.feature IS NOT NULL),
t AS (SELECT tree_id, feature, sum(dec) AS dec FROM d GROUP BY ALL),
s AS (SELECT tree_id, feature, dec / sum(dec) OVER (PARTITION BY tree_id) AS share FROM t),
f AS (SELECT * FROM (VALUES ('type_code', 0), ('air_temp_k', 1), ('process_temp_k', 2), ('temp_diff', 3),
        ('speed_rpm', 4), ('torque_nm', 5), ('tool_wear_min', 6), ('power_w', 7), ('wear_torque', 8),
        ('osf_risk', 9)) v(feature, pos)),
m AS (SELECT f.feature, f.pos, coalesce(sum(s.share) / (SELECT count(DISTINCT tree_id) FROM n), 0) AS imp
      FROM f LEFT JOIN s USING (feature) GROUP BY ALL)
SELECT feature, importance, (row_number() OVER (ORDER BY importance DESC, pos))::INTEGER AS rank
FROM (SELECT feature, pos, imp / sum(imp) OVER () AS importance FROM m)"""

SHAP_BASE_VALUE = """
WITH n AS (SELECT DISTINCT * FROM forest_nodes),
r AS (SELECT tree_id, w0 + w1 AS rc FROM n WHERE node_id = 0),
e AS (SELECT n.tree_id, sum((n.w0 + n.w1) / r.rc * (n.w1 / (n.w0 + n.w1))) AS ev
      FROM n JOIN r USING (tree_id) WHERE n.feature IS NULL GROUP BY n.tree_id),
b AS (SELECT avg(ev) AS b1 FROM e)
SELECT 0 AS class_label, 1 - b1 AS base_value FROM b UNION ALL SELECT 1, b1 FROM b"""

TREE_NODE_TABLE = """
WITH RECURSIVE n AS (SELECT DISTINCT * FROM forest_nodes),
kids AS (SELECT tree_id, node_id AS parent_id, left_child AS node_id FROM n WHERE left_child IS NOT NULL
         UNION ALL SELECT tree_id, node_id, right_child FROM n WHERE right_child IS NOT NULL),
d(tree_id, node_id, depth) AS (
  SELECT tree_id, node_id, 0 FROM n WHERE node_id = 0
  UNION ALL SELECT k.tree_id, k.node_id, d.depth + 1 FROM d JOIN kids k ON k.tree_id = d.tree_id AND k.parent_id = d.node_id)
SELECT n.tree_id, n.node_id, k.parent_id, d.depth, n.feature IS NULL AS is_leaf, n.feature, n.threshold,
  n.w0 + n.w1 AS cover, (n.w0 + n.w1) / (r.w0 + r.w1) AS sample_share, n.w1 / (n.w0 + n.w1) AS class1_share,
  1 - (n.w0 / (n.w0 + n.w1)) ^ 2 - (n.w1 / (n.w0 + n.w1)) ^ 2 AS gini
FROM n LEFT JOIN kids k USING (tree_id, node_id) LEFT JOIN d USING (tree_id, node_id)
  LEFT JOIN n r ON r.tree_id = n.tree_id AND r.node_id = 0"""

BY_QUERY = {
    "dataset_size_grade": DATASET_SIZE_GRADE,
    "class_distribution": CLASS_DISTRIBUTION,
    "failure_mode_totals": FAILURE_MODE_TOTALS,
    "dataset_profile": DATASET_PROFILE,
    "encode_machine_type": ENCODE_MACHINE_TYPE,
    "null_profile": NULL_PROFILE,
    "prepare_features": PREPARE_FEATURES,
    "failure_rule_flags": FAILURE_RULE_FLAGS,
    "hot_machine_profile": HOT_MACHINE_PROFILE,
    "score_with_forest": SCORE_WITH_FOREST,
    "confusion_by_segment": CONFUSION_BY_SEGMENT,
    "overall_metrics": OVERALL_METRICS,
    "equity_by_site_month": EQUITY_BY_SITE_MONTH,
    "drift_moments": DRIFT_MOMENTS,
    "ks_statistic": KS_STATISTIC,
}
