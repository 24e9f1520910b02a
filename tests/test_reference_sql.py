"""Each query with a reference SQL statement returns the same rows as DuckDB on the same tables."""

import pytest

from plantaudit.plans import drift, equity, quality
from plantaudit.plans.reference_sql import BY_QUERY
from tests.compare import duck, same_rows

QUERIES = {
    "dataset_size_grade": quality.dataset_size_grade,
    "class_distribution": quality.class_distribution,
    "failure_mode_totals": quality.failure_mode_totals,
    "dataset_profile": quality.dataset_profile,
    "encode_machine_type": quality.encode_machine_type,
    "null_profile": quality.null_profile,
    "prepare_features": quality.prepare_features,
    "failure_rule_flags": quality.failure_rule_flags,
    "hot_machine_profile": quality.hot_machine_profile,
    "score_with_forest": equity.score_with_forest,
    "confusion_by_segment": equity.confusion_by_segment,
    "overall_metrics": equity.overall_metrics,
    "equity_by_site_month": equity.equity_by_site_month,
    "drift_moments": drift.drift_moments,
    "ks_statistic": drift.ks_statistic,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference(spark, data_dir, odd_dir, name, folder):
    import os
    root = odd_dir if folder == "odd" else os.path.join(data_dir, folder)
    actual = QUERIES[name](spark, root).toPandas()
    expected = duck(root, BY_QUERY[name])
    same_rows(actual, expected, rel=1e-7, abs_tol=1e-9)
