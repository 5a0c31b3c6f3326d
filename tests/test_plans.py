"""Plan shape of the review queries: JVM-only expressions, pruned and pushed-down scans."""

import pytest

from ratelens.plans import reviews

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
TABLE_QUERIES = [
    "clean_reviews", "retention_audit", "rate_table", "rate_by_exposure", "rate_by_purchase",
    "rate_grouping_sets", "contingency_2x2", "stratified_test", "test_report", "stratified_test_by_app",
    "rate_table_by_app", "repeated_review_audit", "chi_square_p_value", "significance_report_job",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(reviews, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_only_the_logit_fit_runs_python_and_only_on_cells(spark, data_root):
    plan = _plan(reviews.adjusted_free_effect_logit(spark, f"{data_root}/sf0.001"))
    assert "FlatMapGroupsInPandas" in plan
    below = plan.split("FlatMapGroupsInPandas", 1)[1]
    assert "HashAggregate" in below


def test_rate_table_scan_is_pruned_and_pushed(spark, data_root):
    plan = _plan(reviews.rate_table(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<recommended:string,received_for_free:string,author_playtime_at_review:string>" in plan
    assert "In(recommended" in plan and "In(received_for_free" in plan


WINDOWED_QUERIES = [
    "class_balance", "exposure_band_mix", "ordered_result", "stratified_test", "purchase_stratified_test",
    "test_report", "prefix_sensitivity", "prefix_stratified_sensitivity", "random_sample_sensitivity",
    "exposure_purchase_overlap", "early_access_stratified_test",
]


@pytest.mark.parametrize("name", WINDOWED_QUERIES)
def test_single_partition_steps_see_only_aggregated_rows(spark, data_root, name):
    df = getattr(reviews, name)(spark, f"{data_root}/sf0.001")
    df.collect()
    lines = _plan(df).split("\n")
    for i, line in enumerate(lines):
        if "SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        below = []
        for nxt in lines[i + 1:]:
            if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                break
            below.append(nxt)
        text = "\n".join(below)
        assert "HashAggregate" in text or "LocalTableScan" in text, text
        if "Scan parquet" in text:
            assert text.index("HashAggregate") < text.index("Scan parquet"), text
