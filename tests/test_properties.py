"""Properties of the rate and cleaning queries on the tables."""

from pyspark.sql import functions as F

from ratelens.operators import clean, rates, significance


def _reviews(spark, data_root, name="odd"):
    return spark.read.parquet(f"{data_root}/{name}/game_reviews.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    reviews = _reviews(spark, data_root)
    base = clean.clean_reviews(reviews)
    shuffled = clean.clean_reviews(reviews.repartition(13, F.rand(3)))
    single = clean.clean_reviews(reviews.coalesce(1))
    for op in (rates.rate_table, rates.rate_grouping_sets, significance.stratified_test):
        expected = _rows(op(base))
        assert _rows(op(shuffled)) == expected
        assert _rows(op(single)) == expected


def test_counts_add_up(spark, data_root):
    reviews = _reviews(spark, data_root)
    total = reviews.count()
    audit = {(r.status, r.reason): r.n for r in clean.retention_audit(reviews).collect()}
    assert sum(audit.values()) == total
    cleaned = clean.clean_reviews(reviews)
    n_clean = cleaned.count()
    assert audit[("kept", None)] == n_clean
    assert sum(r.n for r in rates.rate_by_band(cleaned).collect()) == n_clean
    assert sum(r.n for r in rates.rate_table(cleaned).collect()) == n_clean
    assert sum(r.n for r in significance.contingency_2x2(cleaned).collect()) == n_clean
    assert abs(sum(r.pct for r in rates.class_balance(cleaned).collect()) - 100) < 1e-9
    mix = rates.exposure_band_mix(cleaned).groupBy("received_for_free").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in mix)


def test_flag_checks_are_exact(spark):
    # Made-up rows with near-miss spellings of the flags.
    rows = [("True", "False"), ("true", "False"), (" True", "False"), ("True ", "False"), ("1", "False"),
            ("False", "yes"), (None, "True"), ("False", ""), ("FALSE", "True"), ("False", "True")]
    df = spark.createDataFrame(rows, "recommended string, received_for_free string")
    kept = clean.flag_domain_filter(df).collect()
    assert [tuple(r) for r in kept] == [("True", "False"), ("False", "True")]


def test_playtime_parsing_rules(spark):
    texts = ["0", "59.9", "60", " 120", "+30", "1e3", "599.99", "12 h", "abc", "NaN", "inf", "-inf", "-5", "-0.5", "", None, "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "author_playtime_at_review string")
    got = {r.author_playtime_at_review: r.mins for r in clean.measure_parse_filter(df).collect()}
    assert got == {"0": 0.0, "59.9": 59.9, "60": 60.0, " 120": 120.0, "+30": 30.0, "1e3": 1000.0, "599.99": 599.99}
    bands = {r.author_playtime_at_review: r.band for r in clean.band_right_closed(df).collect()}
    assert bands["60"] == "1_under1h" and bands["-0.5"] == "1_under1h" and bands["-5"] == "1_under1h"
    assert bands["abc"] is None and bands["inf"] is None and bands["599.99"] == "2_1to10h"


def test_repeated_review_audit_with_one_hot_id(spark):
    from ratelens.operators.audit import repeated_review_audit

    # Made-up rows: one review id holds a third of them, in many versions and exact copies.
    rows = []
    for i in range(900):
        rid = 1 if i % 3 == 0 else 1000 + i // 2
        text = f"v{i % 40}" if rid == 1 else "same"
        rows.append((i, rid, text, f"2020-01-0{1 + (i // 3) % 3} 00:00:00"))
    df = spark.createDataFrame(rows, "row_index long, review_id long, review string, ts string").select(
        "row_index", "review_id", "review", F.to_timestamp_ntz("ts").alias("timestamp_updated"))
    got = {r.review_id: r for r in repeated_review_audit(df).collect()}
    hot = [r for r in rows if r[1] == 1]
    assert got[1].copies == len(hot)
    assert got[1].versions == len({(r[2], r[3]) for r in hot})
    assert (got[1].first_row_index, got[1].last_row_index) == (0, 897)
    assert got[1].changed_update is True
