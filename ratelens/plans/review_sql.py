"""SQL statements of what the review-table and count-table queries return.

Plain SQL over the tables registered as views under their names (game_reviews, apps,
count_tables), written for DuckDB so that a second engine can state what each query
returns. The tests compare every query in ``ratelens.plans.reviews`` with its text here.
"""

# Valid playtime: trimmed text that is a plain decimal number, finite and not negative.
_PARSED = r"""
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_replace(author_playtime_at_review, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(author_playtime_at_review, '^\s+|\s+$', '', 'g') AS DOUBLE)
         END AS raw_mins
  FROM game_reviews
),
signed AS (
  SELECT *, CASE WHEN isfinite(raw_mins) THEN raw_mins END AS signed_mins FROM parsed
)"""

_BAND = """CASE WHEN {m} < 60 THEN '1_under1h' WHEN {m} < 600 THEN '2_1to10h'
            WHEN {m} < 6000 THEN '3_10to100h' ELSE '4_over100h' END"""

_RIGHT_BAND = """CASE WHEN {h} > -1 AND {h} <= 1 THEN '1_under1h' WHEN {h} > 1 AND {h} <= 10 THEN '2_1to10h'
            WHEN {h} > 10 AND {h} <= 100 THEN '3_10to100h' WHEN {h} > 100 AND {h} <= 1e9 THEN '4_over100h' END"""

_CLEAN = _PARSED + f""",
clean AS (
  SELECT *, signed_mins AS mins,
         CASE WHEN recommended = 'True' THEN 1 ELSE 0 END AS rec,
         {_BAND.format(m='signed_mins')} AS band
  FROM signed
  WHERE recommended IN ('True', 'False') AND received_for_free IN ('True', 'False')
    AND signed_mins >= 0
)"""


def _rate(pos: str, n: str) -> str:
    return f"CAST(({pos}) * 20000 + ({n})) // (2 * ({n})) AS DOUBLE) / 10000".replace("CAST((", "CAST(((", 1)


def _p_value(chi2: str) -> str:
    z = f"sqrt(({chi2}) / 2.0)"
    small = (
        f"1 - 2 / sqrt(pi()) * {z} * exp(-({z}) * ({z})) * "
        f"list_reduce(range(60, 0, -1), lambda acc, k: 1 + acc * 2 * ({z}) * ({z}) / (2 * k + 1), 1.0::DOUBLE)"
    )
    large = (
        f"exp(-({z}) * ({z})) / (sqrt(pi()) * "
        f"list_reduce(range(100, 0, -1), lambda acc, k: {z} + (k / 2.0) / acc, {z}))"
    )
    return f"CASE WHEN ({chi2}) IS NULL THEN NULL WHEN {z} < 2 THEN {small} ELSE {large} END"


def _tests_from_cells(cells: str, keys: str) -> str:
    """Test columns over a relation ``cells`` holding a, b, c, d, n."""
    chi2 = (
        "CASE WHEN a + b > 0 AND c + d > 0 AND a + c > 0 AND b + d > 0 THEN "
        "CAST(n AS DOUBLE) * power(CAST(CAST(a AS HUGEINT) * d - CAST(b AS HUGEINT) * c AS DOUBLE), 2) / "
        "(CAST(a + b AS DOUBLE) * (c + d) * (a + c) * (b + d)) END"
    )
    return f"""
t1 AS (
  SELECT {keys}, a, b, c, d, n,
         CASE WHEN a + b > 0 THEN a / CAST(a + b AS DOUBLE) END AS rate_exposed,
         CASE WHEN c + d > 0 THEN c / CAST(c + d AS DOUBLE) END AS rate_unexposed,
         {chi2} AS chi2
  FROM {cells}
),
tests AS (
  SELECT *, 100 * (rate_exposed - rate_unexposed) AS diff_pp, 1 AS df,
         {_p_value('chi2')} AS p,
         CASE WHEN chi2 IS NOT NULL THEN least(sqrt(chi2 / n), 1.0) END AS phi
  FROM t1
)"""


def _cells(where: str, exposed: str, group: str, key_alias: str) -> str:
    return f"""
cells AS (
  SELECT {group} AS {key_alias},
         CAST(count(*) FILTER (WHERE {exposed} AND rec = 1) AS BIGINT) AS a,
         CAST(count(*) FILTER (WHERE {exposed} AND rec = 0) AS BIGINT) AS b,
         CAST(count(*) FILTER (WHERE NOT ({exposed}) AND rec = 1) AS BIGINT) AS c,
         CAST(count(*) FILTER (WHERE NOT ({exposed}) AND rec = 0) AS BIGINT) AS d,
         CAST(count(*) AS BIGINT) AS n
  FROM clean WHERE {where} GROUP BY {group}
)"""


def _stratified(where: str, exposed: str, strata: str = "band") -> str:
    return (
        "WITH " + _CLEAN + "," + _cells(where, exposed, strata, "stratum") + """,
all_cells AS (
  SELECT 'overall' AS stratum, CAST(sum(a) AS BIGINT) AS a, CAST(sum(b) AS BIGINT) AS b,
         CAST(sum(c) AS BIGINT) AS c, CAST(sum(d) AS BIGINT) AS d, CAST(sum(n) AS BIGINT) AS n FROM cells
  UNION ALL SELECT * FROM cells
),""" + _tests_from_cells("all_cells", "stratum") + """
SELECT stratum, a, b, c, d, n, rate_exposed, rate_unexposed, diff_pp, chi2, df, p, phi,
       CASE WHEN p IS NOT NULL THEN p < 0.05 END AS reject_null,
       sign(diff_pp) = (SELECT sign(diff_pp) FROM tests WHERE stratum = 'overall') AS same_sign
FROM tests"""
    )


CLEAN_REVIEWS_SQL = "WITH " + _CLEAN + """
SELECT row_index, review_id, app_id, recommended, received_for_free, steam_purchase, rec, mins, band FROM clean"""

FLAG_DOMAIN_FILTER_SQL = """
SELECT row_index, recommended, received_for_free FROM game_reviews
WHERE recommended IN ('True', 'False') AND received_for_free IN ('True', 'False')"""

FLAG_INDICATOR_SQL = """
SELECT row_index, CASE WHEN recommended = 'True' THEN 1 ELSE 0 END AS rec FROM game_reviews
WHERE recommended IN ('True', 'False')"""

MEASURE_PARSE_FILTER_SQL = "WITH " + _PARSED.lstrip() + """
SELECT row_index, signed_mins AS mins FROM signed WHERE signed_mins >= 0"""

BAND_LEFT_CLOSED_SQL = "WITH " + _PARSED.lstrip() + f"""
SELECT row_index, signed_mins AS mins, {_BAND.format(m='signed_mins')} AS band FROM signed WHERE signed_mins >= 0"""

BAND_RIGHT_CLOSED_SQL = "WITH " + _PARSED.lstrip() + f"""
SELECT row_index, signed_mins AS mins, signed_mins / 60 AS hours, {_RIGHT_BAND.format(h='signed_mins / 60')} AS band
FROM signed"""

RETENTION_AUDIT_SQL = "WITH " + _PARSED.lstrip() + """,
reasons AS (
  SELECT CASE WHEN recommended IS NULL OR recommended NOT IN ('True', 'False') THEN 'bad_outcome'
              WHEN received_for_free IS NULL OR received_for_free NOT IN ('True', 'False') THEN 'bad_exposure'
              WHEN signed_mins IS NULL THEN 'bad_number'
              WHEN signed_mins < 0 THEN 'negative' END AS reason
  FROM signed
)
SELECT CASE WHEN reason IS NULL THEN 'kept' ELSE 'skipped' END AS status, reason, CAST(count(*) AS BIGINT) AS n
FROM reasons GROUP BY reason"""

CLEAN_COUNT_SQL = "WITH " + _CLEAN + "\nSELECT CAST(count(*) AS BIGINT) AS n FROM clean"

BAND_SCHEME_COMPARISON_SQL = "WITH " + _CLEAN + f""",
pairs AS (SELECT band AS band_left, {_RIGHT_BAND.format(h='mins / 60')} AS band_right FROM clean)
SELECT band_left, band_right, CAST(count(*) AS BIGINT) AS n, coalesce(band_left = band_right, false) AS same
FROM pairs GROUP BY band_left, band_right"""

REPEATED_REVIEW_AUDIT_SQL = """
SELECT review_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT struct_pack(app_id, app_name, language, review, timestamp_created, timestamp_updated,
              recommended, votes_helpful, votes_funny, weighted_vote_score, comment_count, steam_purchase,
              received_for_free, written_during_early_access, author_steamid, author_num_games_owned,
              author_num_reviews, author_playtime_forever, author_playtime_last_two_weeks,
              author_playtime_at_review, author_last_played)) AS BIGINT) AS versions,
       min(row_index) AS first_row_index, max(row_index) AS last_row_index,
       count(DISTINCT timestamp_updated) > 1 AS changed_update
FROM game_reviews GROUP BY review_id HAVING count(*) >= 2"""


def _rate_query(keys: str, where: str = "TRUE", columns: str | None = None) -> str:
    cols = columns or f"{keys}, pos, n, rate"
    return "WITH " + _CLEAN + f""",
g AS (SELECT {keys}, CAST(sum(rec) AS BIGINT) AS pos, CAST(count(*) AS BIGINT) AS n
      FROM clean WHERE {where} GROUP BY {keys})
SELECT {cols} FROM (SELECT *, {_rate('pos', 'n')} AS rate FROM g)"""


RATE_TABLE_SQL = _rate_query("received_for_free, band")
RATE_BY_EXPOSURE_SQL_BY_QUERY = _rate_query("received_for_free", columns="received_for_free, n, pos, rate")
RATE_BY_BAND_EXPOSURE_SQL = _rate_query("band, received_for_free", columns="band, received_for_free, n, rate")
RATE_BY_BAND_SQL = _rate_query("band", columns="band, n, rate")
RATE_BY_PURCHASE_SQL = _rate_query(
    "steam_purchase", where="steam_purchase IN ('True', 'False')", columns="steam_purchase, n, rate"
)
RATE_BY_EXPOSURE_SQL_SQL_BY_QUERY = _rate_query("received_for_free", columns="received_for_free, n, rate")

CLASS_BALANCE_SQL = "WITH " + _CLEAN + """
SELECT recommended, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / (SELECT count(*) FROM clean) AS pct
FROM clean GROUP BY recommended"""

ORDERED_RESULT_SQL = "WITH " + _CLEAN + f""",
g AS (SELECT band, received_for_free, CAST(count(*) AS BIGINT) AS n, CAST(sum(rec) AS BIGINT) AS pos
      FROM clean GROUP BY band, received_for_free)
SELECT CAST(row_number() OVER (ORDER BY band, received_for_free) AS INTEGER) AS position,
       band, received_for_free, n, {_rate('pos', 'n')} AS rate
FROM g ORDER BY band, received_for_free LIMIT 20"""

RATE_GROUPING_SETS_SQL = "WITH " + _CLEAN + f""",
g AS (SELECT CASE grouping(received_for_free, band) WHEN 0 THEN 'exposure_band' WHEN 1 THEN 'exposure'
                  WHEN 2 THEN 'band' ELSE 'all' END AS "grouping",
             received_for_free, band, CAST(count(*) AS BIGINT) AS n, CAST(sum(rec) AS BIGINT) AS pos
      FROM clean GROUP BY CUBE (received_for_free, band))
SELECT "grouping", received_for_free, band, n, pos, {_rate('pos', 'n')} AS rate FROM g"""

EXPOSURE_BAND_MIX_SQL = "WITH " + _CLEAN + """,
g AS (SELECT received_for_free, band, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY received_for_free, band)
SELECT received_for_free, band, n, n / CAST(sum(n) OVER (PARTITION BY received_for_free) AS DOUBLE) AS share FROM g"""

EXPOSURE_PURCHASE_OVERLAP_SQL = "WITH " + _CLEAN + f""",
g AS (SELECT received_for_free, steam_purchase, CAST(count(*) AS BIGINT) AS n, CAST(sum(rec) AS BIGINT) AS pos
      FROM clean WHERE steam_purchase IN ('True', 'False') GROUP BY received_for_free, steam_purchase)
SELECT received_for_free, steam_purchase, n, pos, {_rate('pos', 'n')} AS rate,
       n / CAST(sum(n) OVER (PARTITION BY received_for_free) AS DOUBLE) AS share_of_exposure FROM g"""

RATE_TABLE_RIGHT_CLOSED_SQL = "WITH " + _PARSED.lstrip() + f""",
r AS (SELECT received_for_free, {_RIGHT_BAND.format(h='signed_mins / 60')} AS band,
             CASE WHEN recommended = 'True' THEN 1 ELSE 0 END AS rec
      FROM signed WHERE recommended IN ('True', 'False') AND received_for_free IN ('True', 'False')),
g AS (SELECT received_for_free, band, CAST(sum(rec) AS BIGINT) AS pos, CAST(count(*) AS BIGINT) AS n
      FROM r WHERE band IS NOT NULL GROUP BY received_for_free, band)
SELECT received_for_free, band, pos, n, {_rate('pos', 'n')} AS rate FROM g"""

TITLE_CLUSTERED_TEST_SQL = "WITH " + _CLEAN + """,
t AS (SELECT stratum, app_id, sum((received_for_free = 'True')::INT) AS n1, sum((received_for_free = 'False')::INT) AS n0,
             sum(rec * (received_for_free = 'True')::INT) AS a, sum(rec * (received_for_free = 'False')::INT) AS c
      FROM (SELECT *, 'overall' AS stratum FROM clean UNION ALL SELECT *, band AS stratum FROM clean) GROUP BY ALL),
s AS (SELECT stratum, count(*) AS g, sum(n1) AS all1, sum(n0) AS all0, sum(a) / nullif(sum(n1), 0) AS r1, sum(c) / nullif(sum(n0), 0) AS r0
      FROM t GROUP BY stratum),
u AS (SELECT stratum, sum(((a - r1 * n1) / all1 - (c - r0 * n0) / all0) ** 2) AS squares FROM t JOIN s USING (stratum) GROUP BY stratum),
e AS (SELECT stratum, CAST(g AS BIGINT) AS titles, CAST(all1 + all0 AS BIGINT) AS n, 100 * (r1 - r0) AS diff_pp,
             CASE WHEN g > 1 THEN 100 * sqrt(g / (g - 1) * squares) END AS se_pp FROM s JOIN u USING (stratum))
SELECT *, diff_pp - 1.96::DOUBLE * se_pp AS low_pp, diff_pp + 1.96::DOUBLE * se_pp AS high_pp FROM e"""

WITHIN_REVIEWER_EFFECT_SQL = "WITH " + _CLEAN + """,
p AS (SELECT author_steamid, count(*) FILTER (received_for_free = 'True') AS n1, count(*) FILTER (received_for_free = 'False') AS n0,
             count(*) FILTER (received_for_free = 'True' AND rec = 1) AS a, count(*) FILTER (received_for_free = 'False' AND rec = 1) AS c
      FROM clean GROUP BY author_steamid HAVING n1 > 0 AND n0 > 0)
SELECT count(*) AS reviewers, CAST(coalesce(sum(n1), 0) AS BIGINT) AS free_n, CAST(coalesce(sum(n0), 0) AS BIGINT) AS bought_n,
       avg(100 * (a / n1 - c / n0)) AS mean_diff_pp, stddev_samp(100 * (a / n1 - c / n0)) / sqrt(count(*)) AS se_pp,
       count(*) FILTER (a * n0 > c * n1) AS free_higher, count(*) FILTER (a * n0 < c * n1) AS bought_higher,
       count(*) FILTER (a * n0 = c * n1) AS equal FROM p"""

STORE_SCORE_HISTORY_SQL = "WITH " + _CLEAN + """,
m AS (SELECT app_id, CAST(date_trunc('month', timestamp_created) AS DATE) AS month, count(*) AS k, sum(rec) AS pos,
             count(*) FILTER (received_for_free = 'False') AS bought_k, count(*) FILTER (received_for_free = 'False' AND rec = 1) AS bought_pos
      FROM clean GROUP BY ALL),
r AS (SELECT app_id, month, sum(k) OVER w AS n, sum(pos) OVER w AS pos, sum(bought_k) OVER w AS bought_n, sum(bought_pos) OVER w AS bought_pos
      FROM m WINDOW w AS (PARTITION BY app_id ORDER BY month)),
f AS (SELECT app_id, month, app_name, CAST(n AS BIGINT) AS n, CAST(bought_n AS BIGINT) AS bought_n, 100 * pos / n AS score,
             100 * bought_pos / nullif(bought_n, 0) AS bought_score FROM r LEFT JOIN apps USING (app_id))
SELECT *, score - bought_score AS lift_pp FROM f"""

RATE_TABLE_BY_APP_SQL = "WITH " + _CLEAN + f""",
g AS (SELECT app_id, received_for_free, CAST(count(*) AS BIGINT) AS n, CAST(sum(rec) AS BIGINT) AS pos
      FROM clean GROUP BY app_id, received_for_free)
SELECT g.app_id, apps.app_name, received_for_free, n, pos, {_rate('pos', 'n')} AS rate
FROM g LEFT JOIN apps ON g.app_id = apps.app_id"""

CONTINGENCY_2X2_SQL = "WITH " + _CLEAN + "," + _cells("TRUE", "received_for_free = 'True'", "band", "band") + """
SELECT band, a, b, c, d, n FROM cells"""

STRATIFIED_TEST_SQL = _stratified("TRUE", "received_for_free = 'True'")

PURCHASE_STRATIFIED_TEST_SQL = (
    "SELECT stratum, a, b, c, d, n, diff_pp, chi2, p, phi, reject_null, same_sign FROM ("
    + _stratified("steam_purchase IN ('True', 'False')", "steam_purchase = 'False'")
    + ")"
)

PURCHASE_TEST_SQL = (
    "WITH " + _CLEAN + "," + _cells("steam_purchase IN ('True', 'False')", "steam_purchase = 'False'", "1", "k")
    + "," + _tests_from_cells("cells", "k")
    + "\nSELECT a, b, c, d, n, rate_exposed, rate_unexposed, diff_pp, chi2, df, p, phi FROM tests"
)

TEST_REPORT_SQL = f"""
SELECT stratum, n,
       CASE WHEN rate_exposed IS NOT NULL THEN printf('%.4f', rate_exposed) END AS rate_exposed_text,
       CASE WHEN rate_unexposed IS NOT NULL THEN printf('%.4f', rate_unexposed) END AS rate_unexposed_text,
       CASE WHEN diff_pp IS NOT NULL THEN printf('%+.2f pp', diff_pp) END AS diff_text,
       CASE WHEN chi2 IS NOT NULL THEN printf('%.2f', chi2) END AS chi2_text,
       CASE WHEN p IS NULL THEN NULL WHEN p < 1e-300 THEN '< 1e-300' ELSE printf('%.3e', p) END AS p_text,
       CASE WHEN phi IS NOT NULL THEN printf('%.5f', phi) END AS phi_text
FROM ({STRATIFIED_TEST_SQL})"""

STRATIFIED_TEST_BY_APP_SQL = (
    "WITH " + _CLEAN + "," + _cells("TRUE", "received_for_free = 'True'", "app_id", "app_id")
    + "," + _tests_from_cells("cells", "app_id")
    + """
SELECT tests.app_id, apps.app_name, a, b, c, d, n, diff_pp, chi2, p, phi
FROM tests LEFT JOIN apps ON tests.app_id = apps.app_id"""
)

RATE_DIFFERENCE_BY_YEAR_SQL = (
    "WITH " + _CLEAN + ","
    + _cells("TRUE", "received_for_free = 'True'", "CAST(year(timestamp_created) AS INTEGER)", "year")
    + "," + _tests_from_cells("cells", "year")
    + "\nSELECT year, a, b, c, d, n, diff_pp, chi2, p FROM tests"
)


EARLY_ACCESS_STRATIFIED_TEST_SQL = (
    "SELECT stratum, a, b, c, d, n, diff_pp, chi2, p, phi, reject_null, same_sign FROM ("
    + _stratified("written_during_early_access IN ('True', 'False')", "received_for_free = 'True'",
                  "written_during_early_access")
    + ")"
)

def _mantel_haenszel(strata: str) -> str:
    terms = """
  SELECT 1 AS k, n, a,
         CAST(a + b AS DOUBLE) * (a + c) / n AS e,
         CAST(a + b AS DOUBLE) * (c + d) * (a + c) * (b + d) / (CAST(n AS DOUBLE) * n * (n - 1)) AS v,
         CAST(a AS DOUBLE) * d / n AS r, CAST(b AS DOUBLE) * c / n AS s,
         (CAST(a AS DOUBLE) * (c + d) - CAST(c AS DOUBLE) * (a + b)) / n AS dn,
         CAST(a + b AS DOUBLE) * (c + d) / n AS dw
  FROM cells WHERE n >= 2"""
    chi2 = "CASE WHEN sum(v) > 0 THEN power(sum(a) - sum(e), 2) / sum(v) END"
    return (
        "WITH " + _CLEAN + "," + _cells("TRUE", "received_for_free = 'True'", strata, "stratum")
        + f""",
terms AS ({terms}),
pooled AS (
  SELECT CAST(coalesce(sum(k), 0) AS BIGINT) AS strata, CAST(coalesce(sum(n), 0) AS BIGINT) AS n,
         {chi2} AS chi2,
         CASE WHEN sum(s) > 0 THEN sum(r) / sum(s) END AS odds_ratio,
         CASE WHEN sum(dw) > 0 THEN 100 * sum(dn) / sum(dw) END AS diff_pp
  FROM terms
)
SELECT strata, n, chi2, {_p_value('chi2')} AS p, odds_ratio, diff_pp FROM pooled"""
    )


MANTEL_HAENSZEL_BY_BAND_SQL = _mantel_haenszel("band")
MANTEL_HAENSZEL_BY_APP_SQL = _mantel_haenszel("app_id")

STRATIFIED_TEST_BY_LANGUAGE_SQL = (
    "WITH " + _CLEAN + "," + _cells("TRUE", "received_for_free = 'True'", "language", "language")
    + "," + _tests_from_cells("cells", "language")
    + "\nSELECT language, a, b, c, d, n, diff_pp, chi2, p, phi FROM tests"
)


def _prefix_cells(by: str, by_alias: str) -> str:
    cut = " UNION ALL ".join(
        f"SELECT '{c}' AS sample, CAST({c} AS BIGINT) AS cutoff" for c in (1000000, 5000000, 10000000)
    )
    return "WITH " + _PARSED.lstrip() + f""",
ranked AS (SELECT *, row_number() OVER (ORDER BY row_index) AS position FROM signed),
clean AS (
  SELECT *, CASE WHEN recommended = 'True' THEN 1 ELSE 0 END AS rec, {_BAND.format(m='signed_mins')} AS band
  FROM ranked WHERE recommended IN ('True', 'False') AND received_for_free IN ('True', 'False') AND signed_mins >= 0
),
samples AS ({cut} UNION ALL SELECT 'full', NULL),
cells AS (
  SELECT sample, cutoff, {by} AS {by_alias},
         CAST(count(*) FILTER (WHERE received_for_free = 'True' AND rec = 1) AS BIGINT) AS a,
         CAST(count(*) FILTER (WHERE received_for_free = 'True' AND rec = 0) AS BIGINT) AS b,
         CAST(count(*) FILTER (WHERE received_for_free = 'False' AND rec = 1) AS BIGINT) AS c,
         CAST(count(*) FILTER (WHERE received_for_free = 'False' AND rec = 0) AS BIGINT) AS d,
         CAST(count(*) AS BIGINT) AS n
  FROM samples JOIN clean ON samples.cutoff IS NULL OR clean.position <= samples.cutoff
  GROUP BY sample, cutoff, {by}
)"""


PREFIX_SENSITIVITY_SQL = _prefix_cells("'overall'", "stratum") + "," + _tests_from_cells("cells", "sample, cutoff, stratum") + """
SELECT sample, cutoff, n, diff_pp,
       CASE WHEN sample = 'full' THEN false
            ELSE sign(diff_pp) <> (SELECT sign(diff_pp) FROM tests WHERE sample = 'full') END AS sign_reversed
FROM tests"""

PREFIX_STRATIFIED_SENSITIVITY_SQL = _prefix_cells("band", "stratum") + """,
both_cells AS (
  SELECT sample, cutoff, 'overall' AS stratum, CAST(sum(a) AS BIGINT) AS a, CAST(sum(b) AS BIGINT) AS b,
         CAST(sum(c) AS BIGINT) AS c, CAST(sum(d) AS BIGINT) AS d, CAST(sum(n) AS BIGINT) AS n
  FROM cells GROUP BY sample, cutoff
  UNION ALL SELECT * FROM cells
),""" + _tests_from_cells("both_cells", "sample, cutoff, stratum") + """
SELECT t.sample, t.stratum, t.n, t.diff_pp, t.chi2, t.p,
       CASE WHEN t.sample = 'full' THEN false ELSE sign(t.diff_pp) <> f.full_sign END AS sign_reversed
FROM tests t LEFT JOIN (SELECT stratum, sign(diff_pp) AS full_sign FROM tests WHERE sample = 'full') f
  ON t.stratum = f.stratum"""

# ---- transcribed count tables -------------------------------------------------------

_COUNT_CELLS = """
v AS (
  SELECT *, coalesce(exposed_pos IS NOT NULL AND exposed_n IS NOT NULL AND unexposed_pos IS NOT NULL
                     AND unexposed_n IS NOT NULL AND exposed_pos >= 0 AND exposed_pos <= exposed_n
                     AND unexposed_pos >= 0 AND unexposed_pos <= unexposed_n, false) AS valid
  FROM count_tables
),
cells AS (
  SELECT table_id, study, stratum, exposed_n, unexposed_n,
         CASE WHEN valid THEN exposed_pos END AS a, CASE WHEN valid THEN exposed_n - exposed_pos END AS b,
         CASE WHEN valid THEN unexposed_pos END AS c, CASE WHEN valid THEN unexposed_n - unexposed_pos END AS d,
         CASE WHEN valid THEN exposed_n + unexposed_n END AS n
  FROM v
)"""

_COUNT_TESTS = "WITH " + _COUNT_CELLS.lstrip() + "," + _tests_from_cells("cells", "table_id, study, stratum, exposed_n, unexposed_n")

RATE_DIFFERENCE_SQL = _COUNT_TESTS + "\nSELECT table_id, study, stratum, rate_exposed, rate_unexposed, diff_pp FROM tests"
CHI_SQUARE_SQL = _COUNT_TESTS + "\nSELECT table_id, chi2, df FROM tests"
PHI_EFFECT_SIZE_SQL = _COUNT_TESTS + "\nSELECT table_id, phi FROM tests"
CHI_SQUARE_P_VALUE_SQL = _COUNT_TESTS + "\nSELECT table_id, chi2, p FROM tests"
SIGNIFICANCE_REPORT_SQL = _COUNT_TESTS + """
SELECT table_id, study, stratum, a, exposed_n, c, unexposed_n, n,
       CASE WHEN rate_exposed IS NOT NULL THEN printf('%.4f', rate_exposed) END AS rate_exposed_text,
       CASE WHEN rate_unexposed IS NOT NULL THEN printf('%.4f', rate_unexposed) END AS rate_unexposed_text,
       CASE WHEN diff_pp IS NOT NULL THEN printf('%+.2f pp', diff_pp) END AS diff_text,
       CASE WHEN chi2 IS NOT NULL THEN printf('%.2f', chi2) END AS chi2_text,
       CASE WHEN p IS NULL THEN NULL WHEN p < 1e-300 THEN '< 1e-300' ELSE printf('%.3e', p) END AS p_text,
       CASE WHEN phi IS NOT NULL THEN printf('%.5f', phi) END AS phi_text
FROM tests"""

# Query name -> SQL of its result, for every query of ratelens.plans.reviews that has one.
SQL_BY_QUERY = {
    "clean_reviews": CLEAN_REVIEWS_SQL,
    "flag_domain_filter": FLAG_DOMAIN_FILTER_SQL,
    "flag_indicator": FLAG_INDICATOR_SQL,
    "measure_parse_filter": MEASURE_PARSE_FILTER_SQL,
    "band_left_closed": BAND_LEFT_CLOSED_SQL,
    "band_right_closed": BAND_RIGHT_CLOSED_SQL,
    "retention_audit": RETENTION_AUDIT_SQL,
    "clean_count": CLEAN_COUNT_SQL,
    "band_scheme_comparison": BAND_SCHEME_COMPARISON_SQL,
    "repeated_review_audit": REPEATED_REVIEW_AUDIT_SQL,
    "rate_table": RATE_TABLE_SQL,
    "rate_by_exposure": RATE_BY_EXPOSURE_SQL_BY_QUERY,
    "rate_by_band_exposure": RATE_BY_BAND_EXPOSURE_SQL,
    "rate_by_band": RATE_BY_BAND_SQL,
    "rate_by_purchase": RATE_BY_PURCHASE_SQL,
    "rate_by_exposure_sql": RATE_BY_EXPOSURE_SQL_SQL_BY_QUERY,
    "class_balance": CLASS_BALANCE_SQL,
    "ordered_result": ORDERED_RESULT_SQL,
    "rate_grouping_sets": RATE_GROUPING_SETS_SQL,
    "exposure_band_mix": EXPOSURE_BAND_MIX_SQL,
    "exposure_purchase_overlap": EXPOSURE_PURCHASE_OVERLAP_SQL,
    "rate_table_right_closed": RATE_TABLE_RIGHT_CLOSED_SQL,
    "title_clustered_test": TITLE_CLUSTERED_TEST_SQL,
    "within_reviewer_effect": WITHIN_REVIEWER_EFFECT_SQL,
    "store_score_history": STORE_SCORE_HISTORY_SQL,
    "rate_table_by_app": RATE_TABLE_BY_APP_SQL,
    "contingency_2x2": CONTINGENCY_2X2_SQL,
    "stratified_test": STRATIFIED_TEST_SQL,
    "purchase_test": PURCHASE_TEST_SQL,
    "purchase_stratified_test": PURCHASE_STRATIFIED_TEST_SQL,
    "test_report": TEST_REPORT_SQL,
    "stratified_test_by_app": STRATIFIED_TEST_BY_APP_SQL,
    "rate_difference_by_year": RATE_DIFFERENCE_BY_YEAR_SQL,
    "stratified_test_by_language": STRATIFIED_TEST_BY_LANGUAGE_SQL,
    "early_access_stratified_test": EARLY_ACCESS_STRATIFIED_TEST_SQL,
    "mantel_haenszel_by_band": MANTEL_HAENSZEL_BY_BAND_SQL,
    "mantel_haenszel_by_app": MANTEL_HAENSZEL_BY_APP_SQL,
    "prefix_sensitivity": PREFIX_SENSITIVITY_SQL,
    "prefix_stratified_sensitivity": PREFIX_STRATIFIED_SENSITIVITY_SQL,
    "rate_difference": RATE_DIFFERENCE_SQL,
    "chi_square": CHI_SQUARE_SQL,
    "phi_effect_size": PHI_EFFECT_SIZE_SQL,
    "chi_square_p_value": CHI_SQUARE_P_VALUE_SQL,
    "significance_report_job": SIGNIFICANCE_REPORT_SQL,
}
