"""Every review and count-table query against its SQL, run in DuckDB."""

import duckdb
import pytest

from ratelens.plans import reviews
from ratelens.plans.review_sql import SQL_BY_QUERY
from tests.compare import assert_same_rows

TABLES = ("game_reviews", "apps", "count_tables")


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_its_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    df = getattr(reviews, name)(spark, folder)
    expected = _duck(folder).execute(SQL_BY_QUERY[name])
    expected_cols = [d[0] for d in expected.description]
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected.fetchall())
