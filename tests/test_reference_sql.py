"""Each query that has reference SQL returns what the SQL returns, on two table sets.

sf0.01 is the regular sample; ``odd`` holds nulls, repeated rows and repeated
keys.
"""

import pytest

from ludoprice.plans import queries as Q

from .helpers import assert_same_rows, duckdb_rows, spark_rows

SQL = Q.reference_sql()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, name, folder_name):
    folder = data_dir / folder_name
    if not folder.exists():
        pytest.skip(f"no {folder_name} tables")
    got_cols, got = spark_rows(getattr(Q, name)(spark, str(folder)))
    want_cols, want = duckdb_rows(SQL[name], folder)
    assert got_cols == want_cols
    assert_same_rows(got, want, name)
