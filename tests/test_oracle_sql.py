"""Each query with reference SQL returns exactly the SQL's rows (as a multiset)."""

import pytest

from clickpulse.plans import backfill, index, topic
from clickpulse.plans.oracles import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

PLANS = {
    name: getattr(module, name)
    for module in (backfill, topic, index)
    for name in dir(module)
    if not name.startswith("_")
}
SQL = oracle_queries()


def test_every_reference_sql_names_a_query():
    assert SQL, "no reference SQL found"
    assert set(SQL) <= set(PLANS)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, request, dataset, name):
    tables_dir = request.getfixturevalue(dataset)
    df = PLANS[name](spark, tables_dir)
    expected = duckdb_rows(SQL[name], tables_dir, df.columns)
    assert_same_rows(spark_rows(df), expected, f"{name}@{dataset}")
