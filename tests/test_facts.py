from estatelake import jobs
from estatelake.operators.facts import DAILY_MARKET_FACT_SQL, FACT_COLUMNS
from tests.conftest import assert_same_rows, duckdb_rows


def test_daily_fact_matches_sql(spark, medium):
    df = jobs.daily_market_fact(spark, medium)
    assert tuple(df.columns) == FACT_COLUMNS
    assert_same_rows(df.collect(), duckdb_rows(medium, DAILY_MARKET_FACT_SQL), abs_tol=1e-3)


def test_daily_fact_keys_unique(spark, odd):
    df = jobs.daily_market_fact(spark, odd)
    assert df.count() == df.select(*FACT_COLUMNS[:5]).distinct().count()
    assert_same_rows(df.collect(), duckdb_rows(odd, DAILY_MARKET_FACT_SQL), abs_tol=1e-3)
