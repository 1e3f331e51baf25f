"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live under ``$TEST_DATA_DIR/<scale>/``; the variable must be set.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from estatelake.session import build_session

LISTING_TABLES = ("raw_ads", "ad_pages", "clean_listings", "ward_info", "area_info", "region_info", "category_info",
                  "region_dim", "date_dim", "property_type_dim", "type_dim", "market_fact")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="estatelake-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="estatelake-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LISTING_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return _norm(a) == _norm(b)


def assert_same_rows(actual: list, expected: list, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Multiset equality with float tolerance; rows are matched after sorting."""
    a = sorted((tuple(r) for r in actual), key=lambda r: tuple(str(_norm(x)) for x in r))
    e = sorted((tuple(r) for r in expected), key=lambda r: tuple(str(_norm(x)) for x in r))
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)), f"\n{ra}\n{re_}"
