"""Tests that queries match their SQL definitions and use no Python workers or cross joins."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from footfall.definitions import load_sql_definition
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.queries import SQL_DEFINITION_NAMES, QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_DEFINITION_NAMES]
FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


def check(name, spark, source):
    result = QUERIES[name](spark, source)
    assert not FORBIDDEN_OPERATORS.search(get_physical_plan(result))
    assert_matches_sql(result, source, load_sql_definition(name))


@pytest.fixture(scope="module")
def checked_writes():
    """Check physical plans at write time, since jobs return a scan of their written output."""
    write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert not FORBIDDEN_OPERATORS.search(get_physical_plan(writer._df))
        write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def checks(request, checked_writes, spark, messy_shop, small_shop, empty_shop):
    """Check the selected queries concurrently. Small queries run serially leave most cores idle."""
    datasets = [
        (spark.newSession(), source) for source in (messy_shop, small_shop, empty_shop)
    ]
    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        name: [pool.submit(check, name, *dataset) for dataset in datasets]
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_DEFINITION_NAMES]
)
def test_query_without_definition_accepts_empty_tables(spark, empty_shop, name):
    assert QUERIES[name](spark, empty_shop).collect() == []
