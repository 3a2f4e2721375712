"""Compare every exact query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from dockline.queries.catalog import all_queries
from dockline.queries.sql import has_reference_sql, reference_sql
from tests.builders import write_tables
from tests.compare import assert_same_rows, connect_duckdb

QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in all_queries().items() if has_reference_sql(name)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(
    request, spark, harsh_spark, tmp_path_factory
) -> Iterator[tuple[str, dict[str, Future[pa.Table]]]]:
    """Yield a data directory and a future for each query's result. Queries run concurrently to save time."""
    if request.param == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    else:
        data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = harsh_spark if request.param == "awkward" else spark
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["results"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(
            lambda query: query(session, data_dir).toArrow(),
            QUERIES_WITH_REFERENCE_SQL[name],
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    expected = connect_duckdb(data_dir).sql(reference_sql(name)).to_arrow_table()
    assert_same_rows(futures[name].result(), expected)
