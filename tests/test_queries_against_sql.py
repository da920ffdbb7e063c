"""Compare each query with its DuckDB reference SQL, where one exists.

Each query runs on the sample tables, and on the edge-case tables in a session that forces the large-data code paths.
"""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from hushmark.queries.catalogue import Query, all_queries
from tests.support import assert_same_rows, cluster_like, run_sql


def _get_reference_sql(query: Query) -> str | None:
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES = {
    name: (query, _get_reference_sql(query))
    for name, query in all_queries().items()
    if _get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    sample_folder: str,
    awkward_folder: str,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each query uses only about one core on data this small."""

    def run_case(name: str, data: str) -> tuple[pa.Table, pa.Table]:
        query, reference_sql = QUERIES[name]
        session = spark.newSession() if data == "sample" else cluster_like(spark)
        folder = sample_folder if data == "sample" else awkward_folder
        return query(session, folder).toArrow(), run_sql(reference_sql, folder)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name, data):
    actual, expected = results[name, data].result()
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
