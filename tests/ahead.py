"""Run small queries concurrently, since a single one leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.catalog import get_all_queries


class QueryResult(NamedTuple):
    rows: pa.Table
    frame: DataFrame


def precompute_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Callable[[str], QueryResult]:
    """Run the queries named by the selected tests in a fixture's scope and return a lookup function.

    A query's error is raised in the test that looks it up. Other queries run on demand.
    """
    queries = get_all_queries()
    test_names = [
        item.name for item in request.session.items if request.node in item.listchain()
    ]
    selected = [
        name
        for name in queries
        if any(t.endswith((f"[{name}]", name)) for t in test_names)
    ]

    def run_query(name: str) -> QueryResult:
        df = queries[name](spark, data_dir)
        return QueryResult(df.toArrow(), df)

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in selected}
    return lambda name: futures[name].result() if name in futures else run_query(name)
