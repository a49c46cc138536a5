"""Tests that incremental merges and refreshes match a full rebuild, even after failure and retry."""

import datetime

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.jobs import load
from shelfcast.plans.loading import queries
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import EXTRACT_TABLES, LOADED_ON, SALES
from tests.compare import assert_same_rows, expected_frame, expected_table

KEY = ["sku_id", "date"]


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stopped(monkeypatch):
    """Run an action, injecting a failure between the data write and the commit marker."""

    def run(action, in_folder=""):
        original_add_marker = Folder.add_marker

        def failing_add_marker(folder, name):
            if in_folder in folder.path:
                raise ConnectionError
            original_add_marker(folder, name)

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Folder, "add_marker", failing_add_marker)
            action()

    return run


def join_before_and_after_rebuilds(query_name, data_dir, days, old_dir):
    """Outer join a query's expected results before and after the last `days` days of loads."""
    latest_load_date = pd.read_parquet(f"{data_dir}/{SALES.name}.parquet")[
        LOADED_ON
    ].max()
    is_old = pc.field(LOADED_ON) <= latest_load_date - datetime.timedelta(days)
    for table in EXTRACT_TABLES:
        rows = pq.read_table(f"{data_dir}/{table.name}.parquet")
        old_rows = rows.filter(is_old) if table.is_extract else rows
        pq.write_table(old_rows, old_dir / f"{table.name}.parquet")
    old = expected_frame(query_name, str(old_dir))
    new = expected_frame(query_name, data_dir)
    return old.merge(new, on=KEY, how="outer", suffixes=("_old", ""), indicator="side")


def test_merge_sales_is_idempotent_after_failure(spark, awkward_dir, output, stopped):
    inputs = Inputs(spark, awkward_dir)
    loaded = load.load_feed(inputs.delivered_lines, "sales", output)
    table = load.get_or_create_sales_table(inputs.sales, output)
    stopped(lambda: load.merge_sales(table, loaded))
    for _ in range(2):
        load.merge_sales(load.get_or_create_sales_table(inputs.sales, output), loaded)
        assert_same_rows(table.read(), expected_table("merge_sales_files", awkward_dir))
