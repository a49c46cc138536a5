import json
import logging
from pathlib import Path

import pandas as pd
import pytest
from shelfcast.jobs.experiments import publish_backtest
from shelfcast.sources.schemas import EXTRACT_TABLES
from tests.rows import make_df


def read_text(folder: Path) -> str:
    return "".join(file.read_text() for file in sorted(folder.glob("part-*")))


def read_csv(folder: Path) -> pd.DataFrame:
    files = sorted(folder.glob("part-*"))
    return pd.concat(pd.read_csv(file, lineterminator="\n") for file in files)


def test_backtest_reports_accuracy_per_group(spark, output):
    ddl = "fold int, weekly_units bigint, naive_pred double, model_pred double"
    publish_backtest(
        make_df(spark, ddl, [(1, 10, 5, 11), (2, 4, 6, 4)]), output, by=["fold"]
    )
    (run_dir,) = Path(output.path).iterdir()
    report = read_csv(run_dir / "accuracy").sort_values("fold")
    assert report.to_numpy().tolist() == [[1, 1, 0.5, -5, 0.1, 1], [2, 1, 0.5, 2, 0, 0]]
