import pytest

from shelfcast.operators import risk
from shelfcast.operators.plan_history import build_risk_history
from shelfcast.operators.risk import HEALTHY, MARKDOWN, REORDER, WATCH
from shelfcast.sources.schemas import PLAN_ARCHIVE, PRODUCTS, STOCK, MissingColumnsError
from tests.rows import day, make_raw_extract, make_df, collect_sorted, sunday

# Demand, on hand, on order, unit cost, expected action and expected value at a list price of 10.
CASES = {
    "short": (100, 30, 20, 6, REORDER, 500),
    "exactly-enough": (50, 30, 20, 6, HEALTHY, 0),
    "surplus": (10, 21, 0, 6, MARKDOWN, 66),
    "exactly-double": (10, 20, 500, 6, HEALTHY, 0),
    "dead-two-left": (0, 2, 0, 6, HEALTHY, 0),
    "dead-three-left": (0, 3, 0, 6, MARKDOWN, 18),
    "negative-order": (10, 30, -25, 6, WATCH, 50),
    "uncounted": (10, None, None, 6, HEALTHY, 0),
    "surplus-without-cost": (10, 30, 0, None, MARKDOWN, None),
}


def test_latest_stock_count_uses_recount_and_ignores_late_older_snapshot(spark):
    snapshots = [
        (day(8), "A", 1, 0, 7, 5),
        (day(8), "A", -2, 0, 7, 5),
        (day(1), "A", 3, 0, 7, 5),
    ]
    stock = make_raw_extract(spark, STOCK, [*snapshots, (None, "A", 4, 0, 7, 5)])
    assert collect_sorted(risk.get_latest_stock_counts(stock), "on_hand_units") == [
        (-2,)
    ]
    assert collect_sorted(
        risk.get_latest_stock_counts(stock, repaired=True), "on_hand_units"
    ) == [(0,)]


def test_horizon_demand_raises_on_missing_units_column(spark):
    with pytest.raises(MissingColumnsError, match="planned_units"):
        risk.horizon_demand(make_df(spark, "sku_id string, date date", []))


def test_risk_history_uses_only_snapshots_loaded_by_issue_date(spark):
    archive = make_df(
        spark, PLAN_ARCHIVE.ddl, [(sunday(n), "A", sunday(9), 1) for n in range(1, 5)]
    )
    load_and_snapshot_dates = [(day(9), day(2)), (day(15), day(10)), (day(22), day(3))]
    snapshots = [
        (n, *dates, "A", n, 0, 7, 5) for n, dates in enumerate(load_and_snapshot_dates)
    ]
    history = build_risk_history(archive, make_df(spark, STOCK.ddl, snapshots))
    snapshot_dates = [
        date for _, date in collect_sorted(history, "issued_on", "snapshot_date")
    ]
    assert snapshot_dates == [None, day(2), day(10), day(10)]
