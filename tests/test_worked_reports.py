"""Test reports on small datasets against manually calculated expected results."""

import math

import pytest
from shelfcast.forecasting.holdout import full_week_split
from shelfcast.forecasting.model import build_linear_model
from shelfcast.jobs.experiments import publish_seasonal_backtest
from shelfcast.operators import (
    checks,
    demand,
    markdowns,
    plan_history,
    replenishment,
    risk,
    stock,
)
from shelfcast.operators.features import drop_warmup, build_stockout_adjusted_features
from shelfcast.sources.schemas import BACKTEST_REPORT, CALENDAR, PRODUCTS, SALES, STOCK
from shelfcast.sources.sinks import read_json_report
from tests.rows import (
    day,
    make_raw_extract,
    make_df,
    collect_sorted,
    sunday,
    make_weekly_series,
)


@pytest.fixture
def table(spark):
    """Return a factory that builds a cleaned table, filling unspecified columns with nulls."""

    def make_table(schema, columns, *rows):
        types = {
            **schema.columns,
            **({"units_sold": "bigint"} if schema is SALES else {}),
        }
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        ddl = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
        return make_df(
            spark, ddl, [[row.get(name) for name in types] for row in records]
        )

    return make_table


@pytest.fixture
def counts(table):
    """Return a factory that builds stock counts for SKU "A" from {day number: on-hand units}."""
    return lambda units_by_day: table(
        STOCK,
        "sku_id date on_hand_units",
        *(("A", day(n), qty) for n, qty in units_by_day.items()),
    )


def test_reorder_review_includes_trailing_zero_weeks_and_all_selling_skus(spark, table):
    rows = [
        ("faded", 2, 99),
        ("faded", 8, 130),
        ("gone", 7, 5),
        ("new", 19, 4),
        ("new", 20, 8),
    ]
    rows += [("uncounted", 20, 3), ("no-lead", 20, 3)]
    weekly = make_df(
        spark,
        "sku_id string, date date, weekly_units bigint",
        [(sku, sunday(week), units) for sku, week, units in rows],
    )
    stock_rows = [
        ("faded", day(1), 7, 100),
        ("new", day(1), 28, 30),
        ("no-lead", day(1), -1, 5),
    ]
    stock_counts = table(STOCK, "sku_id date lead_time_days reorder_point", *stock_rows)
    review = replenishment.review_reorder_points(weekly, stock_counts)
    shortfall = 4 * 6 + 1.6448536 * math.sqrt(8) * 2 - 30
    assert collect_sorted(
        review, "sku_id", "weekly_mean", "weekly_std", "units_short", "finding"
    ) == [
        ("faded", 10, pytest.approx(math.sqrt(1300)), 0, "sufficient"),
        ("new", 6, pytest.approx(math.sqrt(8)), pytest.approx(shortfall), "too_low"),
        ("no-lead", 3, 0, None, "no_lead_time"),
        ("uncounted", 3, 0, None, "no_count"),
    ]


def test_stockout_episode_spans_null_counts_until_restock(counts):
    episodes = stock.find_stockout_episodes(
        counts({1: 5, 8: 0, 15: None, 22: 0, 29: 3, 36: 0})
    )
    assert collect_sorted(episodes) == [
        ("A", day(8), day(22), 2, day(29), 21),
        ("A", day(36), day(36), 1, None, None),
    ]


def test_lost_sales_baseline_uses_only_in_stock_days_since_launch(table, counts):
    # Sales: 3/day for 10 days from launch, 1 during a stockout, 9/day for 2 days between stockouts.
    units = {**dict.fromkeys(range(11, 21), 3), 22: 1, 26: 9, 27: 9}
    sales = table(
        SALES, "sku_id date units_sold", *(("A", day(n), u) for n, u in units.items())
    )
    products = table(PRODUCTS, "sku_id launch_date list_price", ("A", day(11), 2.0))
    on_hand = counts({1: 0, 8: 30, 21: 0, 26: 18, 28: 0, 38: 50})
    lost_sales = replenishment.estimate_lost_sales(on_hand, sales, products)
    assert collect_sorted(
        lost_sales,
        "first_date",
        "rate_days",
        "usual_units",
        "sold_units",
        "lost_revenue",
    ) == [
        (day(1), 0, None, 0, None),
        (day(21), 10, 15, 1, 28),
        (day(28), 12, 40, 0, 80),
    ]


def test_announced_sku_without_stock_count_is_flagged_for_reorder(spark):
    forecast_rows = [
        (sku, sunday(9), 10.0) for sku in ("announced", "stocked", "unreadable")
    ]
    forecast = make_df(
        spark, "sku_id string, date date, forecast double", forecast_rows
    )
    stock_rows = [
        (day(1), "stocked", 12, 0, 7, 1),
        (day(1), "unreadable", None, 0, 7, 1),
    ]
    scores = risk.score_launches(forecast, make_raw_extract(spark, STOCK, stock_rows))
    assert collect_sorted(
        scores, "sku_id", "available_stock", "recommended_action"
    ) == [
        ("announced", 0, "Reorder now"),
        ("stocked", 12, "Healthy"),
        ("unreadable", None, "Healthy"),
    ]


def test_reorder_simulation_orders_up_to_target_and_treats_unmet_demand_as_lost(
    spark, table
):
    # The order-up-to level is 12. Closing stock is 2, 0, 0, 6. Weeks 2 and 3 order 10 and 2 units.
    ddl = "sku_id string, date date, weekly_units bigint, roll_mean_4 double"
    weekly_rows = [
        ("A", sunday(n), units, 2.0) for n, units in enumerate([10, 5, 1, 4], start=1)
    ]
    lead_times = table(
        STOCK, "sku_id date lead_time_days", ("A", day(1), 8), ("A", day(8), 0)
    )
    weekly = make_df(spark, ddl, [*weekly_rows, ("B", sunday(1), 3, 1.0)])
    assert collect_sorted(
        replenishment.simulate_reorder_policy(weekly, lead_times)
    ) == [
        ("A", 4, 20, 2, 4, 2, 2, 12, 2, 0.8),
        ("B", 1, 3, *[None] * 7),
    ]


def test_reconciliation_applies_stock_count_before_same_day_sales(table):
    stock_rows = [
        (1, 10, 0),
        (3, 6, 5),
        (4, None, 0),
        (5, 9, None),
        (7, 10, 0),
        (9, 2, 9),
    ]
    columns = "sku_id date on_hand_units on_order_units"
    on_hand = table(
        STOCK, columns, *(("A", day(n), *units) for n, *units in stock_rows)
    )
    sales_rows = [
        ("A", day(n), units) for n, units in {0: 7, 1: 4, 3: 1, 4: 1, 9: 7}.items()
    ]
    reconciled = stock.reconcile_stock_counts(
        on_hand, table(SALES, "sku_id date units_sold", *sales_rows)
    )
    assert collect_sorted(
        reconciled, "from_date", "sold_units", "gap_units", "finding"
    ) == [
        (day(1), 4, 0, "balanced"),
        (day(3), 2, 5, "receipt"),
        (day(5), 0, 1, "unexplained_gain"),
        (day(7), 0, -8, "loss"),
    ]


def test_markdown_halves_price_to_quadruple_demand_at_elasticity_minus_two(
    spark, table
):
    sales_rows = [("A", day(1), 1, 8.0), ("A", day(8), 4, 16.0)]
    sales = table(SALES, "sku_id date units_sold revenue", *sales_rows)
    product_rows = [("B", None, 6.0, 10.0), ("C", "Hats", 1.0, 2.0)]
    products = table(PRODUCTS, "sku_id category unit_cost list_price", *product_rows)
    ddl = "sku_id string, horizon_demand double, on_hand_units bigint, recommended_action string"
    overstock_rows = [(sku, 5.0, 40, risk.MARKDOWN) for sku in "BC"]
    scores = make_df(spark, ddl, [("A", 5.0, 9, risk.HEALTHY), *overstock_rows])
    plan = markdowns.build_markdown_plan(scores, sales, products)
    assert collect_sorted(
        plan, "sku_id", "n_weeks", "elasticity", "markdown_price", "below_cost"
    ) == [
        ("B", 2, pytest.approx(-2), pytest.approx(5), True),
        ("C", 0, None, None, None),
    ]


def test_lag_features_raise_stockout_weeks_to_in_stock_demand_level(spark, counts):
    weekly = make_weekly_series(spark, {"A": [1, 10, 20, 2, 99, 0, 7]})
    features = build_stockout_adjusted_features(
        weekly, counts({1: 0, 8: 4, 22: 0, 35: 0, 36: 0, 38: 0})
    )
    assert [
        row[1:]
        for row in collect_sorted(
            features, "date", "weekly_units", "naive_pred", "lag_1"
        )
    ] == [
        (1, None, None),
        (10, 1, 1),
        (20, 10, 10),
        (2, 20, 20),
        (99, 2, 15),
        (0, 99, 99),
        (7, 0, 15),
    ]


@pytest.mark.parametrize(("last_day", "weeks"), [(90, 12), (91, 13)])
def test_seasonal_backtest_excludes_last_week_only_if_partial(
    table, output, last_day, weeks
):
    sales_rows = [("A", sunday(week), week) for week in range(1, 13)] + [
        ("A", day(last_day), 13)
    ]
    split = full_week_split(
        table(SALES, "sku_id date units_sold", *sales_rows), season_lag=10
    )
    backtest = publish_seasonal_backtest(
        split, build_linear_model({"lag_1": 1}, 1), output
    )
    mean = (5 + weeks - 6) / 2
    baseline = {
        week: week - 10 if week > 10 else mean for week in range(weeks - 5, weeks + 1)
    }
    assert collect_sorted(backtest) == [
        ("A", sunday(week), sunday(weeks - 6), week, week - 1, units, week)
        for week, units in baseline.items()
    ]
    (run_dir,) = output.subfolders()
    report = read_json_report(run_dir / BACKTEST_REPORT.name, BACKTEST_REPORT).first()
    assert report.baseline_bias == round(
        sum(u - week for week, u in baseline.items()) / 6, 4
    )


def test_flags_prices_ten_times_above_or_below_median(table):
    prices = [
        ("A", day(n), price) for n, price in enumerate([1.0, 1.1, 10.0, 99.0, 100.0])
    ]
    outliers = checks.find_suspect_prices(
        table(SALES, "sku_id date unit_price", *prices)
    )
    assert collect_sorted(outliers, "unit_price", "price_ratio") == [
        (1, 0.1),
        (100, 10),
    ]


def test_flags_only_unmatched_variants_of_known_sku_ids_as_misspelled(table):
    sku_ids = ["AB-1", "ab-1", "ab-1", "AB-1 ", "AB-1|junk", "AB-12", None]
    sales = table(SALES, "sku_id units_sold", *((sku, 2) for sku in sku_ids))
    assert collect_sorted(
        checks.find_misspelled_sku_ids(sales, table(PRODUCTS, "sku_id", ["AB-1"]))
    ) == [
        ("AB-1 ", "AB-1", 1, 2),
        ("AB-1|junk", "AB-1", 1, 2),
        ("ab-1", "AB-1", 2, 4),
    ]


def test_integrity_violations_are_counted_independently(table, counts):
    sales = table(
        SALES, "sku_id date", *(("A", day(n)) for n in (1, 2, 3, 4)), ("B", day(4))
    )
    products = table(PRODUCTS, "sku_id launch_date", ("A", day(2)))
    calendar = table(CALENDAR, "date", [day(2)], [day(4)])
    assert collect_sorted(
        checks.sales_integrity_checks(sales, products, calendar, counts({3: 1}))
    ) == [
        ("A", "before_launch", 1, day(1), day(1)),
        ("A", "calendar_gap", 1, day(3), day(3)),
        ("A", "no_stock_yet", 2, day(1), day(2)),
        ("A", "outside_calendar", 1, day(1), day(1)),
        ("B", "no_stock_yet", 1, day(4), day(4)),
        ("B", "unknown_sku", 1, day(4), day(4)),
    ]


def test_uplift_baseline_uses_non_event_days_of_same_sku(table):
    rows = [
        ("A", day(1), 2, 0),
        ("A", day(2), 4, 0),
        ("A", day(3), 9, 1),
        ("A", day(4), 6, 0),
    ]
    rows.append(("never-ordinary", day(3), 50, 1))
    sales = table(SALES, "sku_id date units_sold promo_flag", *rows)
    calendar = table(CALENDAR, "date is_holiday", (day(4), 1))
    products = table(PRODUCTS, "sku_id category", ("A", "Hats"))
    assert collect_sorted(demand.compute_demand_uplift(sales, products, calendar)) == [
        ("Hats", "holiday", "yes", 1, 6, 3, 2),
        ("Hats", "promo", "yes", 1, 9, 3, 3),
    ]


def test_rollup_distinguishes_unknown_products_from_totals(table):
    sales_rows = [
        ("A", day(1), 2, 10.0),
        ("A", day(31), 1, 5.0),
        ("unknown", day(2), 4, 1.0),
    ]
    products = table(
        PRODUCTS, "sku_id category subcategory unit_cost", ("A", "Hats", "Caps", 2.0)
    )
    sales = table(SALES, "sku_id date units_sold revenue", *sales_rows)
    rollup = demand.rollup_monthly_sales(sales, products)
    assert collect_sorted(rollup) == [
        (day(1), "category", None, None, 1, 4, 1, 0),
        (day(1), "category", "Hats", None, 1, 3, 15, 6),
        (day(1), "subcategory", None, None, 1, 4, 1, 0),
        (day(1), "subcategory", "Hats", "Caps", 1, 3, 15, 6),
        (day(1), "total", None, None, 2, 7, 16, 6),
    ]


def test_stock_value_is_forward_filled_until_week_of_next_count(spark, table):
    stock_rows = [(1, "A", 9), (3, "A", 5), (15, "A", -1), (8, "unknown", 7)]
    raw = make_raw_extract(
        spark, STOCK, [(day(n), sku, units, 0, 7, 1) for n, sku, units in stock_rows]
    )
    products = table(PRODUCTS, "sku_id category unit_cost", ("A", "Hats", 2.0))
    assert collect_sorted(stock.compute_weekly_stock_value(raw, products)) == [
        (None, sunday(2), 1, 7, 0, 1),
        (None, sunday(3), 1, 7, 0, 1),
        ("Hats", sunday(1), 1, 5, 10, 0),
        ("Hats", sunday(2), 1, 5, 10, 0),
        ("Hats", sunday(3), 1, 0, 0, 0),
    ]


def test_action_transitions_use_previous_action_per_sku(spark):
    rows = [("A", 1, "Healthy"), ("B", 1, "Healthy")]
    rows += [("A", 2, "Healthy"), ("B", 3, "Reorder now")]
    ddl = "sku_id string, issued_on date, recommended_action string"
    history = make_df(
        spark, ddl, [(sku, sunday(week), action) for sku, week, action in rows]
    )
    assert collect_sorted(plan_history.count_action_transitions(history)) == [
        (sunday(1), "New", "Healthy", 2),
        (sunday(2), "Healthy", "Healthy", 1),
        (sunday(3), "Healthy", "Reorder now", 1),
    ]


def test_stockout_flags_are_evaluated_on_counts_1_to_42_days_after_issue(spark, table):
    rows = [
        ("same-day", 7, 0),
        ("last-day", 49, 0),
        ("too-late", 50, 0),
        ("stocked", 8, 1),
    ]
    ddl = "sku_id string, issued_on date, stockout_risk int"
    history = make_df(spark, ddl, [(sku, day(7), 1) for sku, _, _ in rows])
    on_hand = table(
        STOCK, "sku_id date on_hand_units", *((s, day(n), u) for s, n, u in rows)
    )
    outcomes = plan_history.evaluate_stockout_flags(history, on_hand)
    assert collect_sorted(outcomes) == [(day(7), 1, 4, 2, 1, 0.5)]
