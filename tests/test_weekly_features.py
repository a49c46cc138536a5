import pytest
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.demand import assign_abc_classes, detect_demand_outliers
from shelfcast.operators.features import (
    FEATURES,
    HISTORY_FEATURES,
    PROMOTION_FEATURES,
    build_features,
    drop_warmup,
    build_weekly_demand_with_promotions,
)
from shelfcast.operators.weekly import weekly_demand, weekly_demand_from_raw
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SALES
from tests.compare import assert_same_rows
from tests.rows import (
    day,
    make_raw_extract,
    make_df,
    collect_sorted,
    sunday,
    make_weekly_series,
)


def test_features_fill_missing_weeks_with_zero(spark):
    sales = {1: 3, 7: 5, 8: 4, 22: 12, 29: 16, 36: 20}
    raw = make_raw_extract(
        spark, SALES, [(day(n), "A", units, 1, 1, 0) for n, units in sales.items()]
    )
    features = build_features(weekly_demand_from_raw(raw))
    assert collect_sorted(features, "date", "weekly_units", *HISTORY_FEATURES) == [
        (sunday(1), 8, None, None, None, None, None),
        (sunday(2), 4, 8, None, None, None, None),
        (sunday(3), 0, 4, 8, None, None, None),
        (sunday(4), 12, 0, 4, None, None, None),
        (sunday(5), 16, 12, 0, 8, 6, pytest.approx(5.163978)),
        (sunday(6), 20, 16, 12, 4, 8, pytest.approx(7.302967)),
    ]
    assert_same_rows(drop_warmup(features), features.dropna())


def test_weekly_demand_from_raw_matches_demand_from_cleaned_sales(spark, awkward_dir):
    raw = Inputs(spark, awkward_dir).sales
    assert_same_rows(
        weekly_demand_from_raw(raw.repartition(5)), weekly_demand(clean_sales(raw))
    )


def test_features_have_no_leakage_from_future_weeks_or_other_skus(spark):
    def build_early_features(units):
        features = build_features(make_weekly_series(spark, units))
        first_six_weeks = features.filter(
            (F.col("sku_id") == "A") & (F.col("date") <= sunday(6))
        )
        return first_six_weeks.select("date", "naive_pred", *FEATURES)

    assert_same_rows(
        build_early_features({"A": [1, 2, 3, 4, 5, 6, 7]}),
        build_early_features({"A": [1, 2, 3, 4, 5, 99, 99], "0": [50] * 9}),
    )


def test_rolling_std_is_exactly_zero_for_constant_demand(spark):
    features = build_features(make_weekly_series(spark, {"A": [10**12 + 1] * 5}))
    assert collect_sorted(drop_warmup(features), "roll_std_4") == [(0.0,)]


def test_promotion_features_use_current_week_calendar_and_lagged_sales(spark):
    sales = [("A", day(7), 5, 1), ("A", day(15), 5, 1)]
    daily = make_df(
        spark, "sku_id string, date date, units_sold bigint, promo_flag int", sales
    )
    calendar_rows = [(day(1), 1, "Sale"), (day(7), None, "Sale"), (day(8), 1, None)]
    calendar = make_df(
        spark, "date date, is_holiday int, promo_event string", calendar_rows
    )
    weekly = build_weekly_demand_with_promotions(daily, calendar)
    assert collect_sorted(weekly, "date", *PROMOTION_FEATURES) == [
        (sunday(1), 2, 1, 0),
        (sunday(2), 0, 1, 1),
        (sunday(3), 0, 0, 0),
    ]


@pytest.mark.parametrize("scale", [1, 7, 10**12 + 1])
def test_z_score_of_exactly_three_is_not_an_outlier(spark, scale):
    history = [0, 0, 0, 4 * scale]
    units = {"at": [*history, 7 * scale], "beyond": [*history, 7 * scale + 1]}
    units["after-equal-weeks"] = [2, 2, 2, 2, 9]
    assert collect_sorted(
        detect_demand_outliers(make_weekly_series(spark, units)), "sku_id"
    ) == [("beyond",)]


def test_sku_starting_exactly_at_abc_threshold_gets_lower_class(spark):
    classes = assign_abc_classes(
        make_weekly_series(spark, {"x": [80], "y": [15], "z": [5]})
    )
    assert collect_sorted(classes, "units_before", "abc_class") == [
        (0, "A"),
        (80, "B"),
        (95, "C"),
    ]
