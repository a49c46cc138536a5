"""Lost sales estimation, reorder point review and reorder policy simulation."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import make_struct
from shelfcast.functions.dates import DAYS_PER_WEEK, date_constant, weeks_between
from shelfcast.functions.numbers import to_flag, clip_lower, is_true, total
from shelfcast.operators.asof import asof_join
from shelfcast.operators.enrichment import join_products
from shelfcast.operators.stock import find_stockout_episodes
from shelfcast.operators.weekly import sku_date_window
from shelfcast.sources.schemas import SKU_DATE_KEY

BASELINE_RATE_DAYS = 28
REVIEW_WEEKS = 13
SERVICE_LEVEL = 0.95
COVER_WEEKS = 6


def estimate_lost_sales(
    stock: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    lookback_days: int = BASELINE_RATE_DAYS,
) -> DataFrame:
    """Estimate lost sales for each completed stockout as expected sales minus actual sales.

    The baseline sales rate is computed over `rate_days`: those of the `lookback_days` before the
    stockout on which the SKU was on sale and in stock. The estimate is null if there are none.
    Date range totals are differences of cumulative sums, so each episode needs three as-of lookups
    regardless of its length. The cleaned `stock` should be materialized. The cleaned `sales` are
    read once.
    """
    episodes = find_stockout_episodes(stock).filter(F.isnotnull("restocked_on"))
    episode_cols = ["sku_id", "first_date", "restocked_on", "days_out"]
    lookback_start = F.least("first_date", F.date_sub("first_date", lookback_days))
    boundaries = F.posexplode(
        F.array(lookback_start, "first_date", "restocked_on")
    ).alias("mark", "date")
    cumulative_sales = _add_cumulative_sales(
        episodes.select(*episode_cols, boundaries), sales, stock
    )
    # A SKU has no sales before it is available, so moving the first boundary there changes no total.
    baseline_start = F.least(
        "first_date", F.greatest("date", F.least("first_sold", "offered_from"))
    )
    lookups = cumulative_sales.join(
        _get_availability_start_dates(stock, products), "sku_id"
    ).withColumn(
        "date", F.when(F.col("mark") == 0, baseline_start).otherwise(F.col("date"))
    )
    cumulative_window = sku_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stockouts = episodes.withColumnRenamed("first_date", "date").select(
        "sku_id",
        "date",
        F.col("restocked_on").alias("out_until"),
        F.sum("days_out").over(cumulative_window).alias("out_by_then"),
    )
    prior_stockout_days = F.col("out_by_then") - clip_lower(
        F.datediff("out_until", "date")
    )

    def diff_to_next_boundary(cumulative: Column, boundary: int) -> Column:
        start_value, end_value = (
            total(F.when(F.col("mark") == n, cumulative))
            for n in (boundary, boundary + 1)
        )
        return end_value - start_value

    expected_units = F.try_divide(F.col("rate_units") * F.col("days_out"), "rate_days")
    lost_units = clip_lower(expected_units - F.col("sold_units"))
    episode_metrics = (
        asof_join(lookups, stockouts)
        .groupBy(*episode_cols)
        .agg(
            (
                diff_to_next_boundary(F.unix_date("date"), 0)
                - diff_to_next_boundary(prior_stockout_days, 0)
            ).alias("rate_days"),
            diff_to_next_boundary(F.col("sold_in_stock"), 0).alias("rate_units"),
            diff_to_next_boundary(F.col("sold"), 1).alias("sold_units"),
        )
    )
    return join_products(episode_metrics, products, ["list_price"]).select(
        *episode_cols,
        "rate_days",
        expected_units.alias("usual_units"),
        "sold_units",
        lost_units.alias("lost_units"),
        (lost_units * F.col("list_price")).alias("lost_revenue"),
    )


def _get_availability_start_dates(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Return the later of the launch date and first stock count date for each SKU in `stock`."""
    first_counts = stock.groupBy("sku_id").agg(F.min("date").alias("counted"))
    with_launch_date = join_products(first_counts, products, ["launch_date"])
    return with_launch_date.select(
        "sku_id", F.greatest("counted", "launch_date").alias("offered_from")
    )


def _add_cumulative_sales(
    lookups: DataFrame, sales: DataFrame, stock: DataFrame
) -> DataFrame:
    """Add units sold before each date (total and excluding stockouts) and the first sale date.

    Rows on the same date are ordered as lookups, then the stock count, then sales. Cleaned sales
    are already partitioned by SKU, so the other rows are repartitioned to avoid shuffling them.
    """
    count_events = stock.select(
        *SKU_DATE_KEY, "on_hand_units", F.lit(1).alias("_turn")
    ).dropna()
    sales_events = sales.select(*SKU_DATE_KEY, "units_sold", F.lit(2).alias("_turn"))
    events = (
        lookups.withColumn("_turn", F.lit(0))
        .unionByName(count_events, allowMissingColumns=True)
        .repartition("sku_id")
        .unionByName(sales_events, allowMissingColumns=True)
    )
    event_window = Window.partitionBy("sku_id").orderBy("date", "_turn")
    cumulative_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_stock_sales = F.when(is_true(F.col("on_hand_units") == 0), 0).otherwise(
        F.col("units_sold")
    )
    window_exprs = {
        "sold": F.sum("units_sold").over(cumulative_window),
        "sold_in_stock": F.sum(in_stock_sales).over(cumulative_window),
        "first_sold": F.min(F.when(F.col("_turn") == 2, F.col("date"))).over(
            unbounded_window
        ),
    }
    return (
        events.withColumn(
            "on_hand_units",
            F.last("on_hand_units", ignorenulls=True).over(cumulative_window),
        )
        .withColumns(window_exprs)
        .filter(F.col("_turn") == 0)
        .select(*lookups.columns, *window_exprs)
    )


def review_reorder_points(
    weekly: DataFrame,
    stock_counts: DataFrame,
    lookback_weeks: int = REVIEW_WEEKS,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Compare reorder points with demand for SKUs with sales rows in the last `lookback_weeks`.

    Demand is measured over the whole lookback period, or from the SKU's first week if later, so
    weeks after its last sale count as 0. The required reorder point is mean lead time demand plus
    the safety stock for `service_level`. If a SKU can't be evaluated, `finding` names the missing
    input. `weekly` should be materialized and may have gaps.
    """
    latest_week = date_constant(weekly.agg(F.max("date")).first()[0])
    units = F.when(
        weeks_between("date", latest_week) < lookback_weeks,
        F.col("weekly_units").cast("double"),
    )
    n_weeks = F.least(
        weeks_between(F.min("date"), latest_week) + 1, F.lit(lookback_weeks)
    )
    variance_numerator = clip_lower(
        n_weeks * F.sum(units * units) - F.sum(units) * F.sum(units)
    )
    variance = F.coalesce(
        F.try_divide(variance_numerator, n_weeks * (n_weeks - 1)), F.lit(0.0)
    )
    demand_stats = (
        weekly.groupBy("sku_id")
        .agg(
            (F.sum(units) / n_weeks).alias("weekly_mean"),
            F.sqrt(variance).alias("weekly_std"),
        )
        .filter(F.isnotnull("weekly_mean"))
    )
    lead_weeks = F.when(
        F.col("lead_time_days") >= 0, F.col("lead_time_days") / DAYS_PER_WEEK
    )
    safety_stock = (
        NormalDist().inv_cdf(service_level) * F.col("weekly_std") * F.sqrt(lead_weeks)
    )
    required_reorder_point = F.col("weekly_mean") * lead_weeks + safety_stock
    units_short = clip_lower(required_reorder_point - F.col("reorder_point"))
    finding = (
        F.when(F.isnull("date"), "no_count")
        .when(lead_weeks.isNull(), "no_lead_time")
        .when(F.isnull("reorder_point"), "no_reorder_point")
        .when(units_short > 0, "too_low")
        .otherwise("sufficient")
    )
    return demand_stats.join(stock_counts, "sku_id", "left").select(
        *demand_stats.columns,
        "lead_time_days",
        "reorder_point",
        safety_stock.alias("safety_stock"),
        required_reorder_point.alias("needed_point"),
        units_short.alias("units_short"),
        finding.alias("finding"),
    )


def simulate_reorder_policy(
    weekly_features: DataFrame, stock: DataFrame, cover_weeks: int = COVER_WEEKS
) -> DataFrame:
    """Simulate a weekly order-up-to policy per SKU, targeting `cover_weeks` of recent demand.

    Each week, due orders are received, the shortfall to the target is ordered, and demand is
    filled from stock on hand; unmet demand is lost. SKUs without a positive lead time in the
    cleaned `stock` get null results. The simulation is a fold over the SKU's `weekly_features`,
    which must have one row per calendar week.
    """
    target = F.ceil(cover_weeks * F.col("roll_mean_4")).alias("target")
    series = weekly_features.groupBy("sku_id").agg(
        F.count("*").cast("int").alias("n_weeks"),
        F.sum("weekly_units").alias("demand_units"),
        F.sort_array(F.collect_list(F.struct("date", "weekly_units", target))).alias(
            "weeks"
        ),
    )
    lead_weeks = F.ceil(F.max_by("lead_time_days", "date") / DAYS_PER_WEEK).cast("int")
    valid_stock = stock.filter(F.col("lead_time_days") > 0)
    lead_times = valid_stock.groupBy("sku_id").agg(lead_weeks.alias("lead_weeks"))
    zero = F.lit(0).cast("bigint")
    initial_state = make_struct(
        on_hand=F.get("weeks", 0)["target"],
        open_orders=F.array().cast("array<struct<date: date, units: bigint>>"),
        held_units=zero,
        lost_units=zero,
        stockout_weeks=0,
        n_orders=0,
        ordered_units=zero,
    )
    final_state = F.when(
        F.isnotnull("lead_weeks"), F.aggregate("weeks", initial_state, _simulate_week)
    )
    simulated = series.join(lead_times, "sku_id", "left").withColumn("end", final_state)
    return simulated.select(
        "sku_id",
        "n_weeks",
        "demand_units",
        "lead_weeks",
        *(
            f"end.{name}"
            for name in ("lost_units", "stockout_weeks", "n_orders", "ordered_units")
        ),
        (F.col("end.held_units") / F.col("n_weeks")).alias("mean_on_hand"),
        (1 - F.try_divide("end.lost_units", "demand_units")).alias("fill_rate"),
    )


def _simulate_week(state: Column, week: Column) -> Column:
    def sum_order_units(orders: Column) -> Column:
        return F.aggregate(
            orders["units"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    def is_in_transit(order: Column) -> Column:
        return weeks_between(order["date"], week["date"]) < F.col("lead_weeks")

    inventory_position = state["on_hand"] + sum_order_units(state["open_orders"])
    in_transit = F.filter(state["open_orders"], is_in_transit)
    order_quantity = clip_lower(week["target"] - inventory_position)
    with_new_order = F.array_append(
        in_transit, make_struct(date=week["date"], units=order_quantity)
    )
    balance = inventory_position - sum_order_units(in_transit) - week["weekly_units"]
    return make_struct(
        on_hand=clip_lower(balance),
        open_orders=F.when(order_quantity > 0, with_new_order).otherwise(in_transit),
        held_units=state["held_units"] + clip_lower(balance),
        lost_units=state["lost_units"] + clip_lower(-balance),
        stockout_weeks=state["stockout_weeks"] + to_flag(balance < 0),
        n_orders=state["n_orders"] + to_flag(order_quantity > 0),
        ordered_units=state["ordered_units"] + order_quantity,
    )
