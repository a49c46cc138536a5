"""Streaming jobs that maintain tables derived from stock snapshots."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import clip_lower, is_true
from shelfcast.operators.cleaning import (
    STOCK_QUANTITIES,
    clip_negatives,
    drop_null_keys,
)
from shelfcast.operators.dedup import get_latest_per_key
from shelfcast.operators.risk import HEALTHY, add_risk_columns
from shelfcast.operators.running import with_preceding_max
from shelfcast.operators.salting import salted_join
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import INGEST_SEQ, SKU_DATE_KEY, STOCK
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored_tables import AppendLog, KeyedTable
from shelfcast.streaming.job import StreamJob, build_upsert_job
from shelfcast.streaming.sales import aggregate_deduplicated_weeks

_RECENCY_ORDER = ("date", INGEST_SEQ)


def stock_position(counts: DataFrame, output: Folder) -> StreamJob:
    """Maintain each SKU's latest snapshot, clipping negatives to zero. Handles out-of-order data."""
    latest_snapshot = F.max(F.struct(*_RECENCY_ORDER, *STOCK.values))
    positions = (
        drop_null_keys(counts, STOCK)
        .groupBy("sku_id")
        .agg(latest_snapshot.alias("newest"), F.count("*").alias("n_rows_seen"))
        .select("sku_id", "newest.*", "n_rows_seen")
    )
    return build_upsert_job(
        clip_negatives(positions, STOCK_QUANTITIES), ["sku_id"], output
    )


def weeks_of_cover(sales: DataFrame, counts: DataFrame, output: Folder) -> StreamJob:
    """Maintain weeks of cover per SKU and week: the week's latest on-hand units / its units sold.

    Both streams are unioned into one aggregation. Unlike a stream-stream join, this buffers no rows
    and needs no limit on the lag between the streams.
    """
    # Encode (date, ingestion order) as one number. A struct would force a sort of all sales.
    recency = F.unix_date("date") * F.lit(Decimal(2**64)) + F.col(INGEST_SEQ)
    snapshots = counts.select(
        *SKU_DATE_KEY,
        F.col("date").alias("snapshot_date"),
        "on_hand_units",
        recency.alias("recency"),
    )
    daily_sales = sales.select(*SKU_DATE_KEY, INGEST_SEQ, "units_sold")
    weeks = aggregate_deduplicated_weeks(
        daily_sales.unionByName(snapshots, allowMissingColumns=True),
        F.max("snapshot_date").alias("snapshot_date"),
        clip_lower(F.max_by("on_hand_units", "recency")).alias("on_hand_units"),
    )
    cover = (
        weeks.filter(F.isnotnull("snapshot_date"))
        .withColumn("weeks_of_cover", F.try_divide("on_hand_units", "weekly_units"))
        .drop("n_days")
    )
    return build_upsert_job(cover, list(SKU_DATE_KEY), output)


def risk_alerts(counts: DataFrame, demand: DataFrame, output: Folder) -> StreamJob:
    """Log every snapshot that changes its SKU's recommended action, given its horizon `demand`."""
    demand = materialize(demand)
    state_table = KeyedTable(output / "standing", ["sku_id"])
    alerts = AppendLog(output / "table")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_risk = add_risk_columns(
            salted_join(batch_df, demand, "sku_id", INGEST_SEQ)
        )
        new_events = materialize(
            with_risk.select(*batch_df.columns, "recommended_action")
        )
        events = new_events.withColumn("is_new", F.lit(True))
        if state_table.exists():
            previous_state = state_table.read().join(
                new_events.select("sku_id").distinct(), "sku_id", "left_semi"
            )
            events = events.unionByName(
                previous_state.withColumn("is_new", F.lit(False))
            )
        # Write alerts before state. The append is idempotent, so a restart in between is safe.
        alerts.append(_detect_action_changes(events), batch_id)
        state_table.upsert(
            get_latest_per_key(events.drop("is_new"), ["sku_id"], _RECENCY_ORDER)
        )

    valid_snapshots = drop_null_keys(counts, STOCK).select(
        INGEST_SEQ, *SKU_DATE_KEY, *STOCK_QUANTITIES
    )
    return StreamJob(valid_snapshots, process_batch, output, alerts)


def _detect_action_changes(events: DataFrame) -> DataFrame:
    """Return new snapshots that supersede the effective one and change the recommended action.

    The effective snapshot is the latest of those ingested earlier. A running maximum finds it
    without scanning all of a SKU's snapshots in one task, even if a stuck feed creates a hot key.
    """
    snapshot = F.struct(*_RECENCY_ORDER, "recommended_action")
    from_action = F.coalesce("in_force.recommended_action", F.lit(HEALTHY))
    is_late = is_true(F.col("date") < F.col("in_force.date"))
    return (
        with_preceding_max(events, [INGEST_SEQ], snapshot, "in_force", by=["sku_id"])
        .filter(
            F.col("is_new") & ~is_late & (F.col("recommended_action") != from_action)
        )
        .select(
            INGEST_SEQ,
            *SKU_DATE_KEY,
            *STOCK_QUANTITIES,
            from_action.alias("from_action"),
            F.col("recommended_action").alias("to_action"),
        )
    )
