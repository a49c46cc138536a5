"""Schema definitions and required-column validation for the tables that jobs read."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ingestion metadata on raw extracts: a unique arrival sequence number, which defines "first" and
# "last", and the load date.
INGEST_SEQ = "ingest_seq"
LOADED_ON = "loaded_on"
LOADER_COLUMNS = {INGEST_SEQ: "bigint", LOADED_ON: "date"}

SKU_DATE_KEY = ("sku_id", "date")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class TableSchema:
    """A table's name, required columns and their types, and intended key columns."""

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    is_extract: bool = False
    other_names: tuple[str, ...] = ()

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.keys]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, including ingestion metadata columns for extracts."""
        columns = (
            {**LOADER_COLUMNS, **self.columns} if self.is_extract else self.columns
        )
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

    def require_columns(self, df: DataFrame) -> None:
        """Raise `MissingColumnsError` if `df` lacks any required column."""
        missing = [name for name in self.columns if name not in df.columns]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks the required column(s) {', '.join(missing)}; "
                f"it has {', '.join(df.columns) or 'none'}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate required columns and cast them to their declared types. Others pass through."""
        self.require_columns(df)
        actual_types = dict(df.dtypes)
        casts = {
            name: F.col(name).cast(data_type)
            for name, data_type in self.columns.items()
            if actual_types[name] != data_type
        }
        return df.withColumns(casts) if casts else df


SALES = TableSchema(
    "sales_daily",
    {
        "date": "date",
        "sku_id": "string",
        "units_sold": "double",
        "revenue": "double",
        "unit_price": "double",
        "promo_flag": "int",
    },
    keys=SKU_DATE_KEY,
    is_extract=True,
)

PRODUCTS = TableSchema(
    "sku_master",
    {
        "sku_id": "string",
        "category": "string",
        "subcategory": "string",
        "launch_date": "date",
        "unit_cost": "double",
        "list_price": "double",
    },
    keys=("sku_id",),
    is_extract=True,
)

STOCK = TableSchema(
    "inventory_snapshots",
    {
        "date": "date",
        "sku_id": "string",
        "on_hand_units": "bigint",
        "on_order_units": "bigint",
        "lead_time_days": "int",
        "reorder_point": "bigint",
    },
    keys=SKU_DATE_KEY,
    is_extract=True,
)

CALENDAR = TableSchema(
    "retail_calendar",
    {
        "date": "date",
        "week": "int",
        "month": "int",
        "season": "string",
        "is_holiday": "int",
        "promo_event": "string",
    },
    keys=("date",),
    other_names=("calendar",),
)

DEMAND_PLAN = TableSchema(
    "demand_plan",
    {"sku_id": "string", "date": "date", "planned_units": "double"},
    keys=SKU_DATE_KEY,
)

PLAN_ARCHIVE = TableSchema(
    "plan_archive",
    {"issued_on": "date", **DEMAND_PLAN.columns},
    keys=("issued_on", *SKU_DATE_KEY),
)

FORECAST = TableSchema(
    "forecast_forward",
    {"sku_id": "string", "date": "date", "forecast": "double"},
    keys=SKU_DATE_KEY,
)

DELIVERED_LINES = TableSchema(
    "extract_lines",
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    keys=("line_id",),
)

RISK = TableSchema(
    "risk_scoring",
    {
        "sku_id": "string",
        "horizon_demand": "double",
        "on_hand_units": "bigint",
        "on_order_units": "bigint",
        "available_stock": "bigint",
        "stockout_risk": "int",
        "overstock_risk": "int",
        "recommended_action": "string",
    },
    keys=("sku_id",),
)

BACKTEST_REPORT = TableSchema(
    "backtest_results",
    {
        "model_name": "string",
        "horizon_weeks": "int",
        "train_rows": "bigint",
        "test_rows": "bigint",
        "train_period_end": "string",
        "baseline_wape": "double",
        "baseline_bias": "double",
        "model_wape": "double",
        "model_bias": "double",
        "model_beats_baseline": "boolean",
        "wape_improvement_pct": "double",
    },
)

FEATURE_IMPORTANCE = TableSchema(
    "feature_importance",
    {"feature": "string", "importance": "double", "importance_rank": "int"},
    keys=("feature",),
)

# Maps each CSV landing folder to its target table.
FEEDS = {"sales": SALES, "stock": STOCK, "products": PRODUCTS}

EXTRACT_TABLES = (SALES, PRODUCTS, CALENDAR, STOCK)


class Extracts(NamedTuple):
    """The four raw input tables for data preparation."""

    sales: DataFrame
    products: DataFrame
    calendar: DataFrame
    stock: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {table.name: df for table, df in zip(EXTRACT_TABLES, self, strict=True)}

    def map_feeds(self, func: Callable[[DataFrame], DataFrame]) -> "Extracts":
        """Apply `func` to the incrementally loaded tables: sales, products and stock."""
        return Extracts(
            func(self.sales), func(self.products), self.calendar, func(self.stock)
        )
