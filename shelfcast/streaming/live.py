"""Build streaming jobs by name, using a landing folder as their source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.jobs.forecast import ForecastRun
from shelfcast.operators.cleaning import clean_products
from shelfcast.operators.risk import horizon_demand
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SALES, STOCK, TableSchema
from shelfcast.sources.text_files import stream_landing_lines
from shelfcast.streaming import intake, next_week, sales, stock
from shelfcast.streaming.job import StreamJob, read_landing_stream

CSV_LANDING_FOLDER = "csv"

STREAM_JOBS = (
    "csv_intake",
    "quality_counters",
    "sales_dedup",
    "weekly_demand",
    "plan_tracking",
    "next_week_features",
    "next_week_forecast",
    "stock_position",
    "risk_alerts",
    "weeks_of_cover",
)


@dataclass(frozen=True)
class LandingZone:
    """The landing folder for incoming data, together with the static `inputs`.

    Parquet files land in `sales_daily/` and `inventory_snapshots/`, CSV files in `csv/<feed>/`.
    """

    folder: Folder
    inputs: Inputs

    def job(self, name: str, output: Folder) -> StreamJob:
        """Build one of `STREAM_JOBS`, with its checkpoint and tables in `<output>/streams/<name>`."""
        inputs = self.inputs
        job_dir = output / "streams" / name
        match name:
            case "csv_intake":
                return intake.csv_intake(
                    stream_landing_lines(self.folder / CSV_LANDING_FOLDER), job_dir
                )
            case "quality_counters":
                return sales.quality_counters(self._rows(SALES), job_dir)
            case "sales_dedup":
                products = clean_products(inputs.products)
                return sales.deduplicated_sales(
                    self._rows(SALES), products, inputs.calendar, job_dir
                )
            case "weekly_demand":
                return sales.weekly_demand(self._rows(SALES), job_dir)
            case "plan_tracking":
                return sales.plan_tracking(
                    self._rows(SALES), inputs.plan_archive, job_dir
                )
            case "next_week_features":
                return next_week.next_week_features(self._rows(SALES), job_dir)
            case "next_week_forecast":
                model = ForecastRun.latest(output).model()
                return next_week.next_week_forecast(self._rows(SALES), model, job_dir)
            case "stock_position":
                return stock.stock_position(self._rows(STOCK), job_dir)
            case "risk_alerts":
                return stock.risk_alerts(
                    self._rows(STOCK), horizon_demand(inputs.plan), job_dir
                )
            case "weeks_of_cover":
                return stock.weeks_of_cover(
                    self._rows(SALES), self._rows(STOCK), job_dir
                )
        raise ValueError(f"choose a job from {', '.join(STREAM_JOBS)}, not {name}")

    def _rows(self, table: TableSchema) -> DataFrame:
        return read_landing_stream(self.folder / table.name, table.ddl)
