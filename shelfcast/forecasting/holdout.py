"""Time-based train/test splits, so that test data is always later than training data."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_constant, shift_weeks, week_ending
from shelfcast.operators.features import build_features, drop_warmup, naive_baseline
from shelfcast.operators.weekly import fill_missing_weeks, aggregate_weekly_sales
from shelfcast.sources.scratch import materialize

# Length of both the forecast horizon and the holdout period.
HORIZON_WEEKS = 6


@dataclass(frozen=True)
class Split:
    """A train/test split with one cutoff date for all SKUs. The cutoff is None for empty input."""

    rows: DataFrame
    cutoff: datetime.date | None
    horizon: int

    @property
    def cutoff_day(self) -> Column:
        """The cutoff as a literal, which enables predicate pushdown."""
        return date_constant(self.cutoff)

    @property
    def is_train(self) -> Column:
        """Whether a row is dated on or before the cutoff."""
        return F.col("date") <= self.cutoff_day

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(self.is_train)

    @property
    def test(self) -> DataFrame:
        """The holdout rows."""
        return self.rows.filter(~self.is_train)

    def labelled(self) -> DataFrame:
        """Return all rows with a `split_name` column set to `train` or `test`."""
        return self.rows.withColumn(
            "split_name", F.when(self.is_train, "train").otherwise("test")
        )

    def previous(self) -> "Split":
        """Return the split one horizon earlier, excluding this split's test rows."""
        previous_cutoff = self.cutoff and self.cutoff - datetime.timedelta(
            weeks=self.horizon
        )
        return Split(self.train, previous_cutoff, self.horizon)


def prepare_model_rows(weekly_df: DataFrame) -> DataFrame:
    """Build features, drop warm-up weeks, and materialize for reuse in fitting and scoring."""
    return materialize(drop_warmup(build_features(weekly_df)))


def full_week_split(daily_df: DataFrame, season_lag: int = 1) -> Split:
    """Build a weekly split from cleaned daily sales, dropping the last week if it is incomplete.

    Also adds `seasonal_pred`, the units sold `season_lag` weeks earlier, where available.
    """
    days_to_week_end = F.min(F.datediff(week_ending("date"), "date")).alias(
        "days_short"
    )
    weekly_df = fill_missing_weeks(aggregate_weekly_sales(daily_df, days_to_week_end))
    seasonal_df = weekly_df.withColumn("seasonal_pred", naive_baseline(season_lag))
    # Features use only past data, so they can be built before the last date is known.
    features_df = materialize(build_features(seasonal_df))
    (last_date,) = features_df.agg(
        F.max(F.date_sub("date", F.col("days_short")))
    ).first()
    full_weeks_df = features_df.filter(F.col("date") <= date_constant(last_date))
    return time_split(drop_warmup(full_weeks_df.drop("days_short")))


def time_split(df: DataFrame, horizon: int = HORIZON_WEEKS) -> Split:
    """Hold out the last `horizon` weeks of a materialized DataFrame."""
    (cutoff,) = df.agg(shift_weeks(F.max("date"), -horizon)).first()
    return Split(df, cutoff, horizon)
