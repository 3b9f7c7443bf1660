"""Acquisition cohort jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import cohorts
from tidepool.sources.tables import Tables

AS_OF = "2026-02-01"


def _cube(spark: SparkSession, data_dir: str, as_of=AS_OF, horizons=cohorts.HORIZONS) -> DataFrame:
    t = Tables(spark, data_dir)
    return cohorts.build_cube(t.installs, t.game_events, t.campaign_spend, as_of, horizons)


def cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort cube: installs, cost, revenue, payers and retention per group and horizon."""
    return cohorts.publish_cube(_cube(spark, data_dir))


def ua_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition report per media source: installs, cost, CPI, ROAS, payer %, retention % and CPA at days 1, 7, 30."""
    return cohorts.ua_report(_cube(spark, data_dir, horizons=(0, 1, 7, 30)))


def cohort_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs, cost, CPI, daily averages and youngest-cohort age per platform and media source."""
    return cohorts.cohort_spend(_cube(spark, data_dir, horizons=(0,)), AS_OF)


def cohort_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, revenue and ROAS per media source and horizon."""
    return cohorts.cohort_roas(_cube(spark, data_dir))


def payer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time payers and their share of installs per platform, media source and horizon."""
    return cohorts.payer_conversion(_cube(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active on day N and their share of installs per platform, country and horizon."""
    return cohorts.cohort_retention(_cube(spark, data_dir))


def payer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained payers on day N as a share of lifetime payers per media source."""
    return cohorts.payer_retention(_cube(spark, data_dir))


def cohort_cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per first-time payer per campaign and horizon."""
    return cohorts.cohort_cpa(_cube(spark, data_dir))


def cohort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Sunday) ROAS per horizon, masked until the youngest cohort of the week is old enough."""
    return cohorts.cohort_series(_cube(spark, data_dir), AS_OF)


def matured_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ROAS per horizon over install dates old enough to have reached it."""
    return cohorts.matured_total(_cube(spark, data_dir), AS_OF)


def month_spend_projection(spark: SparkSession, data_dir: str, as_of: str = "2026-01-20") -> DataFrame:
    """Month-to-date spend per active day projected to the whole month, per media source."""
    return cohorts.month_spend_projection(Tables(spark, data_dir).campaign_spend, as_of)


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, installs and CPI per media source over the last full calendar month."""
    t = Tables(spark, data_dir)
    return cohorts.period_report(t.campaign_spend, t.installs, AS_OF)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices for install version and media source with user totals and the default version."""
    return cohorts.facet_values(Tables(spark, data_dir).installs)


def filtered_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort ROAS per media source and horizon under the dashboard's default filter."""
    t = Tables(spark, data_dir)
    cube = cohorts.apply_cohort_filter(
        _cube(spark, data_dir),
        t.campaign_spend,
        AS_OF,
        date_range=("2025-06-01", "2025-12-31"),
        platforms=["Android"],
        is_test_campaign=False,
    )
    return cohorts.filtered_roas(cube)


def weekly_roas_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohort ROAS by install week: the smallest end-to-end report."""
    cube = _cube(spark, data_dir)
    series = cohorts.cohort_series(cube, AS_OF)
    return series.filter(F.col("horizon").isin(-1, 0, 7, 30))


def cohort_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly payer conversion, retention and payer retention per horizon."""
    return cohorts.cohort_trends(_cube(spark, data_dir), AS_OF)


def acquisition_period_review(spark: SparkSession, data_dir: str, weeks: int = 10, month: str = "2025-09") -> DataFrame:
    """ROAS and retention per media source over the last full month, the last weeks and a named month."""
    return cohorts.period_review(_cube(spark, data_dir, horizons=(7,)), cohorts.review_periods(AS_OF, weeks, month))
