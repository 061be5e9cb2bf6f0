"""Metrics and pay statistics on the fact table."""

from pyspark.sql import DataFrame, SparkSession

from jobledger.jobs.build import publish_calendar
from jobledger.plans import keywords, metrics, pay
from jobledger.plans.postings import get_current_versions, facts
from jobledger.sources.dataset import Dataset
from jobledger.storage import Warehouse

CUBE = "marts.metrics_cube"


def metric_query_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average salary and active postings by posting creation date."""
    dataset = Dataset(spark, data_dir)
    return metrics.query_metrics(
        facts(dataset.versions), ["avg_salary", "active_postings"], ["metric_day"]
    )


def metrics_by_time_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average salary and active postings by creation week, month, quarter and year."""
    return metrics.by_time_grain(facts(Dataset(spark, data_dir).versions))


def metrics_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average salary and active postings per posting, company and category, and overall."""
    return metrics.by_entity(facts(Dataset(spark, data_dir).versions))


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metrics cube over company, category and month, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return Warehouse.scratch(spark).publish(CUBE, metrics.cube(facts(dataset.versions)))


def metrics_on_time_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the metrics to the published time spine, filling gaps and adding a running total."""
    dataset = Dataset(spark, data_dir)
    return metrics.on_calendar(
        facts(dataset.versions), publish_calendar(Warehouse.scratch(spark))
    )


def metrics_trailing_28_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics and distinct companies per category over a rolling 28-day window."""
    return metrics.rolling_metrics(facts(Dataset(spark, data_dir).versions), days=28)


def metrics_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly metrics with the previous month."""
    return metrics.month_over_month(facts(Dataset(spark, data_dir).versions))


def metrics_as_of_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics per category as of the start of each day in the history."""
    return metrics.restated_daily(Dataset(spark, data_dir).versions)


def experience_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category by experience level, with the median pay per level."""
    return pay.pay_by_experience_level(facts(Dataset(spark, data_dir).versions))


def top_companies_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies per category by fact row count, with their share and pay."""
    return pay.top_companies(facts(Dataset(spark, data_dir).versions), places=10)


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current postings whose pay is an outlier within their category."""
    return pay.find_pay_outliers(Dataset(spark, data_dir).versions)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pay percentiles per category and experience level."""
    return pay.percentile_estimates(facts(Dataset(spark, data_dir).versions))


def description_keyword_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequency, relevance and pay for description unigrams and bigrams per category."""
    return keywords.keyword_demand(
        get_current_versions(Dataset(spark, data_dir).versions)
    )
