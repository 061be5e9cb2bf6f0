"""Queries that run each streaming job until all of its input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from jobledger.sources.dataset import STAGING_POSTINGS, RAW_POSTINGS, PAGES, Dataset
from jobledger.storage import Warehouse
from jobledger.streaming import monitors, pages, postings


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages into an empty raw table and return its contents."""
    dataset = Dataset(spark, data_dir)
    return pages.ingest_pages(Warehouse.scratch(spark), dataset.stream(PAGES)).read()


def stream_paging_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stream's accepted and pending pages per run and term, with reasons."""
    warehouse = Warehouse.scratch(spark)
    pages.ingest_pages(warehouse, Dataset(spark, data_dir).stream(PAGES))
    return warehouse.read(pages.PAGING_PROGRESS)


def stream_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each posting's latest capture and capture count."""
    dataset = Dataset(spark, data_dir)
    return postings.track_latest(
        Warehouse.scratch(spark), dataset.stream(RAW_POSTINGS)
    ).read()


def stream_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history, correcting it for late-arriving captures."""
    dataset = Dataset(spark, data_dir)
    return postings.track_versions(
        Warehouse.scratch(spark), dataset.stream(RAW_POSTINGS)
    ).read()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the periods during which each posting was continuously listed."""
    dataset = Dataset(spark, data_dir)
    return postings.track_spells(
        Warehouse.scratch(spark), dataset.stream(RAW_POSTINGS)
    ).read()


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track average salary and posting count by creation date and category as postings change."""
    captures_df = Dataset(spark, data_dir).stream(RAW_POSTINGS)
    return monitors.track_daily_metrics(Warehouse.scratch(spark), captures_df).read()


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track nulls, missing salaries and duplicate IDs per load."""
    captures_df = Dataset(spark, data_dir).stream(RAW_POSTINGS)
    return monitors.track_load_quality(Warehouse.scratch(spark), captures_df).read()


def stream_salary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per new salary range in the buffered captures of a known posting."""
    dataset = Dataset(spark, data_dir)
    captures_df = dataset.stream(STAGING_POSTINGS)
    history_df = dataset.versions
    return monitors.alert_on_pay(
        Warehouse.scratch(spark), captures_df, history_df
    ).read()
