"""Queries that build and publish the warehouse models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobledger.jobs import build, cycle, exports, incremental
from jobledger.plans import checks, marts, postings
from jobledger.queries.setting import SNAPSHOT_TIME, create_seeded_warehouse
from jobledger.scratch import materialize, new_scratch_path
from jobledger.session import create_small_dataframe, run_concurrently
from jobledger.sources.dataset import (
    STAGING_POSTINGS,
    RAW_POSTINGS,
    SNAPSHOT_POSTINGS,
    Dataset,
)
from jobledger.storage import Warehouse
from jobledger.storage.warehouse import HISTORY_TABLE, RAW_TABLE


def _dimension_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.latest_captures(
        Dataset(spark, data_dir).captures, marts.DIMENSION_INPUTS
    )


def staged_postings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the typed staging model. With `strict`, fail on an unparseable `created` value."""
    return build.publish_staged(
        Warehouse.scratch(spark), Dataset(spark, data_dir).captures, strict
    )


def postings_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest capture of each posting."""
    return build.publish_deduplicated(
        Warehouse.scratch(spark), Dataset(spark, data_dir).captures
    )


def postings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current versions from the SCD Type 2 history."""
    return build.publish_current(
        Warehouse.scratch(spark), Dataset(spark, data_dir).versions
    )


def fact_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table of enriched current postings that have both salary bounds."""
    current_df = postings.get_current_versions(Dataset(spark, data_dir).versions)
    return build.publish_facts(Warehouse.scratch(spark), current_df)


def dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the company dimension and return it sorted by descending posting count."""
    latest_df = _dimension_inputs(spark, data_dir)
    return marts.sort_by_posting_count(
        build.publish_companies(Warehouse.scratch(spark), latest_df)
    )


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category dimension and return it sorted by descending posting count."""
    latest_df = _dimension_inputs(spark, data_dir)
    return marts.sort_by_posting_count(
        build.publish_categories(Warehouse.scratch(spark), latest_df)
    )


def category_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize postings, companies and salaries per category, by descending posting count."""
    dataset = Dataset(spark, data_dir)
    return marts.sort_by_posting_count(
        build.publish_summary(
            Warehouse.scratch(spark), postings.facts(dataset.versions)
        )
    )


def category_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the postings-by-category bar chart series from the published summary."""
    warehouse = Warehouse.scratch(spark)
    build.publish_summary(warehouse, postings.facts(Dataset(spark, data_dir).versions))
    return exports.export_chart(warehouse, new_scratch_path(spark, "chart"))


def dim_companies_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the buffered captures to the stored company dimension and return the changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    incremental.refresh_companies(warehouse, dataset.captures)
    return incremental.refresh_companies(warehouse, dataset.buffered)


def dim_categories_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the buffered captures to the stored category dimension and return the changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    incremental.refresh_categories(warehouse, dataset.captures)
    return incremental.refresh_categories(warehouse, dataset.buffered)


def facts_against_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fact row's maximum salary with its company and category averages."""
    dataset = Dataset(spark, data_dir)
    latest_df = materialize(_dimension_inputs(spark, data_dir), "latest")
    return marts.join_dimension_averages(
        postings.facts(dataset.versions),
        marts.company_dimension(latest_df),
        marts.category_dimension(latest_df),
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-category posting counts between the dimension and the summary."""
    dataset = Dataset(spark, data_dir)
    return marts.reconcile(
        _dimension_inputs(spark, data_dir), postings.facts(dataset.versions)
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a full build, including the snapshot, and return the fact table."""
    warehouse = create_seeded_warehouse(
        Dataset(spark, data_dir), RAW_POSTINGS, SNAPSHOT_POSTINGS
    )
    build.build(warehouse, run_time, trust_time=True)
    return warehouse.read(build.FACTS)


def model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine models without taking a snapshot and return their row counts."""
    warehouse = create_seeded_warehouse(
        Dataset(spark, data_dir), RAW_POSTINGS, SNAPSHOT_POSTINGS
    )
    build.refresh_models(warehouse)
    return warehouse.row_counts(build.MODELS)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every relation under its layer's name and return the SQL data dictionary."""
    warehouse = create_seeded_warehouse(
        Dataset(spark, data_dir), RAW_POSTINGS, SNAPSHOT_POSTINGS
    )
    build.refresh_models(warehouse)
    return warehouse.dictionary([RAW_TABLE, HISTORY_TABLE, *build.MODELS])


def daily_warehouse_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salaries by category after each buffered load is applied to the history and marts."""
    warehouse = create_seeded_warehouse(
        Dataset(spark, data_dir), RAW_POSTINGS, SNAPSHOT_POSTINGS, STAGING_POSTINGS
    )
    cycle.run_cycle(warehouse, clock=lambda: SNAPSHOT_TIME)
    return warehouse.read(cycle.PAY_BY_LOAD)


def checked_build(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report the relations a checked build publishes from all raw rows and from complete rows."""
    captures_df = Dataset(spark, data_dir).captures

    def run_build(label: str, df: DataFrame) -> list[tuple]:
        counts = build.checked_build(Warehouse.scratch(spark), run_time, df).built
        return [
            (
                label,
                name.split(".")[1],
                "built" if name in counts else "skipped",
                counts.get(name),
            )
            for name in build.RELATIONS
        ]

    raw_report, cleaned_report = run_concurrently(
        spark,
        lambda: run_build("as_is", captures_df),
        lambda: run_build("cleaned", checks.filter_complete_captures(captures_df)),
    )
    schema = "attempt string, relation string, status string, row_count long"
    return create_small_dataframe(spark, raw_report + cleaned_report, schema)
