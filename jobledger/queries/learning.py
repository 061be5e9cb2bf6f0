"""Queries for entity resolution, model fitting and imputation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobledger.learning import (
    bands,
    employers,
    entries,
    imputation,
    premiums,
    reposts,
    roles,
)
from jobledger.operators.joins import lookup_join
from jobledger.plans import marts
from jobledger.plans.postings import get_current_versions, facts, latest_captures
from jobledger.scratch import materialize
from jobledger.sources.dataset import Dataset
from jobledger.storage import Warehouse

EMPLOYER_NAMES = "intermediate.employer_names"
EMPLOYERS = "marts.dim_employers"
TITLE_ROLES = "intermediate.title_roles"
ROLE_PAY = "marts.pay_by_role"

# Postings created at or after this time are held out as the test set.
TEST_START = datetime(2026, 9, 1)


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each posting id to its group of reposts of the same job."""
    return reposts.repost_groups(Dataset(spark, data_dir).captures)


def company_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company names that differ only in case, whitespace or accent encoding."""
    return employers.find_spelling_variants(Dataset(spark, data_dir).captures)


def company_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mapping from company name to employer, matching across legal forms and typos."""
    resolved = employers.resolve_employers(Dataset(spark, data_dir).captures)
    return Warehouse.scratch(spark).publish(EMPLOYER_NAMES, resolved)


def dim_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the company dimension with each employer's name variants merged."""
    latest = latest_captures(Dataset(spark, data_dir).captures, marts.DIMENSION_INPUTS)
    employer_mapping = company_name_resolution(spark, data_dir)
    resolved = employers.with_employers(materialize(latest, "latest"), employer_mapping)
    dimension = marts.company_dimension(resolved).withColumnRenamed(
        "company", "employer"
    )
    return marts.sort_by_posting_count(
        Warehouse.scratch(spark).publish(EMPLOYERS, dimension)
    )


def _publish_roles_and_pay(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse.scratch(spark)
    postings = get_current_versions(Dataset(spark, data_dir).versions)
    title_roles = warehouse.publish(TITLE_ROLES, roles.extract_title_roles(postings))
    return title_roles, warehouse.publish(
        ROLE_PAY, roles.pay_by_role(postings, title_roles)
    )


def title_role_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current title's role and seniority, with role posting count and median pay."""
    title_roles, role_pay = _publish_roles_and_pay(spark, data_dir)
    renames = {"postings": "role_postings", "median_salary": "role_median_salary"}
    role_stats = role_pay.select("role", *renames).withColumnsRenamed(renames)
    return lookup_join(title_roles, role_stats, ["role"]).select(
        *title_roles.columns, *renames.values()
    )


def pay_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize titles, postings and pay quartiles per role."""
    return _publish_roles_and_pay(spark, data_dir)[1]


def entry_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each free-text entry to an employer and a role."""
    dataset = Dataset(spark, data_dir)
    return entries.resolve_entries(dataset.entries, dataset.captures)


def salary_level_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the salary bands of the three experience levels to the fact table."""
    return bands.fit_bands(facts(Dataset(spark, data_dir).versions))


def company_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's pay premium relative to the market, controlling for category mix."""
    return premiums.estimate_pay_premiums(facts(Dataset(spark, data_dir).versions))


def salary_imputation(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_START
) -> DataFrame:
    """Estimate pay for every current posting, including those with no salary."""
    return imputation.estimate_pay(Dataset(spark, data_dir).versions, test_from)


def category_imputation(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_START
) -> DataFrame:
    """Predict a category for every current posting, including those with no category."""
    return imputation.predict_categories(Dataset(spark, data_dir).versions, test_from)
