"""Dimension tables, summary marts and the calendar."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.pay import has_salary, midpoint, pay_range, round_to_dollars
from jobledger.operators.joins import lookup_join
from jobledger.operators.ranks import count_ranks
from jobledger.operators.retractable import RetractableAggregates
from jobledger.scratch import materialize

# Date range of the daily calendar: start inclusive, end exclusive.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 1, 1)

# Posting columns required to build the dimensions.
DIMENSION_INPUTS = ["posting_id", "company", "category", "salary_min", "salary_max"]

# SQL equivalent of `sort_by_posting_count`.
MART_SORT_ORDER = "posting_count DESC, 1"


def _build_dimension(postings: DataFrame, key: str, other: str) -> DataFrame:
    return (
        postings.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("posting_count"),
            F.count_distinct(other).alias(f"{other}_count"),
            *[
                round_to_dollars(F.avg(bound)).alias(f"avg_{bound}")
                for bound in ("salary_max", "salary_min")
            ],
        )
    )


def company_dimension(postings: DataFrame) -> DataFrame:
    """Compute posting count, category count and average salary bounds per company.

    Postings without a salary are included.
    """
    return _build_dimension(postings, "company", other="category")


def category_dimension(postings: DataFrame) -> DataFrame:
    """Compute posting count, company count and average salary bounds per category.

    Postings without a salary are included.
    """
    return _build_dimension(postings, "category", other="company")


def category_summary(facts: DataFrame) -> DataFrame:
    """Compute posting count, company count and salary statistics per category, including null.

    `avg_salary` averages rounded midpoints and is rounded again, unlike the metric of that name.
    """
    salary_aggs = {
        "avg_salary": F.avg("salary_midpoint"),
        "min_salary": F.min("salary_min"),
        "max_salary": F.max("salary_max"),
        "avg_range": F.avg(pay_range()),
    }
    return facts.groupBy("category").agg(
        F.count("*").alias("posting_count"),
        F.count_distinct("company").alias("company_count"),
        *[round_to_dollars(expr).alias(name) for name, expr in salary_aggs.items()],
    )


def _dimension_aggregates(key: str, other: str) -> RetractableAggregates:
    return (
        RetractableAggregates(key, where=F.isnotnull(key))
        .count("posting_count")
        .distinct(f"{other}_count", F.col(other))
        .mean("avg_salary_max", F.col("salary_max"))
        .mean("avg_salary_min", F.col("salary_min"))
    )


def company_aggregates() -> RetractableAggregates:
    """Define `company_dimension`, before rounding, as retractable aggregates."""
    return _dimension_aggregates("company", other="category")


def category_aggregates() -> RetractableAggregates:
    """Define `category_dimension`, before rounding, as retractable aggregates."""
    return _dimension_aggregates("category", other="company")


def summary_aggregates() -> RetractableAggregates:
    """Define `category_summary`, before final rounding, as retractable aggregates.

    The input is open versions that have not been enriched yet.
    """
    return (
        RetractableAggregates("category", where=has_salary())
        .count("posting_count")
        .distinct("company_count", F.col("company"))
        .mean("avg_salary", round_to_dollars(midpoint()))
        .least("min_salary", round_to_dollars(F.col("salary_min")))
        .greatest("max_salary", round_to_dollars(F.col("salary_max")))
        .mean("avg_range", pay_range())
    )


def sort_by_posting_count(mart: DataFrame) -> DataFrame:
    """Sort a mart for storage and display: posting count descending, then key (first column)."""
    return mart.orderBy(F.desc("posting_count"), mart.columns[0])


def chart_series(summary: DataFrame) -> DataFrame:
    """Rank categories by ascending posting count for the bar chart. Ties share a position."""
    ranks = count_ranks(summary, [], "posting_count", descending=False)
    return lookup_join(summary, ranks, ["posting_count"]).select(
        "category", "posting_count", F.col("rank").alias("bar_position")
    )


def calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build a date spine with one row per day from `start` (inclusive) to `end` (exclusive)."""
    day_offsets = spark.range(0, max((end - start).days, 0), numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def join_dimension_averages(
    facts: DataFrame, companies: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compare each fact's `salary_max` with its company and category averages."""
    by_company = companies.select(
        "company",
        F.col("posting_count").alias("company_postings"),
        F.col("avg_salary_max").alias("company_avg_salary_max"),
    )
    by_category = categories.select(
        "category", F.col("avg_salary_max").alias("category_avg_salary_max")
    )
    fact_cols = ["posting_id", "dbt_valid_from", "company", "category", "salary_max"]
    # Each join reads its inputs more than once, so materialize them to avoid recomputation.
    by_company, by_category = (
        materialize(df, "dimension") for df in (by_company, by_category)
    )
    with_category = materialize(
        lookup_join(facts.select(*fact_cols), by_category, ["category"]), "facts"
    )
    return lookup_join(with_category, by_company, ["company"]).select(
        *fact_cols,
        "company_postings",
        "company_avg_salary_max",
        "category_avg_salary_max",
        (F.col("salary_max") - F.col("company_avg_salary_max")).alias("gap_to_company"),
        (F.col("salary_max") - F.col("category_avg_salary_max")).alias(
            "gap_to_category"
        ),
    )


def reconcile(postings: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile posting counts between the latest captures and the facts, per category.

    A fact matches a salaried latest capture with the same non-null id and the same category. Both
    sides are counted by that composite key in one aggregation, so no join is needed.
    """
    keys = ["category", "posting_id"]
    side = F.when(has_salary(), "salaried").otherwise("unsalaried")
    unioned = postings.select(*keys, side.alias("side")).unionByName(
        facts.select(*keys, F.lit("fact").alias("side"))
    )
    counts = unioned.groupBy(*keys).agg(
        *[
            F.count_if(F.col("side") == name).alias(name)
            for name in ("salaried", "unsalaried", "fact")
        ]
    )
    salaried_count = F.col("salaried")
    unsalaried_count = F.col("unsalaried")
    fact_count = F.col("fact")
    is_matched = (
        F.col("posting_id").isNotNull() & (salaried_count > 0) & (fact_count > 0)
    )
    return counts.groupBy("category").agg(
        F.sum(salaried_count + unsalaried_count).alias("latest_count"),
        F.sum(unsalaried_count).alias("latest_unsalaried"),
        F.sum(fact_count).alias("fact_count"),
        F.sum(F.when(is_matched, 0).otherwise(salaried_count)).alias("latest_only"),
        F.sum(F.when(is_matched, 0).otherwise(fact_count)).alias("fact_only"),
    )
