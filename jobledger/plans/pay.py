"""Pay distribution reports on the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.pay import JUNIOR, MID_LEVEL, SENIOR, has_salary, midpoint
from jobledger.operators.joins import lookup_join
from jobledger.operators.ranks import count_ranks, exact_quantiles
from jobledger.operators.sizing import merge_group
from jobledger.plans.metrics import aggregate_measures, metric_columns
from jobledger.plans.postings import is_open

PERCENTILES = [10, 25, 50, 75, 90]

# KLL sketch size that keeps the percentile rank error below 0.2% of the group size.
_QUANTILE_SKETCH_SIZE = 2_000


def pay_by_experience_level(facts: DataFrame) -> DataFrame:
    """Compute the fact count and exact median pay per category, pivoted by experience level."""
    levels = {"junior": JUNIOR, "mid": MID_LEVEL, "senior": SENIOR}
    medians = exact_quantiles(
        facts.withColumn("midpoint", midpoint()),
        ["category", "experience_level"],
        "midpoint",
        {"median": 0.5},
    )

    def get_level_value(level: str, column: str):
        return F.max(F.when(F.col("experience_level") == level, F.col(column)))

    return medians.groupBy("category").agg(
        *[
            F.coalesce(get_level_value(level, "total"), F.lit(0)).alias(f"{name}_count")
            for name, level in levels.items()
        ],
        (F.coalesce(get_level_value(SENIOR, "total"), F.lit(0)) / F.sum("total")).alias(
            "senior_share"
        ),
        *[
            get_level_value(level, "median").alias(f"{name}_median")
            for name, level in levels.items()
        ],
    )


def find_pay_outliers(history: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return open versions with pay over `iqr_multiplier` IQRs outside their category's quartiles."""
    salaried = history.filter(is_open() & has_salary()).select(
        "dbt_scd_id", "posting_id", "category", midpoint().alias("midpoint")
    )
    quartiles = exact_quantiles(
        salaried, ["category"], "midpoint", {"q1": 0.25, "q3": 0.75}
    )
    pay = F.col("midpoint")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(pay < q1 - margin, "low").when(pay > q3 + margin, "high")
    return (
        lookup_join(salaried, quartiles, ["category"], "inner", nulls_match=True)
        .select(*salaried.columns, "q1", "q3", side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def percentile_estimates(facts: DataFrame) -> DataFrame:
    """Estimate pay percentiles per category and level, with a category rollup as level `All`."""
    level = F.col("experience_level")
    sketch = F.col("sketch")
    pay = F.nanvl(midpoint(), F.lit(float("inf")))
    partial_sketches = facts.groupBy("category", level, merge_group()).agg(
        F.count("*").alias("rows"),
        F.kll_sketch_agg_double(pay, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketches = partial_sketches.groupingSets(
        [["category", level], ["category"]], "category", level
    ).agg(
        F.sum("rows").alias("posting_count"),
        F.kll_merge_agg_double(sketch, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    return merged_sketches.select(
        "category",
        F.coalesce(level, F.lit("All")).alias("experience_level"),
        "posting_count",
        *[
            F.kll_sketch_get_quantile_double(sketch, F.lit(percentile / 100)).alias(
                f"p{percentile}"
            )
            for percentile in PERCENTILES
        ],
    )


def top_companies(facts: DataFrame, places: int = 10) -> DataFrame:
    """Return the top companies by fact count in each category, including ties at the cutoff.

    Ranks are derived from a histogram of the counts, so no task sorts a category's companies.
    """
    companies = aggregate_measures(
        facts.filter(F.col("company").isNotNull()), "category", "company"
    ).select(
        "category",
        "company",
        F.col("midpoint_count").alias("posting_count"),
        *metric_columns(["avg_salary"]),
    )
    ranks = count_ranks(companies, ["category"], "posting_count", descending=True)
    top_ranks = ranks.filter(F.col("rank") <= places)
    join_keys = ["category", "posting_count"]
    return lookup_join(
        companies, top_ranks, join_keys, "inner", nulls_match=True
    ).select(
        "category",
        "company",
        F.col("rank").alias("company_rank"),
        "posting_count",
        (F.col("posting_count") / F.col("total")).alias("category_share"),
        "avg_salary",
    )
