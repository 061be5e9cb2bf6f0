"""Estimate each company's pay premium over the market, controlling for its category mix.

The model is `log pay = a[category] + b[company]`, with a ridge penalty on `b`. For fixed `a`, a
company's optimal `b` is its shrunken mean residual. Substituting this leaves a linear system in `a`
alone, which converges in about ten iterations. The facts are read once and aggregated into *cells*:
one row per company and category, with its fact count `n`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.pay import MIN_ANNUAL_PAY, midpoint
from jobledger.operators.joins import HotColdSplit, lookup_join
from jobledger.operators.solver import conjugate_gradients
from jobledger.scratch import materialize

# Pseudo-count of market-rate postings added to each company.
SHRINKAGE = 5.0


def estimate_pay_premiums(facts: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Return each company's `posting_count` and `pay_factor`, where 1.1 means 10% above market."""
    cells = _centred_cells(facts)
    by_category = HotColdSplit(cells, ["category"])
    by_company = HotColdSplit(cells, ["company"])
    n = F.col("n")
    value = F.col("value")
    effect = F.col("effect")

    def compute_company_effects(df: DataFrame, residual: Column) -> DataFrame:
        effects = df.groupBy("company").agg(
            F.sum(n).alias("posting_count"),
            (F.sum(residual) / (F.sum(n) + shrinkage)).alias("effect"),
        )
        return materialize(effects, "effects")

    def matvec(vector: DataFrame) -> DataFrame:
        """Compute the matrix-vector product: the category offsets net of company effects."""
        with_effects = by_company.join(
            compute_company_effects(by_category.join(vector), n * value)
        )
        agg_exprs = F.sum(n).alias("n"), F.sum(n * effect).alias("taken")
        net_value = (n * value - F.col("taken")).alias("value")
        sums = with_effects.groupBy("category").agg(*agg_exprs)
        return sums.join(vector, "category").select("category", net_value)

    cell_share = n / (F.col("posting_count") + shrinkage)
    system = (
        by_company.join(compute_company_effects(cells, F.col("excess")))
        .groupBy("category")
        .agg(
            F.sum(n * (1 - cell_share)).alias("diagonal"),
            F.sum(-n * effect).alias("target"),
        )
    )
    category_offsets = conjugate_gradients(system, "category", matvec)
    fitted = compute_company_effects(
        by_category.join(category_offsets), F.col("excess") - n * value
    )
    return fitted.select("company", "posting_count", F.exp(effect).alias("pay_factor"))


def _centred_cells(facts: DataFrame) -> DataFrame:
    """Aggregate annual pay into cells, where `excess` sums log pay centred on the category mean."""
    is_valid = (
        F.isnotnull("company")
        & F.isnotnull("category")
        & (midpoint() >= MIN_ANNUAL_PAY)
    )
    cells = materialize(
        facts.filter(is_valid)
        .groupBy("company", "category")
        .agg(F.count("*").alias("n"), F.sum(F.log(midpoint())).alias("log_pay")),
        "cells",
    )
    means = cells.groupBy("category").agg((F.sum("log_pay") / F.sum("n")).alias("mean"))
    excess = (F.col("log_pay") - F.col("n") * F.col("mean")).alias("excess")
    with_means = lookup_join(cells, means, ["category"], "inner")
    return materialize(with_means.select("company", "category", "n", excess), "cells")
