"""Impute missing pay and categories for postings.

Every open version is a `train`, `test` or `fill` row. Fill rows are missing the value. Of the rest,
recent rows are held out as the test set, so that predictions can be evaluated on unseen postings.
"""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.pay import MIN_ANNUAL_PAY, midpoint
from jobledger.functions.text import collapse_whitespace, words
from jobledger.functions.times import timestamp_ntz_literal
from jobledger.operators.joins import lookup_join
from jobledger.operators.sizing import repartition_small_input
from jobledger.plans.postings import is_open
from jobledger.scratch import materialize

TRAIN, TEST, FILL = "train", "test", "fill"

# Words are hashed into a fixed number of features, so the pay model doesn't grow with the data.
_PAY_FEATURES = 2**10

# A term votes for a category only to the extent that its lift exceeds this threshold.
_MIN_LIFT = 1.5

# With many categories, some co-occur with a term by chance. A category with less than this share of
# the term's occurrences must therefore exceed its expected count by this many standard deviations.
# There is no limit on how many categories can qualify.
_CLEAR_SHARE, _CLEAR_EXCESS = 0.05, 5

_PAY_FACTORS = ("company", "location")

# Pseudo-count of postings that shrinks each company, location or term estimate towards its prior.
_SHRINKAGE = 3

# Cap on a posting's log-pay residual, to limit the impact of typos on company and location effects.
_MAX_RESIDUAL = 0.5


def _assign_split(is_missing: Column, test_from: datetime) -> Column:
    is_recent = F.col("created") >= timestamp_ntz_literal(test_from)
    return (
        F.when(is_missing, FILL).when(is_recent, TEST).otherwise(TRAIN).alias("row_use")
    )


def _prefixed_words(column: str) -> Column:
    return F.transform(
        words(F.col(column)), lambda word: F.concat(F.lit(f"{column}:"), word)
    )


def _hash_features(df: DataFrame, terms: Column, num_features: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(df.withColumn("terms", terms))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def estimate_pay(history: DataFrame, test_from: datetime) -> DataFrame:
    """Return a `predicted_midpoint` for every open version, fitted on the train rows' annual pay.

    Fits a single-pass ridge regression of log pay on title words and category, then adds the
    shrunken mean residual by company and then by location.
    """
    actual = F.col("actual_midpoint")
    is_train = F.col("row_use") == TRAIN
    is_finite = F.abs(actual) < float("inf")
    log_pay = F.when(is_train & is_finite & (actual >= MIN_ANNUAL_PAY), F.log(actual))
    dataset = (
        history.filter(is_open())
        .withColumn("actual_midpoint", midpoint())
        .select("*", _assign_split(actual.isNull(), test_from))
        .withColumns(
            {
                "label": log_pay,
                **{name: collapse_whitespace(F.lower(name)) for name in _PAY_FACTORS},
            }
        )
    )
    output_cols = ["dbt_scd_id", "posting_id", "row_use", "actual_midpoint"]
    min_label, max_label = dataset.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        median_pay = (
            dataset.filter(is_train & is_finite)
            .agg(F.percentile_approx(actual, 0.5))
            .first()[0]
        )
        return dataset.select(
            *output_cols, F.lit(median_pay or 0.0).alias("predicted_midpoint")
        )

    scored = _regress_on_words(dataset).select(
        *output_cols, *_PAY_FACTORS, "label", "prediction"
    )
    adjusted = scored = materialize(scored, "pay")
    for factor in _PAY_FACTORS:
        adjusted = _add_effect(adjusted, factor, keys_from=scored)
    estimate = F.round(F.exp(_clamp(F.col("prediction"), min_label, max_label)), 0)
    return adjusted.select(*output_cols, estimate.alias("predicted_midpoint"))


def _regress_on_words(df: DataFrame) -> DataFrame:
    """Add a `prediction` of `label`, training on one weighted example per title and category."""
    category = F.concat(F.lit("category="), F.coalesce(F.lower("category"), F.lit("")))
    terms = F.array_append(_prefixed_words("title"), category)
    examples = (
        df.filter(F.col("label").isNotNull())
        .groupBy("title", "category")
        .agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    )
    regression = LinearRegression(
        solver="normal", regParam=1e-4, standardization=False, weightCol="weight"
    )
    model = regression.fit(
        _hash_features(materialize(examples, "examples"), terms, _PAY_FEATURES)
    )
    return model.transform(_hash_features(df, terms, _PAY_FEATURES))


def _add_effect(df: DataFrame, factor: str, keys_from: DataFrame) -> DataFrame:
    """Adjust each `prediction` by the shrunken mean residual of its `factor` group."""
    residual = _clamp(
        F.col("label") - F.col("prediction"), -_MAX_RESIDUAL, _MAX_RESIDUAL
    )
    effects = (
        df.filter(F.col("label").isNotNull())
        .groupBy(factor)
        .agg((F.sum(residual) / (F.count("*") + _SHRINKAGE)).alias("effect"))
    )
    return (
        lookup_join(df, materialize(effects, "effects"), [factor], keys_from=keys_from)
        .withColumn(
            "prediction", F.col("prediction") + F.coalesce("effect", F.lit(0.0))
        )
        .drop("effect")
    )


def predict_categories(history: DataFrame, test_from: datetime) -> DataFrame:
    """Return a `predicted_category` for every open version, based on its title and description.

    Each term votes for the categories that it makes more likely, weighted by log lift, as in naive
    Bayes. The votes are joined as a table, so there can be any number of categories and terms.
    Rows with no votes fall back to the most frequent category.
    """
    is_missing = F.coalesce("category", F.lit("")) == ""
    dataset = history.filter(is_open()).select(
        "*", _assign_split(is_missing, test_from)
    )
    output_cols = ["dbt_scd_id", "posting_id", "row_use", "category"]
    terms = F.array_distinct(
        F.concat(_prefixed_words("title"), words(F.col("description")))
    )
    tokenized = repartition_small_input(dataset).select(
        *output_cols, terms.alias("terms"), F.monotonically_increasing_id().alias("row")
    )
    tokenized = materialize(tokenized, "terms")
    train = tokenized.filter(F.col("row_use") == TRAIN)
    category_counts = materialize(
        train.groupBy("category").agg(F.count("*").alias("size")), "categories"
    )
    most_frequent = category_counts.orderBy(F.desc("size"), "category").first()

    row_terms = tokenized.select("row", F.explode("terms").alias("term"))
    top_categories = (
        lookup_join(
            row_terms, _compute_term_votes(train, category_counts), ["term"], "inner"
        )
        .select("row", F.inline("votes"))
        .groupBy("row", "choice")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("row")
        .agg(F.max(F.struct("weight", "choice"))["choice"].alias("choice"))
    )
    fallback = F.lit(most_frequent and most_frequent["category"]).cast("string")
    prediction = F.coalesce("choice", fallback).alias("predicted_category")
    return (
        tokenized.drop("terms")
        .join(top_categories, "row", "left")
        .select(*output_cols, prediction)
    )


def _compute_term_votes(train: DataFrame, category_counts: DataFrame) -> DataFrame:
    """Return each `term` with its `votes`, an array of (category `choice`, `weight`) structs.

    Weights are integers, so that sums and tie comparisons are exact.
    """
    term_counts = train.select("category", F.explode("terms").alias("term")).groupBy(
        "term", "category"
    )
    term_counts = materialize(term_counts.agg(F.count("*").alias("uses")), "term-uses")
    term_totals = materialize(
        term_counts.groupBy("term").agg(F.sum("uses").alias("total")), "term-totals"
    )
    prior = F.col("size") / F.lit(category_counts.agg(F.sum("size")).first()[0] or 1)
    posterior = (F.col("uses") + _SHRINKAGE * prior) / (F.col("total") + _SHRINKAGE)
    expected = prior * F.col("total")
    significance_threshold = expected + _CLEAR_EXCESS * F.sqrt(expected + 1)
    vote = F.struct(F.col("category").alias("choice"), "weight")
    votes = (
        term_counts.join(term_totals, "term")
        .join(category_counts, "category")
        .filter(
            F.col("uses")
            >= F.least(_CLEAR_SHARE * F.col("total"), significance_threshold)
        )
        .withColumn("weight", F.floor(1000 * F.log(posterior / prior / _MIN_LIFT)))
        .filter(F.col("weight") > 0)
        .groupBy("term")
        .agg(F.collect_list(vote).alias("votes"))
    )
    return materialize(votes, "votes")
