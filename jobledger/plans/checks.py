"""Pre-publish data quality checks and source freshness checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    timestamp_ntz_literal,
    parse_time,
)
from jobledger.operators.unions import sum_by_key, union_by_name
from jobledger.schemas import TEXT, build_struct

NOT_NULL, UNIQUE = "not_null", "unique"
RAW = "raw_postings"
STAGED = "stg_postings"
DEDUPLICATED = "int_postings_deduplicated"

REQUIRED_COLUMNS = ["posting_id", "title", "loaded_at"]

FAILURE = build_struct(relation=TEXT, column_name=TEXT, check_name=TEXT, record=TEXT)
REPORT_COLUMNS = "relation string, column_name string, check_name string, failures long, passed boolean"


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a relation."""

    relation: str
    column: str
    name: str

    @property
    def title(self) -> str:
        """The name that uniquely identifies this check within its relation."""
        return f"{self.column} {self.name}"

    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return rows with a null (`not_null`) or duplicates with their `record_count` (`unique`)."""
        if self.name == NOT_NULL:
            return df.filter(F.col(self.column).isNull())
        return find_duplicate_values(df, self.column)

    def label(self) -> list[Column]:
        """Return the literal columns that identify this check in a report."""
        return [
            F.lit(self.relation).alias("relation"),
            F.lit(self.column).alias("column_name"),
            F.lit(self.name).alias("check_name"),
        ]


CHECKS = [
    *[Check(RAW, column, NOT_NULL) for column in REQUIRED_COLUMNS],
    Check(STAGED, "posting_id", NOT_NULL),
    Check(STAGED, "title", NOT_NULL),
    Check(DEDUPLICATED, "posting_id", NOT_NULL),
    Check(DEDUPLICATED, "title", NOT_NULL),
    Check(DEDUPLICATED, "posting_id", UNIQUE),
]


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of `column` that occur more than once."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("record_count"))
        .filter(F.col("record_count") > 1)
    )


def find_duplicate_ids(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate posting ids within each relation."""
    return union_by_name(
        [
            find_duplicate_values(df, "posting_id").select(
                F.lit(name).alias("relation"), "*"
            )
            for name, df in relations.items()
        ]
    )


def get_checks(*relations: str) -> list[Check]:
    """Return the checks declared for the given relations."""
    return [check for check in CHECKS if check.relation in relations]


def failure_log(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and failing row, with that row serialized as JSON in `record`.

    All null checks share one scan. Counting the log reads only the checked columns.
    """
    record_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
        "record"
    )
    logs = [
        check.failing_rows(df).select(*check.label(), record_json)
        for check in checks
        if check.name == UNIQUE
    ]
    null_conditions = {
        check: F.isnull(check.column) for check in checks if check.name == NOT_NULL
    }
    if null_conditions:
        failed_checks = [
            F.when(is_null, F.struct(*check.label()))
            for check, is_null in null_conditions.items()
        ]
        labels = F.inline(F.array_compact(F.array(*failed_checks)))
        logs.append(
            df.filter(reduce(or_, null_conditions.values())).select(labels, record_json)
        )
    return union_by_name(logs)


def check_report(log: DataFrame, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Summarize a `failure_log` into a failure count and a `passed` flag per check."""
    labels = F.inline(F.array(*[F.struct(*check.label()) for check in checks]))
    all_checks = log.sparkSession.range(1, numPartitions=1).select(labels)
    failures = log.select(*all_checks.columns, F.lit(1).alias("failures"))
    return sum_by_key(all_checks.columns, all_checks, failures).withColumn(
        "passed", F.col("failures") == 0
    )


def filter_complete_captures(captures: DataFrame) -> DataFrame:
    """Return the captures with no nulls in the required columns."""
    return captures.filter(reduce(and_, map(F.isnotnull, REQUIRED_COLUMNS)))


def rejection_reasons() -> Column:
    """Return comma-separated reasons a capture fails null checks or strict typing, empty if none."""
    created = F.col("created")
    null_reasons = [
        F.when(F.col(name).isNull(), f"null_{name}") for name in REQUIRED_COLUMNS
    ]
    is_unparseable = created.isNotNull() & parse_time(created).isNull()
    return F.concat_ws(",", *null_reasons, F.when(is_unparseable, "bad_created"))


def check_freshness(
    sources: Mapping[str, DataFrame],
    now: datetime,
    warn_after_hours: float = 48,
    error_after_hours: float = 168,
) -> DataFrame:
    """Return the age of each source's latest load and its status: pass, warn or error."""
    latest_loads = union_by_name(
        [
            df.select(
                F.lit(name).alias("source_name"),
                F.max("loaded_at").alias("newest_load"),
            )
            for name, df in sources.items()
        ]
    )
    age_hours = (
        micros_between(F.col("newest_load"), timestamp_ntz_literal(now))
        / MICROS_PER_HOUR
    )
    status = (
        F.when(age_hours.isNull() | (age_hours > error_after_hours), "error")
        .when(age_hours > warn_after_hours, "warn")
        .otherwise("pass")
    )
    return latest_loads.withColumns({"age_hours": age_hours, "status": status})
