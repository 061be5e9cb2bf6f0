"""Jobs that export plain files for external tools. The output directory must not exist yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.jobs.build import SUMMARY
from jobledger.plans.loads import load_day
from jobledger.plans.marts import chart_series
from jobledger.storage import Warehouse

# Let CSV readers distinguish a null category from an empty string, and preserve names exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_chart(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Export posting counts by category from the published summary as CSV, in ascending order."""
    series = chart_series(warehouse.read(SUMMARY)).orderBy("posting_count", "category")
    series.write.options(**_CSV_OPTIONS).csv(output_dir)
    return series


def compact_captures(captures: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated captures partitioned by load day, and return counts for each day.

    Rows with a null load time go to Spark's default partition. Rebalancing produces evenly sized
    files by splitting large partitions without fragmenting small ones.
    """
    with_load_day = captures.select("*", load_day())
    (
        captures.distinct()
        .select("*", load_day())
        .hint("rebalance", "load_day")
        .sortWithinPartitions("load_day", "posting_id")
        .write.partitionBy("load_day")
        .parquet(output_dir)
    )
    written = captures.sparkSession.read.schema(with_load_day.schema).parquet(
        output_dir
    )
    before = with_load_day.select("load_day", F.lit(False).alias("was_written"))
    after = written.select("load_day", F.lit(True).alias("was_written"), "posting_id")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("load_day")
        .agg(
            F.count_if(~F.col("was_written")).alias("rows_before"),
            F.count_if("was_written").alias("rows_after"),
            F.count_distinct("posting_id").alias("postings"),
        )
    )
