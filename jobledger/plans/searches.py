"""Search reports: pagination outcomes, search term statistics and response schema profiling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from jobledger.operators.joins import anti_join
from jobledger.operators.unions import sum_by_key
from jobledger.schemas import DOCUMENT_SCHEMA, TEXT, build_struct
from jobledger.scratch import materialize
from jobledger.sources.pages import (
    ACCEPTED,
    TERM_KEY,
    get_accepted_documents,
    deduplicate_pages,
    json_type,
    parse_pages,
    parse_results_array,
    explode_results,
)


def build_fetch_report(classified_pages: DataFrame) -> DataFrame:
    """Count accepted pages and results per run and term, with the reason pagination stopped."""
    return (
        classified_pages.groupBy(*TERM_KEY, "stop_reason")
        .agg(
            F.count_if(F.col("outcome") == ACCEPTED).alias("pages_accepted"),
            F.coalesce(F.sum("result_count"), F.lit(0)).alias("result_count"),
        )
        .select(*TERM_KEY, "pages_accepted", "result_count", "stop_reason")
    )


def term_yield(pages: DataFrame, captures: DataFrame) -> DataFrame:
    """Count each term's results and its distinct, exclusive and not-yet-loaded postings."""
    hits = materialize(
        get_accepted_documents(
            parse_pages(pages, parse_results_array(build_struct(id=TEXT)))
        )
        .groupBy("term", F.col("document.id").alias("posting_id"))
        .agg(F.count("*").alias("result_count")),
        "finds",
    )
    hits_with_id = hits.filter(F.col("posting_id").isNotNull())
    terms_per_posting = hits_with_id.groupBy("posting_id").agg(
        F.min("term").alias("term"), F.count("*").alias("terms")
    )
    one = F.lit(1)
    return sum_by_key(
        ["term"],
        pages.select("term"),
        hits.select("term", "result_count"),
        hits_with_id.select("term", one.alias("postings")),
        terms_per_posting.filter(F.col("terms") == 1).select(
            "term", one.alias("exclusive_postings")
        ),
        anti_join(hits_with_id, captures, ["posting_id"]).select(
            "term", one.alias("new_postings")
        ),
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Profile document fields and JSON types per run in all parseable pages, accepted or not."""
    field_types = F.transform(
        parse_results_array(MapType(TEXT, VariantType())),
        lambda document: F.transform_values(
            document, lambda _, value: json_type(value)
        ),
    )
    parsed = parse_pages(pages, field_types)
    # Each (field, type) partition has one row per run.
    field_window = Window.partitionBy("field_name", "json_type")
    return (
        explode_results(parsed, deduplicate_pages(parsed))
        .select("loaded_at", F.explode("document").alias("field_name", "json_type"))
        .groupBy("loaded_at", "field_name", "json_type")
        .agg(F.count("*").alias("documents"))
        .withColumn("is_loaded", F.col("field_name").isin(DOCUMENT_SCHEMA.fieldNames()))
        .withColumn("first_run", F.min("loaded_at").over(field_window))
    )
