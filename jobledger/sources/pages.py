"""Parse landed search pages and flatten their results into captures.

Pages are numbered from 1 within each run and term. Pagination continues while a page is valid and
its number is below its `pagecount`. It stops at an invalid or missing page, keeping earlier pages.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from jobledger import schemas
from jobledger.functions.times import timestamp_ntz_literal
from jobledger.operators.joins import lookup_join
from jobledger.operators.sizing import repartition_small_input
from jobledger.scratch import materialize

TERM_KEY = ["loaded_at", "term"]
PAGE_KEY = [*TERM_KEY, "page"]

OK = "ok"

# Page outcomes.
ACCEPTED = "accepted"
UNREACHED = "unreached"
REQUEST_FAILED = "request_failed"
BAD_BODY = "bad_body"

# Pagination stop reasons, in addition to BAD_BODY and the status of a failed request.
COMPLETE = "complete"
MISSING = "missing"

# By default, Spark accepts two non-standard JSON extensions and rejects very long numbers.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
}
_MAX_LONG = 2**63 - 1

_END_SENTINEL = "end_of_the_page_body"

# Parse salaries as variants first to distinguish the string "55000" from the number.
_VARIANT_DOCUMENT_SCHEMA = schemas.build_document_schema(salary=VariantType())
_ID_ONLY_SCHEMA = schemas.build_struct(id=schemas.TEXT)


def with_header(pages: DataFrame) -> DataFrame:
    """Add a `header` struct containing `pagecount`, or null if the body is not one JSON object.

    The results are not extracted. The parser ignores content after the first value, so the body
    is wrapped in an array where a sentinel must directly follow it. Variants reject duplicate
    keys, so a body that fails to parse is retried without the `pagecount` field.
    """
    wrapped = F.concat(
        F.lit('{"values":['), F.col("body"), F.lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "errors"}

    def parse_header(**fields: DataType) -> Column:
        array_type = ArrayType(
            schemas.build_struct(**fields, **{_END_SENTINEL: schemas.TEXT})
        )
        return F.from_json(
            wrapped,
            schemas.build_struct(values=array_type, errors=schemas.TEXT),
            options,
        )

    def is_single_object(name: str) -> Column:
        first, second = (F.get(f"{name}.values", index) for index in (0, 1))
        return (
            F.isnull(f"{name}.errors")
            & first.isNotNull()
            & second[_END_SENTINEL].isNotNull()
        )

    pagecount = F.when(
        is_single_object("_skimmed"), F.get("_skimmed.values", 0)["pagecount"]
    )
    is_object = is_single_object("_skimmed") | is_single_object("_again")
    return (
        pages.withColumn("_skimmed", parse_header(pagecount=VariantType()))
        .withColumn("_again", F.when(~is_single_object("_skimmed"), parse_header()))
        .withColumn("header", F.when(is_object, F.struct(pagecount.alias("pagecount"))))
        .drop("_skimmed", "_again")
    )


def parse_results_array(element_type: DataType) -> Column:
    """Parse a valid body's `results` as an array of `element_type`, or return null if absent.

    Fields that do not match their type become null. A non-object element makes `from_json` return
    null for the whole array, so such pages fall back to variant parsing. Variants reject duplicate
    keys, so the final fallback parses each element separately.
    """

    def parse_as(data_type: DataType) -> Column:
        schema = schemas.build_struct(results=ArrayType(data_type))
        return F.from_json("body", schema, _STRICT_JSON_OPTIONS)["results"]

    return F.coalesce(
        parse_as(element_type),
        F.try_variant_get(
            F.try_parse_json("body"),
            "$.results",
            ArrayType(element_type).simpleString(),
        ),
        F.transform(
            parse_as(schemas.TEXT),
            lambda text: F.from_json(text, element_type, _STRICT_JSON_OPTIONS),
        ),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    names = {
        "STR": "string",
        "BOO": "boolean",
        "OBJ": "object",
        "ARR": "array",
        "VOI": "null",
    }
    names |= dict.fromkeys(["BIG", "DEC", "DOU"], "number")
    type_by_prefix = F.create_map(
        *[F.lit(text) for pair in names.items() for text in pair]
    )
    return type_by_prefix[F.substring(F.schema_of_variant(value), 1, 3)]


def with_validation_columns(pages: DataFrame) -> DataFrame:
    """Add `fault` (null for a valid page) and `pagecount` (1 if missing or not an integer).

    A variant's type does not distinguish integers beyond 64 bits from fractional numbers, so the
    raw text is checked. Such integers exceed any page number and are clamped to the maximum long.
    """
    header = F.col("header")
    raw_count = F.col("header.pagecount")
    count_text = F.from_json(
        "body", schemas.build_struct(pagecount=schemas.TEXT), _STRICT_JSON_OPTIONS
    )["pagecount"]
    pagecount = (
        F.when(F.schema_of_variant(raw_count) == "BIGINT", raw_count.try_cast("long"))
        .when(
            (json_type(raw_count) == "number") & count_text.rlike(r"\A\d+\z"), _MAX_LONG
        )
        .otherwise(1)
    )
    error = F.when(F.col("status") != OK, F.col("status")).when(
        header.isNull(), BAD_BODY
    )
    return (
        with_header(pages)
        .withColumns({"fault": error, "pagecount": pagecount})
        .drop("header")
    )


def parse_pages(pages: DataFrame, results: Column) -> DataFrame:
    """Parse each landed row into `fault`, `pagecount` and `results` (see `parse_results_array`).

    Bodies are parsed in their input partitions and the output is materialized to avoid shuffling
    them. Only inputs of a few megabytes, which would otherwise run on one core, are repartitioned.
    `copy` is a unique row ID that distinguishes duplicate deliveries of a page.
    """
    parsed_df = with_validation_columns(repartition_small_input(pages)).select(
        *PAGE_KEY,
        "status",
        "fault",
        "pagecount",
        F.when(F.isnull("fault"), results).alias("results"),
        F.monotonically_increasing_id().alias("copy"),
    )
    result_count = F.coalesce(F.array_size("results"), F.lit(0)).cast("long")
    return materialize(parsed_df.withColumn("result_count", result_count), "pages")


def deduplicate_pages(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate pages on their metadata, dropping `results` and keeping the lowest `copy` ID."""
    metadata_columns = [*PAGE_KEY, "status", "fault", "pagecount", "result_count"]
    return parsed_df.groupBy(*metadata_columns).agg(F.min("copy").alias("copy"))


def explode_results(parsed_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Explode the results of the selected `copy` IDs into `document` and 1-based `position`.

    Usually few pages are excluded, so an anti join against them avoids shuffling the results.
    """
    non_empty_df = parsed_df.filter(F.col("result_count") > 0)
    excluded_df = non_empty_df.select("copy").join(selected_df, "copy", "left_anti")
    return (
        non_empty_df.join(materialize(excluded_df, "unused-pages"), "copy", "left_anti")
        .select(*PAGE_KEY, F.posexplode("results").alias("index", "document"))
        .select(*PAGE_KEY, (F.col("index") + 1).alias("position"), "document")
    )


def find_pagination_stops(metadata_df: DataFrame) -> DataFrame:
    """Return the first unaccepted page (`stop_page`) and its `stop_reason` per run and term.

    Each page emits a candidate row for page 1, itself and the next page. Two aggregations then
    find the lowest page number that was not requested, is missing or is invalid.
    """
    page = F.col("page").cast("long")

    def build_candidate(number: Column, is_requested: Column, state: Column) -> Column:
        return F.struct(
            number.alias("number"), is_requested.alias("asked"), state.alias("state")
        )

    unknown_state = F.lit(None).cast("string")
    candidates = F.array(
        build_candidate(F.lit(1).cast("long"), F.lit(True), unknown_state),
        build_candidate(page, F.lit(False), F.coalesce("fault", F.lit(OK))),
        build_candidate(page + 1, page < F.col("pagecount"), unknown_state),
    )
    page_status = F.when(~F.bool_or("asked"), COMPLETE).otherwise(
        F.coalesce(F.max("state"), F.lit(MISSING))
    )
    return (
        metadata_df.select(*TERM_KEY, F.inline(candidates))
        .filter(F.col("number") >= 1)
        .groupBy(*TERM_KEY, "number")
        .agg(page_status.alias("verdict"))
        .filter(F.col("verdict") != OK)
        .groupBy(*TERM_KEY)
        .agg(
            F.min("number").alias("stop_page"),
            F.min_by("verdict", "number").alias("stop_reason"),
        )
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Return each distinct page with its `outcome`, `result_count` and its term's `stop_reason`."""
    return classify_parsed_pages(
        parse_pages(pages, parse_results_array(_ID_ONLY_SCHEMA))
    ).drop("copy")


def classify_parsed_pages(parsed_df: DataFrame) -> DataFrame:
    """Classify `parse_pages` output as in `classify_pages`, keeping each page's `copy` ID."""
    metadata_df = deduplicate_pages(parsed_df)
    page = F.col("page")
    stop_page = F.col("stop_page")
    is_accepted = (page >= 1) & (page < stop_page)
    outcome = (
        F.when(is_accepted, ACCEPTED)
        .when((page != stop_page) | (F.col("stop_reason") == COMPLETE), UNREACHED)
        .when(F.col("status") != OK, REQUEST_FAILED)
        .otherwise(BAD_BODY)
    )
    return lookup_join(
        metadata_df, find_pagination_stops(metadata_df), TERM_KEY, "inner"
    ).select(
        *PAGE_KEY,
        outcome.alias("outcome"),
        F.when(is_accepted, F.col("result_count")).alias("result_count"),
        "stop_reason",
        "copy",
    )


def extract_capture_columns(document: Column) -> dict[str, Column]:
    """Extract all capture columns except `loaded_at` from a nested posting document."""
    mapping = {
        "posting_id": document["id"],
        "company": document["company"]["display_name"],
        "location": document["location"]["display_name"],
        "category": document["category"]["label"],
    }
    return {
        name: mapping.get(name, document[name]) for name in schemas.CAPTURE_COLUMNS[:-1]
    }


def flatten_documents(documents_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Flatten parsed documents into captures and add the run's `loaded_at` timestamp."""
    fields = extract_capture_columns(F.struct(*schemas.DOCUMENT_SCHEMA.fieldNames()))
    return documents_df.select(
        *[value.alias(name) for name, value in fields.items()],
        timestamp_ntz_literal(loaded_at).alias("loaded_at"),
    )


def get_accepted_documents(parsed_df: DataFrame) -> DataFrame:
    """Return one row per result of the accepted pages, with its `document` and `position`."""
    return explode_results(
        parsed_df, classify_parsed_pages(parsed_df).filter(F.col("outcome") == ACCEPTED)
    )


def parse_postings(pages: DataFrame) -> DataFrame:
    """Run `parse_pages`, flattening each result to the capture fields."""
    return parse_pages(pages, parse_posting_results())


def parse_posting_results() -> Column:
    """Parse the results of a valid `body`, flattening each to the capture fields."""

    def flatten_document(document: Column) -> Column:
        fields = extract_capture_columns(document)
        for salary_column in ("salary_min", "salary_max"):
            is_number = json_type(fields[salary_column]) == "number"
            fields[salary_column] = F.when(
                is_number, fields[salary_column].cast("double")
            )
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return F.transform(parse_results_array(_VARIANT_DOCUMENT_SCHEMA), flatten_document)


def extract_search_results(pages: DataFrame) -> DataFrame:
    """Return each result of the accepted pages as a capture, with its term, page and `position`."""
    return documents_to_captures(get_accepted_documents(parse_postings(pages)))


def documents_to_captures(documents_df: DataFrame) -> DataFrame:
    """Expand the document structs from `parse_postings` into top-level columns."""
    return documents_df.select(*PAGE_KEY, "position", "document.*")
