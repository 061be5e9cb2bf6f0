"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory containing the `documents`, `labels` and `benchmark` tables. All stages except the
last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from jobledger.llm import bpe
from jobledger.llm.corpus import read_table
from jobledger.llm.decontamination import drop_contaminated
from jobledger.llm.line_dedup import drop_repeated_lines
from jobledger.llm.near_dedup import drop_near_duplicates
from jobledger.llm.quality import drop_low_quality, fit_quality_model
from jobledger.scratch import materialize, temporary_results


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low-quality, abusive, null or blank text.

    Duplicate rows and rows with null ids are evaluated on their text like any other row.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line and drop documents made up only of duplicate lines.

    Null and blank texts are unchanged. Rows with the same id and text get the same result.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of near-duplicates (80% overlap in five-word shingles).

    Both the current text and the original text in `documents` are compared, because line
    deduplication has already removed the lines that near-duplicates share. Null ids sort last,
    duplicate rows are kept once, and null or blank texts never match another document.
    """
    return drop_near_duplicates(docs, originals=read_table(spark, sf_dir, "documents"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, the packed BPE `ids` and a round-trip check for each row.

    Null or empty text produces no token ids.
    """
    return bpe.round_trip(docs).drop("decoded")


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_results() as scope:
            docs = scope.keep(materialize(stage(spark, docs, sf_dir), name))
    return docs
