"""Deduplicate runs of lines across the corpus using only DataFrame functions.

In each window of consecutive lines, the line with the minimum hash is a fingerprint (winnowing), so
identical runs of a window's length always share one. Each fingerprint is joined only to its first
occurrence, never to all its duplicates, and the match is extended line by line in both directions.
Fingerprints are at most a window apart, so the extended matches cover the whole duplicate run.

A first pass with a wide window finds long runs from a few of their lines. The remaining lines go
through a second pass with a window of one, which guarantees that runs of any length are found.

Only hashes and positions are grouped, using partial aggregation. Each aggregate is materialized
before it is joined back, so AQE can split the skewed partition of a very common line.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm.corpus import (
    common_prefix_length,
    packed,
    left_join_with_prefilter,
    written,
)

WINDOW = 4


def dedup_lines(
    docs: DataFrame, min_run_length: int = 1, window: int = WINDOW
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, the original `n_lines` and zero-based `removed_lines`.

    A line is a duplicate if it occurs earlier in the same document or in one with a smaller id
    (nulls last), so the first occurrence is always kept. Runs of `min_run_length` or more duplicates
    are removed, regardless of line length. Comparison ignores surrounding whitespace. Blank lines
    are skipped, and removed only from inside a removed run. `window` affects performance only.

    A null text stays null and has no lines. Rows with the same id and text count as one document
    and get the same result; different texts with the same id are ordered deterministically.
    """
    return _deduplicate_texts(docs, min_run_length, window).select(
        "row.doc_id",
        "text",
        F.coalesce(F.array_size(_lines()), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_run_length: int = 1, window: int = WINDOW
) -> DataFrame:
    """Deduplicate texts as in `dedup_lines` and drop the rows that deduplication empties.

    All columns are kept. An integer `n_chars` column is recomputed where the text changed.
    """
    changed = F.col("removed_lines").isNotNull()
    row = F.col("row").withField("text", F.col("text"))
    if (dtype := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        length = F.when(changed, F.length("text").cast(dtype)).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    deduplicated = _deduplicate_texts(docs, min_run_length, window).filter(
        ~changed | ~F.col("is_emptied")
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _deduplicate_texts(docs: DataFrame, min_run_length: int, window: int) -> DataFrame:
    """Return `row` and deduplicated `text`, plus `removed_lines` and `is_emptied` if it changed."""
    rows = packed(docs)
    non_blank = rows.select("row_key", _non_blank_lines().alias("filled"))
    hashed = non_blank.selectExpr(
        "row_key", "filled.hash AS hashes", "filled.number AS numbers"
    )
    lines = written(hashed, "line-hashes").withColumn(
        "repeats", F.array().cast("array<int>")
    )
    for width in dict.fromkeys([window, 1]):
        lines = written(_with_repeats(lines, width), "line-repeats")

    # A run starts at a duplicate not preceded by another, and stops before the next non-duplicate.
    successors = F.transform("repeats", lambda position: position + 1)
    starts = F.array_except("repeats", successors)
    stops = F.array_except(successors, "repeats")

    def expand_run(start: Column, stop: Column) -> Column:
        line_numbers = F.sequence(F.col("numbers")[start], F.col("numbers")[stop - 1])
        return F.when(stop - start >= min_run_length, line_numbers)

    removed = lines.filter(F.array_size("repeats") >= min_run_length).select(
        "row_key",
        F.flatten(F.array_compact(F.zip_with(starts, stops, expand_run))).alias(
            "removed_lines"
        ),
        (F.array_size("repeats") == F.array_size("numbers")).alias("is_emptied"),
    )
    removed = written(
        removed.filter(F.array_size("removed_lines") > 0).distinct(), "removed-lines"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_idx = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(retained_idx, lambda index: lines[index]), "\n")

    unchanged = F.col("removed_lines").isNull()
    text = F.when(unchanged, F.col("row.text")).otherwise(
        _evaluate_once(_lines(), rebuild_text)
    )
    return left_join_with_prefilter(rows, removed).withColumn("text", text)


def _with_repeats(lines: DataFrame, window: int) -> DataFrame:
    """Add the duplicate line positions found at this window size to each document's `repeats`."""
    fingerprints = lines.select("row_key", F.inline(_fingerprints(window)))
    occurrences = fingerprints.groupBy("fingerprint").agg(
        F.min(F.struct("row_key", "place", "before", "after")).alias("first"),
        F.count("*").alias("count"),
    )
    first_occurrences = written(
        occurrences.filter("count > 1").drop("count"), "first-positions"
    )

    position = F.col("place")
    is_later = F.struct("row_key", "place") > F.struct("first.row_key", "first.place")
    n_before, n_after = (
        common_prefix_length(side, f"first.{side}") for side in ("before", "after")
    )
    matches = (
        fingerprints.join(first_occurrences, "fingerprint")
        .filter(is_later)
        .groupBy("row_key")
        .agg(
            F.flatten(
                F.collect_set(F.sequence(position - n_before, position + n_after))
            ).alias("found")
        )
    )
    repeats = F.sort_array(F.array_union("repeats", F.col("found").cast("array<int>")))
    joined = lines.join(matches, "row_key", "left")
    return joined.withColumn("repeats", F.coalesce(repeats, "repeats")).drop("found")


def _fingerprints(window: int) -> Column:
    """Select each window's minimum-hash line with its context hashes, skipping known duplicates."""
    hashes = F.col("hashes")
    count = F.array_size("hashes")

    def window_argmin(start: Column) -> Column:
        window_hashes = F.slice(hashes, start + 1, window)
        return (
            start
            + F.array_position(window_hashes, F.array_min(window_hashes)).cast("int")
            - 1
        )

    def make_fingerprint(position: Column) -> Column:
        n_before = F.least(position, F.lit(window - 1))
        return F.struct(
            hashes[position].alias("fingerprint"),
            position.alias("place"),
            F.reverse(F.slice(hashes, position - n_before + 1, n_before)).alias(
                "before"
            ),
            F.slice(hashes, position + 2, window - 1).alias("after"),
        )

    starts = F.when(count >= window, F.sequence(F.lit(0), count - window))
    return F.transform(
        F.array_except(F.transform(starts, window_argmin), "repeats"), make_fingerprint
    )


def _lines() -> Column:
    return F.split("row.text", "\n")


def _non_blank_lines() -> Column:
    """Return the line number and hash of each non-blank line."""

    def hash_line(line: Column, index: Column) -> Column:
        return F.when(
            line != "", F.struct(index.alias("number"), F.xxhash64(line).alias("hash"))
        )

    trimmed = F.transform(_lines(), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.array_compact(F.transform(trimmed, hash_line))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of per element that `func` visits."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
