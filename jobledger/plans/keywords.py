"""Unigram and bigram frequencies in posting descriptions, with average pay, by category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.pay import midpoint
from jobledger.functions.text import normalize_unicode
from jobledger.operators.joins import lookup_join
from jobledger.operators.sizing import repartition_small_input
from jobledger.scratch import materialize

# Matches either a word (captured in group 1) or a non-whitespace separator.
_WORD_OR_BREAK = r"([\p{L}\p{M}\p{Nd}]+)|[^\p{L}\p{M}\p{Nd} \t\r\n]+"


def keyword_demand(postings: DataFrame) -> DataFrame:
    """Compute `postings`, `share`, `lift` and `avg_salary` per category and keyword.

    A keyword is a sequence of letters, marks and digits in the NFC-normalized, lowercased
    description, or two such words separated only by whitespace. A posting counts once per keyword.
    `share` is the fraction of all the category's postings that contain the keyword, and `lift` is
    its ratio to the keyword's share of all postings. The null category is included.
    """
    descriptions = repartition_small_input(
        postings.select("category", "description", midpoint().alias("pay"))
    )
    tokens = F.regexp_extract_all(
        F.lower(_normalise_nfc(F.col("description"))), F.lit(_WORD_OR_BREAK)
    )
    keyword_stats = (
        descriptions.withColumn("tokens", tokens)
        .select(
            "category",
            "pay",
            F.explode(_extract_keywords(F.col("tokens"))).alias("keyword"),
        )
        .groupBy("category", "keyword")
        .agg(F.count("*").alias("postings"), F.avg("pay").alias("avg_salary"))
    )
    keyword_stats = materialize(keyword_stats, "keywords")
    category_sizes = materialize(
        postings.groupBy("category").agg(F.count("*").alias("size")), "categories"
    )
    (total_postings,) = category_sizes.agg(F.sum("size")).first()

    keyword_totals = keyword_stats.groupBy("keyword").agg(
        F.sum("postings").alias("total")
    )
    with_totals = lookup_join(keyword_stats, keyword_totals, ["keyword"], "inner")
    share = F.col("postings") / F.col("size")
    lift = share / (F.col("total") / F.lit(total_postings).cast("long"))
    return lookup_join(
        with_totals,
        category_sizes,
        ["category"],
        "inner",
        nulls_match=True,
        keys_from=keyword_stats,
    ).select(
        "category",
        "keyword",
        "postings",
        share.alias("share"),
        lift.alias("lift"),
        "avg_salary",
    )


def _normalise_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. ASCII is already normalized, so it is not sent to Python."""
    non_ascii_text = F.when(F.octet_length(text) > F.length(text), text)
    return F.coalesce(normalize_unicode(non_ascii_text, "NFC"), text)


def _extract_keywords(tokens: Column) -> Column:
    """Return the distinct unigrams and bigrams in `tokens`. An empty token marks a separator."""

    def build_bigram(word: Column, next_word: Column) -> Column:
        is_bigram = (word != "") & (next_word != "")
        return F.when(is_bigram, F.concat_ws(" ", word, next_word)).otherwise("")

    bigrams = F.zip_with(tokens, F.slice(tokens, 2, F.array_size(tokens)), build_bigram)
    return F.array_remove(F.array_union(tokens, bigrams), "")
