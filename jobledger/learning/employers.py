"""Entity resolution that maps company name variants to a canonical employer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.text import (
    collapse_whitespace,
    fold_case_and_accents,
    normalize_unicode,
    words,
)
from jobledger.operators.joins import lookup_join
from jobledger.operators.spelling import with_corrections
from jobledger.scratch import materialize

# Legal forms that may end a company name, in lower case and without their full stops.
LEGAL_FORMS = (
    "ag",
    "bv",
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "lp",
    "ltd",
    "nv",
    "pc",
    "plc",
    "pllc",
    "pty",
    "sa",
)


def _spellings(captures: DataFrame) -> DataFrame:
    """Count the distinct postings captured under each exact company name."""
    with_company = captures.filter(F.col("company").isNotNull())
    return with_company.groupBy("company").agg(
        F.count_distinct("posting_id").alias("postings")
    )


def _select_canonical_spellings(spellings: DataFrame, key: str) -> DataFrame:
    """Count spellings per `key` and pick the one with the most postings, breaking ties by name."""
    canonical = F.min(F.struct(-F.col("postings"), "company"))["company"]
    return spellings.groupBy(key).agg(
        canonical.alias("preferred"), F.count("*").alias("spellings")
    )


def find_spelling_variants(captures: DataFrame) -> DataFrame:
    """Return company names that differ from another only in case, spacing or accent encoding."""
    normalized_name = collapse_whitespace(
        F.lower(normalize_unicode(F.col("company"), "NFC"))
    )
    spellings = materialize(
        _spellings(captures).withColumn("form", normalized_name), "spellings"
    )
    spellings = spellings.filter(F.col("form") != "")
    groups = _select_canonical_spellings(spellings, "form").filter(
        F.col("spellings") > 1
    )
    return lookup_join(spellings, groups, ["form"], "inner").select(
        "company",
        F.col("preferred").alias("preferred_company"),
        "postings",
        "spellings",
    )


def _normalize_company_name(company: Column) -> Column:
    """Fold case and strip accents and punctuation. Symbol-only names keep their symbols."""
    stripped = F.regexp_replace(fold_case_and_accents(company), r"[.'’]", "")
    normalized = F.array_join(
        words(F.replace(stripped, F.lit("&"), F.lit(" and "))), " "
    )
    return F.coalesce(F.nullif(normalized, F.lit("")), collapse_whitespace(company))


def resolve_employers(captures: DataFrame) -> DataFrame:
    """Map every non-blank company name to its `employer`, that employer's most frequent name.

    Names match if they are equal ignoring case, accents, punctuation, a leading "The" and legal
    forms, or if one is a rare misspelling of the other. `matched_by` is the first of
    `same_name`, `formatting`, `legal_form` and `misspelling` that explains the match.
    """
    affix_pattern = rf"\Athe |(?: and)?(?: (?:{'|'.join(LEGAL_FORMS)})(?!\S))++\z"
    names = materialize(
        _spellings(captures)
        .withColumn("plain", _normalize_company_name(F.col("company")))
        .withColumn("stem", F.regexp_replace("plain", affix_pattern, "")),
        "spellings",
    ).filter(F.col("plain") != "")
    resolved = materialize(with_corrections(names, "stem", "postings"), "resolved")
    canonical = F.min(F.struct(-F.col("postings"), "company", "plain", "stem"))
    employers = resolved.groupBy("corrected").agg(
        canonical.alias("best"), F.count("*").alias("spellings")
    )
    matched_by = (
        F.when(F.col("company") == F.col("best.company"), "same_name")
        .when(F.col("plain") == F.col("best.plain"), "formatting")
        .when(F.col("stem") == F.col("best.stem"), "legal_form")
        .otherwise("misspelling")
    )
    return lookup_join(resolved, employers, ["corrected"], "inner").select(
        "company",
        F.col("best.company").alias("employer"),
        matched_by.alias("matched_by"),
        "postings",
        "spellings",
    )


def with_employers(postings: DataFrame, employer_mapping: DataFrame) -> DataFrame:
    """Replace each posting's `company` with its resolved employer. Blank names become null."""
    joined = lookup_join(
        postings, employer_mapping.select("company", "employer"), ["company"]
    )
    return joined.withColumn("company", F.col("employer")).select(*postings.columns)
