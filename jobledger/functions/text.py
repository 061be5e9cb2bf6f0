"""Normalization and tokenization of free text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_unicode(text: Column, form: str) -> Column:
    """Apply Unicode normalization with a pandas UDF, since Spark has no built-in for it.

    The UDF runs in Python, so apply it to distinct values to limit the overhead.
    """

    def normalize(values: pd.Series) -> pd.Series:
        return values.str.normalize(form)

    return F.pandas_udf(normalize, "string")(text)


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into one space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def fold_case_and_accents(text: Column) -> Column:
    """Normalize to NFKD, lowercase and strip accents. Uses the `normalize_unicode` pandas UDF."""
    return F.regexp_replace(
        F.lower(normalize_unicode(text, "NFKD")), r"[\u0300-\u036f]", ""
    )


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, keeping any trailing `+` or `#`.

    Null input returns an empty array.
    """
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+[+#]*"), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))
