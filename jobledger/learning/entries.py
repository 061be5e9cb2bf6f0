"""Resolve free-text form entries to canonical employers and roles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.learning.employers import resolve_employers
from jobledger.learning.roles import extract_title_roles
from jobledger.operators.joins import lookup_join
from jobledger.plans.postings import latest_captures
from jobledger.scratch import materialize


def resolve_entries(entries: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each entry with its `employer`, `role` and `seniority`, null where unresolved.

    Entries are resolved together with the postings, whose company names and titles are rarely
    misspelled and therefore add weight to the correct spellings.
    """
    entry_rows = entries.select(
        F.concat(F.lit("entry "), "entry_id"), "title", "company"
    )
    combined = latest_captures(captures, ["posting_id", "title", "company"]).union(
        entry_rows
    )
    combined = materialize(combined, "names-and-titles")
    employers = materialize(
        resolve_employers(combined).select("company", "employer"), "employers"
    )
    roles = materialize(extract_title_roles(combined).drop("postings"), "roles")
    with_employer = materialize(lookup_join(entries, employers, ["company"]), "entries")
    return lookup_join(with_employer, roles, ["title"]).select(
        "entry_id", "company", "employer", "title", "role", "seniority"
    )
