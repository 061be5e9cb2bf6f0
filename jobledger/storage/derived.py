"""Incrementally maintain a derived table from the parts appended to its source."""

from dataclasses import dataclass

from jobledger.storage.table import CHANGES, Part, Table

# Metadata on the derived table: (commit that wrote this entry, recipe, processed source paths).
_DERIVED_METADATA_KEY = "derived"


@dataclass(frozen=True)
class Backlog:
    """The derived parts to retain, the source parts to process, and the metadata to commit.

    `afresh` indicates a full refresh: no parts are retained and the entire source is pending.
    """

    kept: tuple[Part, ...]
    waiting: tuple[Part, ...]
    marks: dict
    afresh: bool

    @property
    def is_due(self) -> bool:
        return self.afresh or bool(self.waiting)


def get_backlog(
    derived: Table, source: Table, recipe: str = "", start_over: bool = False
) -> Backlog:
    """Return the pending work, or a full refresh if `recipe` changed or a table was rewritten."""
    source_paths = [part.path for part in source.head.parts]
    metadata = {_DERIVED_METADATA_KEY: (derived.head.number + 1, recipe, source_paths)}
    last_commit, last_recipe, processed_paths = derived.mark(
        _DERIVED_METADATA_KEY, (None, None, [])
    )
    is_unchanged = (last_commit, last_recipe) == (derived.head.number, recipe)
    if (
        start_over
        or not is_unchanged
        or source_paths[: len(processed_paths)] != processed_paths
    ):
        return Backlog((), source.head.parts, metadata, afresh=True)
    return Backlog(
        derived.head.parts,
        source.head.parts[len(processed_paths) :],
        metadata,
        afresh=False,
    )


def get_change_backlog(derived: Table, source: Table, recipe: str = "") -> Backlog:
    """Like `get_backlog` for a keyed source. Any pending non-upsert part forces a full refresh."""
    backlog = get_backlog(derived, source, recipe)
    has_only_upserts = all(part.label == CHANGES for part in backlog.waiting)
    return (
        backlog
        if has_only_upserts
        else get_backlog(derived, source, recipe, start_over=True)
    )
