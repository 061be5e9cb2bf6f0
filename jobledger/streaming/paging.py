"""Following each search term's pages across micro-batches, with keyed streaming state.

The state of a run and term is how many of its pages are accepted, and the headers of those that
came too early. Once paging has ended only the count and the reason remain, so that pages which are
delivered again count for nothing, however late they come.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StructType

from jobledger.schemas import TEXT, TIME, build_struct
from jobledger.sources.pages import COMPLETE, MISSING, TERM_KEY, with_validation_columns

PROGRESS_SCHEMA = build_struct(
    loaded_at=TIME,
    term=TEXT,
    pages_accepted=LongType(),
    pages_waiting=LongType(),
    finished=BooleanType(),
    stop_reason=TEXT,
)

# The run travels as text, which holds times that pandas cannot.
_UPDATE_SCHEMA = StructType(
    [
        *build_struct(loaded_at=TEXT),
        *PROGRESS_SCHEMA[1:],
        *build_struct(accepted_before=LongType()),
    ]
)
_STATE_SCHEMA = "accepted long, reason string, pages array<int>, faults array<string>, last array<boolean>"


def track_paging_progress(pages: DataFrame) -> DataFrame:
    """For each run and term that a micro-batch of pages touches, one row in update mode.

    Pages 1 to `pages_accepted` count, of which `accepted_before` did already. `pages_waiting` lie
    beyond a gap. Until paging has `finished`, the `stop_reason` is that the next page is missing.
    """

    def follow(
        key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        before, reason, *early = state.get if state.exists else (0, None, [], [], [])
        waiting, accepted = {
            page: ending for page, *ending in zip(*early, strict=True)
        }, before
        for part in parts:
            headers = (part[name].tolist() for name in ("page", "fault", "is_last"))
            waiting |= {page: ending for page, *ending in zip(*headers, strict=True)}
        while reason is None and accepted + 1 in waiting:
            reason, is_last = waiting[accepted + 1]
            if reason is None:
                accepted, reason = accepted + 1, COMPLETE if is_last else None

        finished = reason is not None
        ahead = [] if finished else [page for page in waiting if page > accepted]
        faults, last = ([waiting[page][field] for page in ahead] for field in (0, 1))
        state.update((accepted, reason, ahead, faults, last))
        update = (
            *key,
            accepted,
            len(ahead),
            finished,
            reason if finished else MISSING,
            before,
        )
        yield pd.DataFrame([update], columns=_UPDATE_SCHEMA.names, dtype=object)

    is_last = (F.col("page") >= F.col("pagecount")).alias("is_last")
    return (
        with_validation_columns(pages)
        .select(F.col("loaded_at").cast("string"), "term", "page", "fault", is_last)
        .groupBy(*TERM_KEY)
        .applyInPandasWithState(
            follow, _UPDATE_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
        )
        .withColumn("loaded_at", F.col("loaded_at").cast(TIME))
    )
