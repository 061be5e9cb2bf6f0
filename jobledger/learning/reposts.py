"""Detect reposts: the same job published again under a new id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.changes import digest
from jobledger.operators.components import connected_components
from jobledger.operators.joins import lookup_join
from jobledger.plans.postings import drop_null_ids
from jobledger.scratch import materialize


def repost_groups(captures: DataFrame) -> DataFrame:
    """Group posting ids into connected components, linking ids that share an identical advert.

    An advert is a non-empty company, title and description. Each id links only to the minimum id of
    each of its adverts, so the edge count is linear in the number of ids rather than quadratic.
    """
    content_cols = ["company", "title", "description"]
    lengths = [F.octet_length(name) for name in content_cols]
    is_complete = F.least(*[F.coalesce(length, F.lit(0)) for length in lengths]) > 0
    advert_hash = F.when(is_complete, digest(F.concat_ws(":", *lengths, *content_cols)))
    posting_adverts = materialize(
        drop_null_ids(captures)
        .groupBy("posting_id", advert_hash.alias("advert"))
        .agg(F.min("loaded_at").alias("first_seen")),
        "adverts",
    )
    complete_adverts = posting_adverts.filter(F.col("advert").isNotNull())
    duplicate_adverts = (
        complete_adverts.groupBy("advert")
        .agg(F.min("posting_id").alias("original"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    edges = lookup_join(
        complete_adverts, duplicate_adverts, ["advert"], "inner"
    ).select("posting_id", "original")
    components = connected_components(edges).toDF("posting_id", "root")

    members = materialize(
        posting_adverts.groupBy("posting_id")
        .agg(F.min("first_seen").alias("first_seen"))
        .join(components, "posting_id", "left")
        .select(
            "posting_id",
            F.coalesce("root", "posting_id").alias("group_id"),
            "first_seen",
        ),
        "members",
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("first_seen").alias("group_first_seen")
    )
    return lookup_join(members, groups, ["group_id"], "inner").select(
        "posting_id", "group_id", "group_size", "group_first_seen"
    )
