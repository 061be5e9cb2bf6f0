"""Group near-duplicate documents using LSH on min-max signatures, without enumerating pairs.

1. Documents with identical shingle sets collapse into one *node*. Nodes that share an LSH bucket
   are candidates, and only their texts are ever shuffled.
2. Each candidate is assigned to an *anchor*, the best-connected node in any of its buckets. An
   anchor's candidates are compared in blocks of bounded size, with the anchor replicated to each
   block. This resolves a cluster of near-duplicates of any size in one linear pass.
3. A bucket is *unresolved* (open) if it spans both multiple blocks and multiple groups. Hot buckets
   are first pruned of members with too many unique shingles to match anything, such as documents
   that only share a long passage. The rest are compared across blocks, unless already linked.

A candidate pair is skipped only if its link is redundant or provably absent, and every link is
verified on the full shingle sets. Aggregates are materialized before they are joined back, so that
adaptive query execution can split the skewed partition of a hot key.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm.corpus import (
    map_batches,
    packed,
    row_key,
    split_batches_by_key,
    split_batches_by_size,
    select_texts,
    with_fields,
    left_join_with_prefilter,
    written,
)
from jobledger.llm.minmax_hash import Similarity
from jobledger.operators.components import connected_components
from jobledger.operators.joins import prefilter_by_keys
from jobledger.operators.unions import union_by_name

# Average number of shingles per block. Each document counts as at least MIN_WEIGHT shingles.
BLOCK_SHINGLES = 500_000
MIN_WEIGHT = 250

# Unresolved buckets of at least this size are pruned of members that cannot be linked.
HOT_BUCKET_THRESHOLD = 200


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
    crowded_bucket: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_shingles`, `component_id` and `kept` for each input row.

    Texts are split on ASCII whitespace and A-Z is lowercased. `component_id` is the smallest id in
    a connected component of similar documents, and `kept` flags that document. `block_shingles` and
    `crowded_bucket` only tune performance and never change the result.

    A null or blank text has no shingles, matches nothing and is kept. Null ids sort last. Rows with
    the same id and text count as one document and get the same result. If different texts in a
    group share an id, the tie is broken deterministically.
    """
    groups = _find_duplicate_groups([docs], similarity, block_shingles, crowded_bucket)
    return groups.select(
        "doc_id",
        _drop_edition("row_key"),
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == F.col("row_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, originals: DataFrame | None = None, **settings
) -> DataFrame:
    """Keep one row of `docs`, with all its columns, per `find_near_duplicates` group.

    Line deduplication reduces a near-duplicate to little more than its differences. To catch these,
    pass the documents from before that step as `originals`, and only the first row of each group of
    originals is kept as well. A row is considered derived from an original if it has the same id
    and its lines are a subset of the original's.
    """
    versions = [docs] if originals is None else [docs, originals]
    groups = written(
        _find_duplicate_groups(versions, **settings).select("row_key", "first"),
        "near-groups",
    )
    flagged = groups.filter("row_key.edition = 0").select(
        _drop_edition("row_key"), (F.col("first") == F.col("row_key")).alias("kept")
    )
    if originals is not None:
        duplicates = groups.filter("row_key.edition = 1 AND row_key != first")
        flagged = flagged.union(
            _find_duplicates_by_original(docs, originals, duplicates).withColumn(
                "kept", F.lit(False)
            )
        )
    keep_flags = flagged.groupBy("row_key").agg(
        F.every("kept").alias("kept"), F.count("*").alias("n")
    )
    keep_flags = written(
        keep_flags.filter("NOT kept OR n > 1").drop("n"), "near-copies"
    )

    joined = left_join_with_prefilter(packed(docs), keep_flags)
    unique_docs = joined.filter(F.isnull("kept"))
    if keep_flags.filter("kept").isEmpty():
        return unique_docs.select("row.*")
    return unique_docs.union(joined.filter("kept").dropDuplicates(["row_key"])).select(
        "row.*"
    )


def _find_duplicates_by_original(
    docs: DataFrame, originals: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return the `row_key` of each row whose original is grouped with an earlier row's original."""
    members = duplicates.select(
        F.explode(F.array("row_key", "first")).alias("row_key"), "first"
    )
    members = written(
        members.select(_drop_edition("row_key"), "first").distinct(), "original-copies"
    )

    def with_line_hashes(rows: DataFrame, output_column: str) -> DataFrame:
        hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
        filtered = prefilter_by_keys(
            rows.select("doc_id", "text"), members.select("row_key.doc_id"), ["doc_id"]
        )
        return filtered.select(
            "doc_id", row_key().alias("row_key"), hashes.alias(output_column)
        )

    original_lines = (
        with_line_hashes(originals, "before")
        .dropDuplicates(["row_key"])
        .join(members, "row_key")
    )
    derived = with_line_hashes(docs, "left").join(
        original_lines.drop("row_key").hint("merge"), "doc_id"
    )
    derived = derived.filter(F.array_size(F.array_except("left", "before")) == 0)
    derived = written(derived.select("row_key", "first"), "remnants")
    min_keys = derived.groupBy("first").agg(F.min("row_key").alias("earliest"))
    joined = derived.join(written(min_keys, "earliest-remnants"), "first")
    return joined.filter("row_key > earliest").select("row_key")


def _drop_edition(key: str) -> Column:
    return F.col(key).dropFields("edition").alias(key)


def _find_duplicate_groups(
    versions: list[DataFrame],
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
    crowded_bucket: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each row with the smallest key in its duplicate group as `first`.

    The DataFrames are processed together but grouped independently: each one's index is added to
    its row keys as `edition` and mixed into all of its hashes.
    """
    version = F.col("row_key.edition")
    texts = union_by_name(
        select_texts(docs).withColumn(
            "row_key", F.col("row_key").withField("edition", F.lit(index))
        )
        for index, docs in enumerate(versions)
    )
    fields = "n_shingles long, digest binary, buckets array<long>"
    versioned_hashes = {
        "digest": F.concat("digest", version.cast("string").cast("binary")),
        "buckets": F.transform("buckets", lambda bucket: bucket.bitwiseXOR(version)),
    }
    sketches = (
        with_fields(texts, similarity.sketch, fields)
        .drop("text")
        .withColumns(versioned_hashes)
    )
    sketches = written(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )
    representative = F.min(F.struct("row_key", "node", "n_shingles", "buckets")).alias(
        "least"
    )
    nodes = sketches.filter("n_shingles > 0").groupBy("digest").agg(representative)
    nodes = written(nodes.select("digest", "least.*"), "nodes")

    candidates = _with_texts(_assign_anchors(nodes), nodes, texts)
    labelled = _link_to_anchors(candidates, similarity, block_shingles)
    members = _prune_hot_buckets(
        _find_unresolved_members(labelled), candidates, similarity, crowded_bucket
    )
    edges = _link_across_blocks(
        members, labelled, candidates, similarity, block_shingles
    )
    anchors = labelled.select(F.col("anchor").alias("node")).distinct()
    roots = connected_components(
        edges.union(labelled.join(anchors, "node").select("node", "label"))
    )

    group = F.coalesce("root", "label", "node").alias("group")
    grouped = (
        nodes.join(labelled.select("node", "label"), "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
        .join(roots.withColumnRenamed("node", "label"), "label", "left")
    )
    grouped = written(grouped.select("digest", "row_key", group), "groups")
    min_keys = written(
        grouped.groupBy("group").agg(F.min("row_key").alias("first")), "firsts"
    )
    return sketches.join(
        grouped.join(min_keys, "group").select("digest", "first"), "digest", "left"
    ).select(
        "doc_id", "row_key", "n_shingles", F.coalesce("first", "row_key").alias("first")
    )


def _assign_anchors(nodes: DataFrame) -> DataFrame:
    """Return `node`, its `shared` buckets and its `anchor` for each node that shares a bucket."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = written(
        members.groupBy("bucket").count().filter("count > 1"), "bucket-sizes"
    )
    by_node = members.join(bucket_sizes, "bucket").groupBy("node")
    connectivity = by_node.agg(
        F.sum("count").alias("pull"), F.collect_list("bucket").alias("shared")
    )
    members = written(connectivity, "pulls").withColumn("bucket", F.explode("shared"))
    bucket_anchors = members.groupBy("bucket").agg(
        F.max(F.struct("pull", "node")).alias("best")
    )
    return (
        members.select("node", "bucket")
        .join(written(bucket_anchors, "bucket-anchors"), "bucket")
        .groupBy("node")
        .agg(
            F.max("best")["node"].alias("anchor"),
            F.collect_list("bucket").alias("shared"),
        )
    )


def _with_texts(anchored: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the candidates to their texts, filtering out other texts during the scan."""
    weight = F.greatest("n_shingles", F.lit(MIN_WEIGHT)).alias("weight")
    candidates = anchored.join(nodes, "node").select(
        *anchored.columns, "row_key", "n_shingles", weight
    )
    candidates = written(candidates, "candidates")
    texts = prefilter_by_keys(texts, candidates.select("row_key.doc_id"), ["doc_id"])
    texts = texts.select("row_key", "text").dropDuplicates(["row_key"])
    buckets = nodes.select("row_key", "row_key.edition", "buckets")
    enriched = (
        candidates.join(buckets, "row_key").join(texts, "row_key").drop("row_key")
    )
    return written(enriched, "candidate-texts")


def _link_to_anchors(
    candidates: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Add each candidate's `part` (its block index under its anchor) and its `label`.

    The label is the anchor if the two are connected within the block, and otherwise the smallest
    node connected to the candidate.
    """
    members = candidates.filter("node != anchor")
    block_counts = _parts(members, ["anchor"], block_shingles)
    columns = ["anchor", "part", "node", "buckets", "text"]
    partitioned = members.join(block_counts, "anchor").withColumn(
        "part", _hash_partition_id()
    )
    anchor_replicas = candidates.withColumn("anchor", F.col("node")).join(
        block_counts, "anchor"
    )
    anchor_replicas = anchor_replicas.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    blocks = partitioned.select(*columns).union(anchor_replicas.select(*columns))
    blocks = blocks.withColumn("block", F.xxhash64("anchor", "part"))

    def label_block(block: pa.Table) -> list:
        nodes = block["node"].to_numpy()
        anchors = block["anchor"].to_numpy()
        is_non_anchor = nodes != anchors
        # Give the anchor a negative label so that it is the smallest and survives merges.
        labels = _connect(
            block, np.where(is_non_anchor, nodes, -1 - nodes), None, similarity
        )
        labels = np.where(labels < 0, -1 - labels, labels)
        return [
            nodes[is_non_anchor],
            block["part"].filter(is_non_anchor),
            labels[is_non_anchor],
        ]

    labels = _map_blocks(blocks, label_block, "node long, part long, label long")
    labelled = candidates.select("node", "anchor", "shared", "weight").join(
        labels, "node", "left"
    )
    return written(labelled.withColumn("label", F.coalesce("label", "node")), "placed")


def _find_unresolved_members(placed: DataFrame) -> DataFrame:
    """Return `node`, `bucket` and bucket `size` for buckets that may still have a pair to link."""

    def has_multiple_values(column: str) -> Column:
        return F.coalesce(F.min(column) != F.max(column), F.lit(False))

    members = placed.withColumn("bucket", F.explode("shared"))
    is_unresolved = has_multiple_values("label") & (
        has_multiple_values("anchor") | has_multiple_values("part")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), is_unresolved.alias("is_open")
    )
    buckets = written(buckets.filter("is_open").drop("is_open"), "open-buckets")
    return written(
        members.select("node", "bucket").join(buckets, "bucket"), "open-members"
    )


def _prune_hot_buckets(
    members: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    crowded_bucket: int,
) -> DataFrame:
    """Prune hot buckets of nodes that share too few shingles with all hot bucket members combined.

    Shingles are shuffled as arrays, partitioned by hash range. A shingle that repeats within a
    batch is emitted once with no owner, so a passage common to all texts causes no skew.
    """
    is_hot = F.col("size") >= crowded_bucket
    hot_candidates = candidates.join(members.filter(is_hot), "node", "left_semi")
    total_shingles = hot_candidates.agg(F.sum("n_shingles")).first()[0]
    if not total_shingles:
        return members
    num_ranges = total_shingles // BLOCK_SHINGLES + 1

    def partition_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_size(batches):
            shingles, offsets = similarity.shingles(batch["text"])
            owners, versions = (
                np.repeat(batch[name].to_numpy(), np.diff(offsets))
                for name in ("node", "edition")
            )
            shingles, owners = _find_unique_shingle_owners(
                shingles ^ versions.astype(np.uint64), owners
            )
            range_ids = (shingles // np.uint64((2**64 - 1) // num_ranges)).astype(
                np.int64
            )
            starts = np.append(
                np.flatnonzero(np.diff(range_ids, prepend=-1)), len(range_ids)
            )
            list_arrays = [
                pa.ListArray.from_arrays(starts, v.view(np.int64))
                for v in (shingles, owners)
            ]
            yield [range_ids[starts[:-1]], *list_arrays]

    def count_unique_shingles(block: pa.Table) -> list:
        flattened = [
            block[name].combine_chunks().flatten().to_numpy()
            for name in ("hashes", "owners")
        ]
        owners = _find_unique_shingle_owners(*flattened)[1]
        return np.unique(owners[owners >= 0], return_counts=True)

    fields = "block long, hashes array<long>, owners array<long>"
    partitioned = map_batches(
        hot_candidates.select("node", "edition", "text"), partition_shingles, fields
    )
    partial_counts = _map_blocks(
        partitioned, count_unique_shingles, "node long, own long"
    )
    unique_counts = partial_counts.groupBy("node").agg(F.sum("own").alias("own"))
    is_unmatchable = 100 * (
        F.col("n_shingles") - F.col("own")
    ) < similarity.percent * F.col("n_shingles")
    unmatchable = unique_counts.join(
        candidates.select("node", "n_shingles"), "node"
    ).filter(is_unmatchable)
    flagged = members.join(
        unmatchable.select("node", F.lit(True).alias("is_loner")), "node", "left"
    )
    remaining = flagged.filter(~is_hot | F.col("is_loner").isNull()).drop("is_loner")
    return written(remaining, "open-members")


def _find_unique_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and their owners, using -1 for repeated shingles."""
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], -1)


def _link_across_blocks(
    members: DataFrame,
    placed: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    block_shingles: int,
) -> DataFrame:
    """Compare blocks sharing an unresolved bucket; return edges (`node`, `label`) between labels.

    Nodes already linked to their anchor get separate blocks, which need no comparison to each other.
    """
    unresolved = (
        members.groupBy("node")
        .agg(F.collect_list("bucket").alias("open"))
        .join(placed.select("node", "anchor", "label", "weight"), "node")
        .withColumn("attached", F.col("label") == F.col("anchor"))
    )
    unresolved = written(unresolved, "contenders")
    partitioned = unresolved.join(
        _parts(unresolved, ["anchor", "attached"], block_shingles),
        ["anchor", "attached"],
    ).select(
        "node",
        "label",
        F.xxhash64("anchor", "attached", _hash_partition_id()).alias("side"),
        F.explode("open").alias("bucket"),
    )
    uniform_label = F.when(F.min("label") == F.max("label"), F.min("label")).alias(
        "sole"
    )
    left_sides = written(
        partitioned.groupBy("bucket", "side").agg(uniform_label), "bucket-sides"
    )
    right_sides = left_sides.withColumnsRenamed({"side": "other", "sole": "other_sole"})
    block_pairs = left_sides.join(right_sides, "bucket").filter(
        F.coalesce(F.col("sole") != F.col("other_sole"), F.lit(True))
    )
    pair_id = F.xxhash64(F.least("side", "other"), F.greatest("side", "other")).alias(
        "block"
    )
    assignments = partitioned.join(block_pairs, ["bucket", "side"]).select(
        "node", "label", "side", pair_id
    )
    blocks = assignments.distinct().join(
        candidates.select("node", "buckets", "text"), "node"
    )

    def find_edges(block: pa.Table) -> list:
        old_labels = block["label"].to_numpy()
        sides = block["side"].to_numpy()
        new_labels = _connect(
            block, old_labels, sides if sides.min() < sides.max() else None, similarity
        )
        return np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )

    return _map_blocks(blocks, find_edges, "node long, label long")


def _parts(rows: DataFrame, keys: list[str], block_shingles: int) -> DataFrame:
    """Return the number of blocks needed for each key."""
    num_blocks = F.ceil(F.sum("weight") / block_shingles).alias("parts")
    return written(rows.groupBy(*keys).agg(num_blocks), "block-counts")


def _hash_partition_id() -> Column:
    return F.pmod(F.xxhash64("node"), "parts")


def _map_blocks(rows: DataFrame, block_fn, fields: str) -> DataFrame:
    """Apply `block_fn` to the rows of each `block`, using one Python UDF call per partition."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for _, keyed_batches in groupby(
            split_batches_by_key(batches, "block"), itemgetter(0)
        ):
            yield block_fn(pa.Table.from_batches(batch for _, batch in keyed_batches))

    return map_batches(
        rows.repartition("block").sortWithinPartitions("block"),
        process_partition,
        fields,
    )


def _connect(
    block: pa.Table, labels: np.ndarray, sides, similarity: Similarity
) -> np.ndarray:
    buckets = (
        block["buckets"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    return similarity.connect(block["text"].combine_chunks(), buckets, labels, sides)
