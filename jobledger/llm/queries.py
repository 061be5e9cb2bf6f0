"""Queries that run each corpus operator with production settings, given `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text), `benchmark` (item_id, text),
`labels` (doc_id, toxic) and `embeddings` (vec_id, embedding). Large output columns are replaced
with digests so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm import bpe
from jobledger.llm.alignment import align_tokenizers
from jobledger.llm.corpus import read_table
from jobledger.llm.decontamination import find_contamination
from jobledger.llm.exact_search import top_inner_products
from jobledger.llm.line_dedup import dedup_lines
from jobledger.llm.lm_scoring import score_against_baseline
from jobledger.llm.minmax_hash import Similarity
from jobledger.llm.near_dedup import find_near_duplicates
from jobledger.llm.neighbours import nearest_neighbours
from jobledger.llm.quality import fit_quality_model, score_quality
from jobledger.llm.secret_scan import find_secrets
from jobledger.llm.token_counts import count_tokens
from jobledger.llm.token_store import TokenStore, write_token_store
from jobledger.scratch import new_scratch_path

# Secret kinds detected by pattern alone, with no checksum or enclosing delimiters.
PLAIN_SECRET_KINDS = ("assign", "access", "hex")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the attention model and a unigram baseline.

    Both are trained on 80% of the documents. The rest are held out based on a hash of `doc_id`.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(
        1
    )
    return score_against_baseline(docs, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_subwords"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, and read each one back through the index."""
    docs = read_table(spark, data_dir, "documents")
    store_path = new_scratch_path(spark, "token-store")
    write_token_store(docs, store_path)
    stored_tokens = TokenStore.open(spark, store_path).read(docs)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line sequences that appeared earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using the unigram tokenizer."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 80% similarity threshold on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, Similarity(shingle_words=4)).drop("row_key")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every vector whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality and abuse probabilities and its `keep` flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts for `PLAIN_SECRET_KINDS`.

    Spans cover the whole match, so an assignment's span starts at its keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PLAIN_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    return bpe.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 integer inner products for every vector whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(embeddings, F.col("vec_id") % 100 == 0, k=10)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score alignment typicality."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups != "", F.sha2(groups, 256)).otherwise("")

    aligned = align_tokenizers(
        read_table(spark, data_dir, "documents"), keep_groups_as=hash_groups
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")
