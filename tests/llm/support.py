"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_sample_dir

# Unused input columns whose names collide with columns that the operators create.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "node",
    "ids",
    "score",
    "n_tokens",
    "spans",
    "_result",
    "keep",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "It's  a\ttest's end.\r\n\r\n  Two   spaces \n",
    "na\u00efve caf\u00e9 \u00a0Ελλάς ΟΔΟΣ İstanbul e\u0301 \u0301 "
    "日本語のテキスト 🙂🙂 \u2003 \u0085 a\u3000\n b",
    "<|endoftext|> a<|endoftext|>b  <|endoftext|>  <|ENDOFTEXT|> <|startoftext|> ^ x^ ^^",
    "nul\x00byte \x1c\x1f 12345 3.14 \x7f",
    "a" * 5000 + " " * 300 + "ab" * 700,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na re si to vu the ing er an".split()
    ranks = [int(vocab_size ** rng.random()) for _ in range(num_words)]
    return " ".join(
        "".join(random.Random(r).choices(syllables, k=len(str(r)) + 1)) for r in ranks
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of `(doc_id, text)` rows plus `CONFLICTING_COLUMNS`."""
    ids, texts = zip(*rows, strict=True) if (rows := list(rows)) else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(ids), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def make_edge_case_rows(long_words: int = 200_000) -> list[tuple]:
    """Return edge-case texts, a text longer than a slice, a duplicate row and duplicate/null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " ".join([generate_text(1, 1000)] * (long_words // 1000)),
            ]
        )
    )
    return [*rows, rows[4], (3, "another text"), (None, "no id here")]


def sample(table_name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = df.select(*columns or df.columns).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row[1:])))
