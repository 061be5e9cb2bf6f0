"""A Parquet table with atomic commits.

Spark cannot update Parquet in place, and a failed overwrite loses the table. Each write therefore
goes to a new directory, a *part*, which becomes visible only once a small *commit* file lists it.
A commit also stores metadata (`marks`), such as the last run applied, so that jobs can resume
without reprocessing. Files are never deleted or overwritten. A table supports one writer at a time
and any number of readers.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from jobledger import files
from jobledger.operators.changesets import (
    ADDED,
    CHANGE_KIND,
    CHANGED,
    apply_changes,
    compute_changeset,
)
from jobledger.schemas import build_struct

# Upserts are stored as change parts and merged on read. Exceeding this limit triggers compaction.
MAX_CHANGE_PARTS = 12

# The label that identifies change parts, and the column that orders their rows by commit.
CHANGES = "changes"
SEQUENCE_COLUMN = "_commit"

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Part:
    """An immutable directory of Parquet files."""

    path: str
    rows: int
    label: str = ""


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table. Commit number 0 means the table does not exist yet."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    marks: dict = field(default_factory=dict)


class Table:
    """A table stored in `folder`. `schema` and `keys` default to those of the latest commit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark, self.folder = spark, folder
        self.schema = schema
        self.keys = tuple(keys)
        self.head = Commit()
        if commit_number := files.find_last_file_number(spark, self._commit_path):
            manifest = json.loads(
                files.read_text(spark, self._commit_path(commit_number))
            )
            parts = tuple(Part(**part) for part in manifest["parts"])
            self.head = Commit(manifest["number"], parts, manifest["marks"])
            self.schema = schema or StructType.fromJson(manifest["schema"])
            self.keys = self.keys or tuple(manifest["keys"])

    @property
    def exists(self) -> bool:
        return self.head.number > 0

    @property
    def outstanding_changes(self) -> int:
        """The number of change parts that have not been compacted."""
        return sum(part.label == CHANGES for part in self.head.parts)

    def mark(self, name: str, default=None):
        """Return a metadata value from the latest commit."""
        return self.head.marks.get(name, default)

    def count(self) -> int:
        """Return the row count, scanning the data only if there are uncompacted changes."""
        if self.outstanding_changes:
            return self.read().count()
        return sum(part.rows for part in self.head.parts)

    def read(
        self,
        parts: Sequence[Part] | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the committed rows, or the given parts. Later commits do not affect the result.

        `narrow` prefilters each scan by key before any upserts are applied.
        """
        if self.schema is None:
            raise LookupError(f"there is no table in {self.folder}")
        parts = [
            part for part in (self.head.parts if parts is None else parts) if part.rows
        ]
        narrow = narrow or (lambda df: df)
        base_rows = narrow(
            self._scan([part for part in parts if part.label != CHANGES], self.schema)
        )
        change_parts = [part for part in parts if part.label == CHANGES]
        if not change_parts:
            return base_rows
        return apply_changes(
            base_rows,
            narrow(self.read_changes(*change_parts)),
            self.keys,
            SEQUENCE_COLUMN,
        )

    def write(self, rows: DataFrame) -> Part:
        """Write rows as an uncommitted part, matching columns to the schema by name."""
        return self._save(_conform_to_schema(rows, self.schema))

    def write_split(
        self, rows: DataFrame, conditions: Mapping[str, Column]
    ) -> list[Part]:
        """Like `write`, but partition the rows in one pass into one part per non-empty label.

        Each row gets the first label whose condition it matches, and must match at least one.
        """
        label = F.coalesce(
            *[F.when(condition, name) for name, condition in conditions.items()]
        )
        labelled_rows = _conform_to_schema(
            rows.withColumn(_PARTITION_COLUMN, label),
            self._schema_with(**{_PARTITION_COLUMN: StringType()}),
        )
        counts = [
            F.count_if(F.col(_PARTITION_COLUMN) == name).alias(name)
            for name in conditions
        ]
        folder = self.new_folder()
        observation = Observation()
        labelled_rows.observe(observation, *counts).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder)
        return [
            Part(f"{folder}/{_PARTITION_COLUMN}={name}", n, name)
            for name, n in observation.get.items()
            if n
        ]

    def write_by(self, rows: DataFrame, label: Column) -> list[Part]:
        """Like `write_split`, but partition by `label`. Its values must be safe directory names."""
        schema = self._schema_with(**{_PARTITION_COLUMN: StringType()})
        folder = self.new_folder()
        _conform_to_schema(
            rows.withColumn(_PARTITION_COLUMN, label), schema
        ).write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        counts = (
            self.spark.read.schema(schema)
            .parquet(folder)
            .groupBy(_PARTITION_COLUMN)
            .count()
            .collect()
        )
        return [
            Part(f"{folder}/{_PARTITION_COLUMN}={name}", n, name)
            for name, n in sorted(counts)
        ]

    def commit(self, parts: Sequence[Part], **metadata) -> None:
        """Commit `parts` as the table's contents. Omitted metadata keys keep their values."""
        new_commit = Commit(
            self.head.number + 1, tuple(parts), {**self.head.marks, **metadata}
        )
        manifest = {
            **asdict(new_commit),
            "keys": self.keys,
            "schema": self.schema.jsonValue(),
        }
        files.create_file_atomically(
            self.spark, self._commit_path(new_commit.number), json.dumps(manifest)
        )
        self.head = new_commit

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.commit([])
        return self

    def attach(self, path: str) -> "Table":
        """Add existing Parquet files to the table without copying or modifying them."""
        path = files.qualify_path(self.spark, path)
        if all(part.path != path for part in self.head.parts):
            self.add(Part(path, self._files(self.schema, path).count()))
        return self

    def add(self, part: Part, **metadata) -> Part:
        """Append a part to the table and commit."""
        self.commit(
            [*self.head.parts, part] if part.rows else self.head.parts, **metadata
        )
        return part

    def append(self, rows: DataFrame, **metadata) -> Part:
        """Append rows to the table and commit."""
        return self.add(self.write(rows), **metadata)

    def replace(self, rows: DataFrame, **metadata) -> None:
        """Replace the table's contents with `rows` and commit."""
        self.commit([self.write(rows)], **metadata)

    def clear(self, **metadata) -> None:
        """Truncate the table without deleting its files."""
        self.commit([], **metadata)

    def write_changes(self, changes: DataFrame) -> Part:
        """Write a changeset, or plain rows to upsert by key, as an uncommitted change part."""
        change_kind = (
            F.col(CHANGE_KIND) if CHANGE_KIND in changes.columns else F.lit(CHANGED)
        )
        sequenced_changes = changes.withColumns(
            {CHANGE_KIND: change_kind, SEQUENCE_COLUMN: F.lit(self.head.number + 1)}
        )
        return self._save(
            _conform_to_schema(sequenced_changes, self.changes_schema()), CHANGES
        )

    def read_changes(self, *parts: Part) -> DataFrame:
        """Read parts written by `write_changes`, including their `change_kind` column."""
        return self._scan(parts, self.changes_schema())

    def commit_changes(self, change_part: Part, **metadata) -> None:
        """Commit a part from `write_changes`, compacting if it would exceed `MAX_CHANGE_PARTS`."""
        if not change_part.rows:
            self.commit(self.head.parts, **metadata)
        elif not any(part.rows for part in self.head.parts):
            self.commit([Part(change_part.path, change_part.rows)], **metadata)
        elif self.outstanding_changes < MAX_CHANGE_PARTS:
            self.add(change_part, **metadata)
        else:
            self.replace(self.read([*self.head.parts, change_part]), **metadata)

    def upsert(self, changes: DataFrame, **metadata) -> Part:
        """Insert, update and delete by key, writing only the rows that change."""
        part = self.write_changes(changes)
        self.commit_changes(part, **metadata)
        return part

    def revise(self, old_rows: DataFrame, new_rows: DataFrame, **metadata) -> Part:
        """Replace the stored `old_rows` with `new_rows`, writing only the differences."""
        new_rows = _conform_to_schema(new_rows, self.schema)
        if not any(part.rows for part in self.head.parts):
            return self.upsert(
                new_rows.withColumn(CHANGE_KIND, F.lit(ADDED)), **metadata
            )
        return self.upsert(compute_changeset(old_rows, new_rows, self.keys), **metadata)

    def changes_schema(self) -> StructType:
        """Return the schema of the table's change parts."""
        return self._schema_with(
            **{CHANGE_KIND: StringType(), SEQUENCE_COLUMN: LongType()}
        )

    def new_folder(self) -> str:
        """Return a unique path for the next part."""
        return f"{self.folder}/data/{self.head.number + 1:012d}-{uuid.uuid4().hex[:12]}"

    def _schema_with(self, **extra_fields: DataType) -> StructType:
        return StructType([*self.schema, *build_struct(**extra_fields)])

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.folder}/commits/{commit_number:012d}.json"

    def _save(self, rows: DataFrame, label: str = "") -> Part:
        folder = self.new_folder()
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(folder)
        return Part(folder, observation.get["rows"], label)

    def _scan(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        if not parts:
            null_columns = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
        return self._files(schema, *[part.path for part in parts])

    def _files(self, schema: StructType, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, rename and cast columns to match `schema`, resolving names case-insensitively."""
    input_columns = {name.lower() for name in rows.columns}
    missing_columns = [
        name for name in schema.fieldNames() if name.lower() not in input_columns
    ]
    if missing_columns:
        raise ValueError(
            f"the rows lack the table's columns {', '.join(missing_columns)}"
        )
    return rows.to(schema.toNullable())
