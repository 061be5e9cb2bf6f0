"""Names in Spark's catalog, so that plain SQL reads `marts.dim_companies`.

A table's folders are the partitions of an external table, and its public name is a view that picks
the committed ones. Partitions are only ever added, so a query that began before a republish ends on
the rows that it began with. Dropping any of these names removes no data.

With a metastore the names serve every session. Without one they last as long as the application.
"""

import hashlib
import threading
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from jobledger.operators.changesets import CHANGE_KIND, REMOVED
from jobledger.storage.table import CHANGES, SEQUENCE_COLUMN, Part, Table

# Layer containing the external tables that back the views.
FILES = "jobledger_files"

_locks: dict[str, threading.RLock] = {}


class Catalog:
    """Catalog databases for the warehouse at `root`: one per layer, named `<prefix><layer>`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._declared: set[str] = set()
        self._columns: dict[str, Sequence[str]] = {}

    def qualified(self, name: str) -> str:
        """Return the prefixed, quoted SQL identifier for a `layer.table` name."""
        return ".".join(map(_quote_identifier, f"{self._prefix}{name}".split(".")))

    def lock(self, name: str) -> threading.RLock:
        """Return the lock that stops other threads in this application from replacing `name`."""
        return _locks.setdefault(self.qualified(name), threading.RLock())

    def create_layer(self, layer: str) -> None:
        """Create the layer's database if it does not exist. No data is stored at its location."""
        database = self.qualified(layer)
        location = _quote_literal(f"{self._root}/_catalog/{layer}")
        self._declare(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")

    def publish(
        self, name: str, table: Table, columns: Sequence[str], order: str = ""
    ) -> None:
        """Publish `columns` of the committed rows as view `name`, optionally sorted by `order`."""
        fingerprint = f"{table.folder} as of {_digest(table.head.parts, table.schema, columns, order)}"
        (layer, short_name), view = name.split("."), self.qualified(name)
        with self.lock(name):
            existing_fingerprint = self._stamp(name)
            if name in self._columns and (
                not existing_fingerprint or self._columns[name] != columns
            ):
                # The view was dropped or its columns changed, so the DDL cache may be stale.
                self._declared.clear()
            self._columns[name] = columns
            if existing_fingerprint != fingerprint:
                self.create_layer(layer)
                self._spark.sql(
                    f"CREATE OR REPLACE VIEW {view} COMMENT {_quote_literal(fingerprint)} "
                    f"AS SELECT {_listed(columns)} FROM ({self._committed_rows(table)}) "
                    + (f"ORDER BY {order}" if order else "")
                )
            alias_sql = f"{_quote_identifier(short_name)} AS SELECT {_listed(columns)} FROM {view}"
            self._declare(f"CREATE OR REPLACE TEMP VIEW {alias_sql}")

    def shows(self, name: str, table: Table) -> bool:
        """Return whether view `name` was last published for `table`, not by another warehouse."""
        return self._stamp(name).startswith(f"{table.folder} as of ")

    def folders(
        self, table: Table, parts: Sequence[Part], bucket_spec: str = ""
    ) -> str:
        """Register warehouse-written parts as partitions and return a query over them.

        `bucket_spec` is the SQL clause that declares their bucketing.
        """
        layout = f"PARTITIONED BY (_part STRING) {bucket_spec}"
        external_table = self._external_table(table, f"{table.folder}/data", layout)
        locations = {
            _quote_literal(_digest(part.path)): _quote_literal(part.path)
            for part in parts
        }
        partition_specs = [
            f"PARTITION (_part = {name}) LOCATION {path}"
            for name, path in locations.items()
        ]
        self._declare(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return f"SELECT * EXCEPT (_part) FROM {external_table} WHERE _part IN ({', '.join(locations)})"

    def _declare(self, statement: str) -> None:
        """Run an idempotent DDL statement, skipping it if it has already run."""
        if statement not in self._declared:
            self._spark.sql(statement)
            self._declared.add(statement)

    def _stamp(self, name: str) -> str:
        try:
            return self._spark.catalog.getTable(self.qualified(name)).description or ""
        except AnalysisException:
            return ""

    def _external_table(self, table: Table, location: str, layout: str) -> str:
        schema = _get_storage_schema(table).toDDL()
        name = f"{FILES}.{table.folder.rpartition('/')[2]}_{_digest(location, schema, layout)}"
        with self.lock(name):
            self.create_layer(FILES)
            self._declare(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema}) USING parquet "
                f"{layout} LOCATION {_quote_literal(location)}"
            )
        return self.qualified(name)

    def _committed_rows(self, table: Table) -> str:
        """Build the SQL equivalent of `Table.read`."""
        nonempty_parts = [part for part in table.head.parts if part.rows]
        change_parts = [part for part in nonempty_parts if part.label == CHANGES]
        attached_parts = [part for part in nonempty_parts if not self._is_written(part)]
        written_parts = [
            part
            for part in nonempty_parts
            if part.label != CHANGES and self._is_written(part)
        ]

        options = "OPTIONS (recursiveFileLookup true)"
        scans = [
            f"TABLE {self._external_table(table, part.path, options)}"
            for part in attached_parts
        ]
        scans += [self.folders(table, written_parts)] if written_parts else []
        base_sql = " UNION ALL ".join(scans) or _build_empty_select(
            _get_storage_schema(table)
        )
        if not change_parts:
            return base_sql
        join_condition = " AND ".join(
            f"base.{key} <=> changed.{key}"
            for key in map(_quote_identifier, table.keys)
        )
        row_number = f"row_number() OVER (PARTITION BY {_listed(table.keys)} ORDER BY {SEQUENCE_COLUMN} DESC)"
        changes_sql = self.folders(table, change_parts)
        return f"""
            SELECT * FROM ({base_sql}) base LEFT ANTI JOIN ({changes_sql}) changed ON {join_condition}
            UNION ALL
            SELECT * EXCEPT (_place) FROM (SELECT *, {row_number} AS _place FROM ({changes_sql}))
            WHERE _place = 1 AND {CHANGE_KIND} <> {_quote_literal(REMOVED)}
        """

    def _is_written(self, part: Part) -> bool:
        path_segments = part.path.removeprefix(f"{self._root}/").split("/")
        return part.path.startswith(f"{self._root}/") and path_segments[2:3] == ["data"]


def _get_storage_schema(table: Table) -> StructType:
    return (table.changes_schema() if table.keys else table.schema).toNullable()


def _build_empty_select(schema: StructType) -> str:
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) {_quote_identifier(field.name)}"
        for field in schema
    ]
    return f"SELECT {', '.join(null_columns)} LIMIT 0"


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _listed(columns: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, columns))


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
