"""The warehouse directory, with tables organized by layer: `<root>/<layer>/<table>`.

A published table is exposed to SQL as a view of the same name, such as `marts.dim_companies`. The
view belongs to the warehouse that last published it and is refreshed on every commit to its table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from jobledger import files, schemas
from jobledger.operators.unions import union_by_name
from jobledger.scratch import new_scratch_path
from jobledger.storage.catalog import Catalog
from jobledger.storage.table import Part, Table

RAW_TABLE = "raw.postings"
STAGING_TABLE = "raw.postings_staging"
HISTORY_TABLE = "snapshots.snap_postings"

# The staging table is the interface to other SQL warehouses, which fold identifiers to upper case.
STAGING_SCHEMA = StructType(
    [
        StructField(column.name.upper(), column.dataType)
        for column in schemas.CAPTURE_SCHEMA
    ]
)

# Session config for the prefix added to each layer's name in the catalog, as in `test_marts`.
PREFIX_SETTING = "spark.jobledger.layerPrefix"

_PRIVATE, _ORDER = "private_columns", "order"


def build_view_metadata(private: Sequence[str] = (), order: str = "") -> dict:
    """Build commit metadata that hides `private` columns and sets the view's `ORDER BY`."""
    return {_PRIVATE: list(private), _ORDER: order}


class Warehouse:
    """Tables by name, such as `marts.dim_companies`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        prefix = spark.conf.get(PREFIX_SETTING, "") if prefix is None else prefix
        self.catalog = Catalog(spark, self.root, prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint directory.

        With a metastore, layers are prefixed with `scratch_` because other applications share it.
        """
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            None if is_in_memory else "scratch_",
        )

    def folder(self, name: str) -> str:
        layer, table = name.split(".")
        return f"{self.root}/{layer}/{table}"

    def table(
        self, name: str, schema: StructType | None = None, keys: Sequence[str] = ()
    ) -> Table:
        """Return the named table at its latest commit. Nothing is created until the first write."""
        return _CatalogTable(self, name, schema, keys)

    def raw(self) -> Table:
        """Return the table of merged captures. It is append-only unless a load is rolled back."""
        return self.table(RAW_TABLE, schemas.CAPTURE_SCHEMA)

    def buffer(self) -> Table:
        """Return the staging table of captures waiting to be merged."""
        if self.spark.conf.get("spark.sql.caseSensitive") == "true":
            raise RuntimeError(
                "the buffer's upper-case columns need spark.sql.caseSensitive=false"
            )
        return self.table(STAGING_TABLE, STAGING_SCHEMA)

    def history(self) -> Table:
        """Return the history table of posting versions."""
        return self.table(HISTORY_TABLE, schemas.VERSION_SCHEMA, ["dbt_scd_id"])

    def read(self, name: str) -> DataFrame:
        """Read an existing table, excluding the private columns that only its job needs."""
        table = self.table(name)
        return table.read().drop(*table.mark(_PRIVATE, []))

    def publish(self, name: str, df: DataFrame, order: str = "") -> DataFrame:
        """Overwrite the named table with `df`, register it, and return the stored rows."""
        table = self.table(name, df.schema)
        table.replace(df, **build_view_metadata(order=order))
        self.register(name, table)
        return table.read()

    def publish_alias(self, name: str, source: Table) -> None:
        """Publish another table's files under a second name, without copying them."""
        table = self.table(name, source.schema, source.keys)
        if not table.exists or table.head.parts != source.head.parts:
            table.commit(
                source.head.parts, **build_view_metadata(source.mark(_PRIVATE, []))
            )
        self.register(name, table)

    def register(self, name: str, table: Table | None = None) -> None:
        """Register the table as a catalog view and as an unqualified temp view in this session."""
        table = table or self.table(name)
        if table.schema is None:
            raise LookupError(f"there is no table in {table.folder}")
        private = table.mark(_PRIVATE, [])
        columns = [column for column in table.schema.names if column not in private]
        self.catalog.publish(name, table, columns, table.mark(_ORDER, ""))

    def dictionary(self, names: Sequence[str]) -> DataFrame:
        """Return the data type, row count and null count of each column in the tables' views."""

        def profile_table(name: str) -> DataFrame:
            with self.catalog.lock(name):
                self.register(name)
                df = self.spark.table(self.catalog.qualified(name))
            column_stats = [
                F.struct(
                    F.lit(column.lower()).alias("column_name"),
                    F.lit(data_type).alias("data_type"),
                    F.count("*").alias("row_count"),
                    F.count_if(F.isnull(column)).alias("null_count"),
                )
                for column, data_type in df.dtypes
            ]
            profile = df.agg(F.array(*column_stats).alias("columns"))
            return profile.select(F.lit(name).alias("relation"), F.inline("columns"))

        return union_by_name(map(profile_table, names))

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return each table's `layer`, `relation` and `row_count`, counted from its files."""

        def count_rows(name: str) -> DataFrame:
            layer, relation = map(F.lit, name.split("."))
            columns = [
                layer.alias("layer"),
                relation.alias("relation"),
                F.count("*").alias("row_count"),
            ]
            return self.read(name).select(*columns)

        return union_by_name(map(count_rows, names))

    def names(self) -> list[str]:
        """List the names of all existing tables."""
        commit_dirs = files.glob_paths(self.spark, f"{self.root}/*/*/commits")
        return [".".join(path.split("/")[-3:-1]) for path in commit_dirs]

    def superseded_folders(self) -> list[str]:
        """List data directories that no table currently references. The library never deletes them.

        While a job runs, this includes its uncommitted writes and parts its readers still use.
        """
        referenced_paths = {
            part.path for name in self.names() for part in self.table(name).head.parts
        }
        parent_dirs = {path.rpartition("/")[0] for path in referenced_paths}
        data_dirs = files.glob_paths(self.spark, f"{self.root}/*/*/data/*")
        partition_dirs = files.glob_paths(self.spark, f"{self.root}/*/*/data/*/*=*")
        unused_dirs = [
            path
            for path in data_dirs
            if path not in referenced_paths and path not in parent_dirs
        ]
        return unused_dirs + [
            p
            for p in partition_dirs
            if p not in referenced_paths and p.rpartition("/")[0] in parent_dirs
        ]


class _CatalogTable(Table):
    """A table that, once published, refreshes its catalog view after each commit."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | None,
        keys: Sequence[str],
    ):
        super().__init__(warehouse.spark, warehouse.folder(name), schema, keys)
        self._warehouse, self._name = warehouse, name

    def commit(self, parts: Sequence[Part], **metadata) -> None:
        super().commit(parts, **metadata)
        with self._warehouse.catalog.lock(self._name):
            if self._warehouse.catalog.shows(self._name, self):
                self._warehouse.register(self._name, self)
