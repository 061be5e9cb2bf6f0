"""Read input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobledger import files, schemas

RAW_POSTINGS = "raw_postings"
STAGING_POSTINGS = "postings_staging"
SNAPSHOT_POSTINGS = "snap_postings"
PAGES = "api_pages"
DOCUMENTS = "posting_documents"
LOOKUPS = "posting_lookups"
ENTRIES = "manual_entries"

SCHEMAS = {
    RAW_POSTINGS: schemas.CAPTURE_SCHEMA,
    STAGING_POSTINGS: schemas.CAPTURE_SCHEMA,
    SNAPSHOT_POSTINGS: schemas.VERSION_SCHEMA,
    PAGES: schemas.PAGE_SCHEMA,
    DOCUMENTS: schemas.DOCUMENT_SCHEMA,
    LOOKUPS: schemas.LOOKUP_SCHEMA,
    ENTRIES: schemas.ENTRY_SCHEMA,
}


def read_parquet_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read the Parquet files under `path`."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_parquet_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `path`, oldest first, including late-arriving files."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


@dataclass(frozen=True)
class Dataset:
    """The input tables in one directory, read with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        return stream_parquet_files(self.spark, self.path(table), SCHEMAS[table])

    @property
    def captures(self) -> DataFrame:
        return self.read(RAW_POSTINGS)

    @property
    def buffered(self) -> DataFrame:
        return self.read(STAGING_POSTINGS)

    @property
    def versions(self) -> DataFrame:
        return self.read(SNAPSHOT_POSTINGS)

    @property
    def pages(self) -> DataFrame:
        return self.read(PAGES)

    @property
    def documents(self) -> DataFrame:
        return self.read(DOCUMENTS)

    @property
    def lookups(self) -> DataFrame:
        return self.read(LOOKUPS)

    @property
    def entries(self) -> DataFrame:
        return self.read(ENTRIES)
