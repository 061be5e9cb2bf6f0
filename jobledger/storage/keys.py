"""A bucketed index of the raw table's keys, so that loads never shuffle the stored keys.

The index has one row per posting id and run. Its files are bucketed by id, so a batch of any size
can be repartitioned to match the buckets and joined without shuffling the index.

The index is derived from the raw table and refreshed before each use, so a load never has to
commit two tables. New keys form a *segment*, which is compacted with earlier ones of similar size.
This keeps the segment count low and rewrites a key only as often as the table doubles in size.
"""

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobledger import schemas
from jobledger.functions.times import epoch_micros
from jobledger.operators.sizing import input_bytes
from jobledger.storage.catalog import FILES
from jobledger.storage.derived import get_backlog
from jobledger.storage.table import Part
from jobledger.storage.warehouse import Warehouse

KEYS_TABLE = "raw.posting_keys"

# Above ROWS_PER_BUCKET raw rows per bucket, the bucket count quadruples and the index is rebuilt.
MIN_BUCKETS = 8
ROWS_PER_BUCKET = 16_000_000

# Maximum batch bytes per bucket for a shuffled hash join. Larger batches use a sort-merge join.
_HASHED_BYTES = 64 << 20

_ID_COLUMN = "posting_id"
_SCHEMA = schemas.build_struct(posting_id=schemas.TEXT, loaded_at=schemas.TIME)


class RawKeyIndex:
    """Key index for a warehouse's raw table, refreshed on construction."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.table(KEYS_TABLE, _SCHEMA)
        raw, self.buckets = warehouse.raw(), MIN_BUCKETS
        while raw.count() > self.buckets * ROWS_PER_BUCKET:
            self.buckets *= 4
        backlog = get_backlog(self._table, raw, recipe=f"{self.buckets} buckets")
        self.segments = list(backlog.kept)
        if row_count := sum(part.rows for part in backlog.waiting):
            segments_to_compact = []
            while self.segments and self.segments[-1].rows <= 2 * row_count:
                segments_to_compact.append(self.segments.pop())
                row_count += segments_to_compact[-1].rows
            new_keys = (
                raw.read(backlog.waiting)
                .select(*_SCHEMA.names)
                .filter(F.col(_ID_COLUMN).isNotNull())
            )
            segment = self._write(
                new_keys.unionByName(self._table.read(segments_to_compact))
            )
            self.segments += [segment] if segment.rows else []
            self._table.commit(self.segments, **backlog.marks)

    @property
    def last_run(self) -> int | None:
        """The timestamp of the latest run with a non-null id, in epoch microseconds."""
        return max(
            (int(part.label) for part in self.segments if part.label), default=None
        )

    def sightings(self, batch: DataFrame, only_its_runs: bool = False) -> DataFrame:
        """Return the stored (`posting_id`, `loaded_at`) pairs for the ids in `batch`.

        With `only_its_runs`, segments that end before the batch's earliest run are pruned, so no
        segments are scanned for a run that is newer than all stored runs.
        """
        segments = self.segments
        if only_its_runs and segments:
            (first_run,) = batch.agg(epoch_micros(F.min("loaded_at"))).first()
            dated_segments = [
                part for part in segments if part.label and first_run is not None
            ]
            segments = [part for part in dated_segments if int(part.label) >= first_run]
        if not segments:
            return self._table.read([])
        bucket_spec = f"CLUSTERED BY ({_ID_COLUMN}) SORTED BY ({_ID_COLUMN}) INTO {self.buckets} BUCKETS"
        index_sql = self._warehouse.catalog.folders(self._table, segments, bucket_spec)
        ids = (
            batch.select(_ID_COLUMN)
            .dropna()
            .distinct()
            .repartition(self.buckets, _ID_COLUMN)
        )
        fits_in_memory = input_bytes(batch) <= self.buckets * _HASHED_BYTES
        lookup_ids = ids.hint("shuffle_hash" if fits_in_memory else "merge")
        return self._warehouse.spark.sql(index_sql).join(
            lookup_ids, _ID_COLUMN, "left_semi"
        )

    def _write(self, keys: DataFrame) -> Part:
        """Write one file per bucket via a transient table, as `bucketBy` requires `saveAsTable`."""
        catalog = self._warehouse.catalog
        folder = self._table.new_folder()
        observation = Observation()
        table_name = catalog.qualified(f"{FILES}.segment_{uuid.uuid4().hex}")
        catalog.create_layer(FILES)
        metrics = F.count("*").alias("rows"), epoch_micros(F.max("loaded_at")).alias(
            "last_run"
        )
        (
            keys.distinct()
            .repartition(self.buckets, _ID_COLUMN)
            .observe(observation, *metrics)
            .write.bucketBy(self.buckets, _ID_COLUMN)
            .sortBy(_ID_COLUMN)
            .saveAsTable(table_name, format="parquet", path=folder)
        )
        self._warehouse.spark.sql(f"DROP TABLE {table_name}")
        row_count = observation.get["rows"]
        last_run = observation.get["last_run"]
        return Part(folder, row_count, "" if last_run is None else str(last_run))
