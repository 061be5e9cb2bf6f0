"""Spark data source for the search service, with one partition per search.

One task fetches a term's pages sequentially, because each request depends on the previous
response. If that task fails, Spark retries only that term.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from jobledger.schemas import PAGE_SCHEMA, TEXT, build_struct
from jobledger.shipping import ship_library
from jobledger.sources.service import SearchClient

# A landed page plus the outcome of its request.
REQUEST_SCHEMA = StructType(
    [
        *PAGE_SCHEMA,
        *build_struct(outcome=TEXT, pause_seconds=DoubleType(), message=TEXT),
    ]
)

# A (run time, search term) pair.
Search = tuple[datetime, str]

_REQUESTS_PER_BATCH = 64


def register_search_source(
    spark: SparkSession, client: SearchClient
) -> Callable[[Sequence[Search]], DataFrame]:
    """Register a source for `client` and return a function that loads request records for searches.

    The DataFrame calls the service on every evaluation, so materialize it before use. The client is
    captured in the source rather than passed as an option to keep credentials out of plans and logs.
    """
    format_name = f"job_search_{uuid.uuid4().hex}"

    class SearchSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> StructType:
            return REQUEST_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return _SearchReader(client, json.loads(self.options["searches"]))

    def read_searches(searches: Sequence[Search]) -> DataFrame:
        searches_json = json.dumps(
            [(run_time.isoformat(), term) for run_time, term in searches]
        )
        return spark.read.format(format_name).option("searches", searches_json).load()

    ship_library(spark)
    spark.dataSource.register(SearchSource)
    return read_searches


class _SearchReader(DataSourceReader):
    def __init__(self, client: SearchClient, searches: list[list[str]]):
        self._client, self._searches = client, searches

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(search) for search in self._searches]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        run_time, term = partition.value
        return iter_request_batches(
            [(datetime.fromisoformat(run_time), term, self._client)]
        )


def iter_request_batches(
    searches: Iterable[tuple[datetime, str, SearchClient]],
) -> Iterator[pa.RecordBatch]:
    """Paginate each search with its client and lazily yield Arrow batches of request records."""
    records = (
        {"loaded_at": run_time, "term": term, **request._asdict()}
        for run_time, term, client in searches
        for request in client.page_through(term)
    )
    for batch in batched(records, _REQUESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), to_arrow_schema(REQUEST_SCHEMA))
