"""Fetch every page of every search term and write the responses to the landing directory.

Each term runs as a separate task. Spark would start one task per core, so terms are batched by the
client's connection limit, and each batch is materialized before the next one starts.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger import files, schemas
from jobledger.functions.times import as_utc
from jobledger.scratch import materialize, materialize_sequentially
from jobledger.shipping import ship_library
from jobledger.sources.pages import MISSING, PAGE_KEY, TERM_KEY
from jobledger.sources.recording import ReplayTransport, SimulatedClock
from jobledger.sources.search import (
    REQUEST_SCHEMA,
    Search,
    iter_request_batches,
    register_search_source,
)
from jobledger.sources.service import SearchClient

log = logging.getLogger(__name__)

_REPEATED_FAILURES = 100


def fetch_pages(
    searches: DataFrame, client: SearchClient, output_dir: str
) -> DataFrame:
    """Paginate through each (`loaded_at`, `term`) search, write the responses and return the requests.

    Responses are materialized before they are read, so a term is refetched only if its own task is
    lost. They are committed to `output_dir`, which must not exist yet, only after every term has
    finished, so a load never sees a partial run. Failed requests are also written, with their status.
    """
    distinct_searches = searches.select(*TERM_KEY).distinct().toLocalIterator()
    return _fetch(searches.sparkSession, distinct_searches, client, output_dir)


def fetch_run(
    spark: SparkSession,
    client: SearchClient,
    terms: Sequence[str],
    run_time: datetime,
    landing_dir: str,
) -> DataFrame:
    """Fetch one run of `terms`, timestamped `run_time`, into its own subdirectory of `landing_dir`."""
    run_dir = f"{landing_dir.rstrip('/')}/run-{as_utc(run_time):%Y%m%dT%H%M%S-%f}"
    return _fetch(
        spark,
        [(as_utc(run_time), term) for term in dict.fromkeys(terms)],
        client,
        run_dir,
    )


def replay_fetch(
    recorded_pages: DataFrame, client: SearchClient, output_dir: str
) -> DataFrame:
    """Like `fetch_pages`, but replay the searches and responses in `recorded_pages`.

    No connections are opened, so each task processes all the terms in its partition.
    """

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return iter_request_batches(
            (
                *search,
                replace(
                    client, transport=ReplayTransport(pages), clock=SimulatedClock()
                ),
            )
            for search, pages in groupby(rows, itemgetter(*TERM_KEY))
        )

    ship_library(recorded_pages.sparkSession)
    sorted_pages = recorded_pages.repartition(*TERM_KEY).sortWithinPartitions(*PAGE_KEY)
    return _write_to_landing(
        materialize(
            sorted_pages.mapInArrow(replay_partition, REQUEST_SCHEMA), "requests"
        ),
        output_dir,
    )


def _fetch(
    spark: SparkSession,
    searches: Iterable[Search],
    client: SearchClient,
    output_dir: str,
) -> DataFrame:
    batches = map(
        register_search_source(spark, client), batched(searches, client.connections)
    )
    return _write_to_landing(
        materialize_sequentially(spark, batches, REQUEST_SCHEMA, "requests"), output_dir
    )


def _write_to_landing(requests: DataFrame, output_dir: str) -> DataFrame:
    spark = requests.sparkSession
    temp_path = files.make_temp_path(files.qualify_path(spark, output_dir))
    responses = requests.filter(F.col("status") != MISSING)
    responses.select(*schemas.PAGE_SCHEMA.fieldNames()).write.parquet(temp_path)
    files.commit_temp_file(spark, temp_path, output_dir)
    # Log failures again on the driver, since executor logs are rarely read.
    failures = requests.select("message").dropna()
    for (message,) in (logged_failures := failures.take(_REPEATED_FAILURES)):
        log.warning(message)
    if len(logged_failures) == _REPEATED_FAILURES:
        log.warning(
            "%d terms failed in all; the executors' logs name each", failures.count()
        )
    log.info("landed the pages in %s", output_dir)
    return requests
