"""Process buffered loads through to the marts, one load at a time.

A load stays in the buffer until all of its downstream writes are committed, so the buffer acts as
the work queue. On restart, each step skips the work it has already completed for the first load.
"""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql.types import StructType

from jobledger import schemas
from jobledger.functions.times import timestamp_ntz_literal, utc_now
from jobledger.jobs import ingest
from jobledger.jobs.build import SUMMARY, build
from jobledger.jobs.checks import REPORT
from jobledger.jobs.snapshots import next_run_time
from jobledger.plans import checks, marts, postings
from jobledger.session import run_concurrently
from jobledger.storage import Table, Warehouse

log = logging.getLogger(__name__)

PAY_BY_LOAD = "marts.pay_by_load"
CHECKS_BY_LOAD = "quality.checks_by_load"

# Commit metadata key on both tables: the buffer part path of the last load recorded.
_RECORDED_KEY = "recorded"


def run_cycle(
    warehouse: Warehouse, clock: Callable[[], datetime] = utc_now, **snapshot_options
) -> list[tuple[datetime | None, int]]:
    """Process buffered loads, oldest first, and return each load's time and check failure count.

    A load's captures are inserted into the raw table unless their id already exists for that load.
    Every layer is then built, with a snapshot at the `clock` time or just after the previous one.
    Failed checks are reported but do not stop the job. After each load, the current category summary
    and check report are appended to `marts.pay_by_load` and `quality.checks_by_load`.
    """
    summary = marts.category_summary(postings.facts(warehouse.history().read([])))
    pay_table = _get_per_load_table(warehouse, PAY_BY_LOAD, summary.schema)
    checks_table = _get_per_load_table(
        warehouse, CHECKS_BY_LOAD, StructType.fromDDL(checks.REPORT_COLUMNS)
    )

    def process_load(load: ingest.BufferedLoad) -> tuple[datetime | None, int]:
        def record(name: str, table: Table) -> None:
            if table.mark(_RECORDED_KEY) != load.part.path:
                df = warehouse.read(name).withColumn(
                    "loaded_at", timestamp_ntz_literal(load.loaded_at)
                )
                table.append(df, **{_RECORDED_KEY: load.part.path})

        ingest.merge_first_load(warehouse)
        run_time = next_run_time(warehouse, clock())
        failures = build(
            warehouse, run_time, report_checks=True, **snapshot_options
        ).failures
        run_concurrently(
            warehouse.spark,
            lambda: record(SUMMARY, pay_table),
            lambda: record(REPORT, checks_table),
        )
        ingest.release_first_load(warehouse)
        log.info(
            "load %s has reached the marts, with %d check failures",
            load.loaded_at,
            failures,
        )
        return load.loaded_at, failures

    return [process_load(load) for load in ingest.buffered_loads(warehouse)]


def _get_per_load_table(
    warehouse: Warehouse, name: str, base_schema: StructType
) -> Table:
    schema = StructType([*schemas.build_struct(loaded_at=schemas.TIME), *base_schema])
    table = warehouse.table(name, schema).create()
    warehouse.register(name, table)
    return table
