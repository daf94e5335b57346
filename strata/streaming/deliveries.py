"""Keep the warehouse current from extract files delivered day by day.

Deliveries land as Parquet rows of ``(delivered_on, file_name, line_no, line)``.  Each
micro-batch adds the files it accepts to the raw tables and then rebuilds the cleaned
tables and the star schema from all raw rows so far, so a sale finds its customer
and product even if these arrive later.

A file counts once, with its first accepted delivery: a refused one can be
delivered again corrected, and any later one is ignored.  Every batch writes folders of
its own and the ledger last, so a batch that stopped part-way is repeated without loss or
double loading.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans.pipeline import QUARANTINE_TABLE, build_gold, load_silver, stored_warehouse
from strata.schemas import EXTRACT_KINDS, EXTRACT_LINES, RAW
from strata.session import run_concurrently
from strata.sources.extracts import ExtractBatch
from strata.sources.storage import TableStore
from strata.streaming.extracts import LEDGER, StreamTables, _run

_KEYS = ("delivered_on", "file_name")


def delivered_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw tables as loaded from all finished batches."""
    tables = StreamTables(spark, root + "/tables")
    return {table: tables.read_finished(table).select(*RAW[table].fieldNames()) for table in EXTRACT_KINDS.values()}


def rejected_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Bad lines: ``delivered_on``, ``file_name``, ``line_no``, ``line``, and whether the whole file was refused."""
    return StreamTables(spark, root + "/tables").read_finished(QUARANTINE_TABLE).drop("batch_id")


def load_deliveries(spark: SparkSession, landing_dir: str, root: str, store: TableStore,
                    as_of: _dt.datetime | str | None = None, available_now: bool = True):
    """Load what has landed in ``landing_dir`` and refresh the tables in ``store``.

    ``root`` holds the stream's progress and raw tables.  A delivery must land in one piece.  With
    ``available_now`` the call returns when all is loaded, which suits a daily run; otherwise the query keeps running.
    """
    tables = StreamTables(spark, root + "/tables")

    def handle(lines: DataFrame, batch_id: int) -> None:
        loaded = tables.read(LEDGER, "file_name string, accepted boolean", before=batch_id).where("accepted")
        with ExtractBatch(lines.distinct(), loaded=loaded, keys=_KEYS) as batch:
            found = {table: batch.typed_rows(kind, with_position=True) for kind, table in EXTRACT_KINDS.items()}
            found[QUARANTINE_TABLE] = batch.rejected_lines()
            run_concurrently({table: (lambda t=table, df=df: tables.write_batch(t, df, batch_id)) for table, df in found.items()})
            tables.write_batch(LEDGER, batch.audit, batch_id)
        load_silver(spark, delivered_tables(spark, root), as_of, store)
        build_gold(spark, stored_warehouse(spark, store, {}, as_of), store)

    schema = f"delivered_on date, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in EXTRACT_LINES.fields)}"
    return _run(spark.readStream.schema(schema).parquet(landing_dir), handle, root + "/checkpoint", available_now)
