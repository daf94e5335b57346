"""Continuous ingestion of extract files with Structured Streaming.

Extract files land in a folder as Parquet files of ``(file_name, line_no,
line)`` rows, one landing file per extract file, so every extract file arrives
whole inside one micro-batch.  A file-source stream picks them up in arrival
order and hands each micro-batch to ``foreachBatch``, which parses it with the
same rules as the batch load (:mod:`strata.sources.extracts`).

Exactly-once without a transactional table format:

* the stream's checkpoint records which landing files each batch id covered,
  and a restarted query replays an unfinished batch id with the same files;
* every output of batch ``N`` goes to its own ``batch_id=N`` folder written in
  overwrite mode, so a replay replaces rather than duplicates;
* a ledger of loaded extract files (also written per batch) makes a file that
  is delivered again later a no-op; lines repeated inside new files are data
  and load again.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import int_to_date
from strata.operators.dedup import latest_record
from strata.plans.silver import silver_customers
from strata.schemas import EXTRACT_KINDS, EXTRACT_LINES, RAW
from strata.session import resolve_as_of, warehouse_root
from strata.sources.extracts import ExtractBatch, load_report
from strata.sources.storage import _fs

LEDGER = "_loaded_files"


@dataclass
class StreamTables:
    """Folders of a stream's per-batch outputs (each table holds ``batch_id=N`` folders)."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write_batch(self, table: str, df: DataFrame, batch_id: int, partition_by: str | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path(table)}/batch_id={batch_id}")

    def read_finished(self, table: str, schema: str | None = None) -> DataFrame:
        """The batches of a table that were completed; the ledger is each batch's last output."""
        done = self.read(LEDGER, "file_name string").select("batch_id").distinct()
        return self.read(table, schema).join(done, "batch_id", "left_semi")

    def has(self, table: str) -> bool:
        fs, p = _fs(self.spark, self.path(table))
        return fs.exists(p)

    def read(self, table: str, schema: str | None = None, before: int | None = None) -> DataFrame:
        """All committed batches of a table (only those below ``before`` if given)."""
        if not self.has(table):
            if schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], f"{schema}, batch_id bigint")
        reader = self.spark.read.option("basePath", self.path(table))
        if schema is not None:
            reader = reader.schema(f"{schema}, batch_id bigint")
        df = reader.parquet(self.path(table))
        return df if before is None else df.where(F.col("batch_id") < before)


def extract_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of extract lines from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(EXTRACT_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _new_files(lines: DataFrame, tables: StreamTables, batch_id: int, kinds: list[str] | None = None) -> ExtractBatch:
    """The files in this batch that no earlier batch loaded.  A file delivered twice in one batch counts once."""
    return ExtractBatch(lines.dropDuplicates(["file_name", "line_no"]), kinds=kinds,
                        loaded=tables.read(LEDGER, "file_name string", before=batch_id))


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _stream_root(spark: SparkSession, name: str, root: str | None) -> str:
    return (root or f"{warehouse_root(spark)}/streams/{name}").rstrip("/")


# Raw tables ---------------------------------------------------------------------

def ingest_extracts(spark: SparkSession, landing_dir: str, root: str | None = None,
                    available_now: bool = True, files_per_batch: int | None = None):
    """Append accepted lines of newly landed extract files to the raw tables.

    Outputs under ``root``: one folder per raw table, ``rejected_extract_lines``
    and the ledger.  With ``available_now`` the call processes what has landed
    and returns; otherwise it returns the running query.
    """
    root = _stream_root(spark, "ingest_extracts", root)
    tables = StreamTables(spark, root + "/tables")

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        with _new_files(batch_df, tables, batch_id) as batch:
            for kind, table in EXTRACT_KINDS.items():
                tables.write_batch(table, batch.typed_rows(kind, with_position=True), batch_id)
            tables.write_batch("rejected_extract_lines", batch.rejected_lines(), batch_id)
            tables.write_batch(LEDGER, batch.audit, batch_id)

    return _run(extract_stream(spark, landing_dir, files_per_batch), handle, root + "/checkpoint", available_now)


def ingested_report(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Per raw table, what the ingestion stream has loaded so far:
    ``table_name, files, row_count, rejected, failed_files``."""
    root = _stream_root(spark, "ingest_extracts", root)
    ledger = StreamTables(spark, root + "/tables").read(
        LEDGER, "file_name string, kind string, file_date date, data_lines bigint, bad_lines bigint, accepted boolean")
    return load_report(ledger)


def ingested_table(spark: SparkSession, table: str, root: str | None = None) -> DataFrame:
    """A raw table as loaded by the ingestion stream."""
    root = _stream_root(spark, "ingest_extracts", root)
    cols = RAW[table].fieldNames()
    return StreamTables(spark, root + "/tables").read_finished(table).select(*cols)


# Daily sales totals -------------------------------------------------------------

def stream_daily_sales(spark: SparkSession, landing_dir: str, root: str | None = None,
                       available_now: bool = True, files_per_batch: int | None = None):
    """Keep daily sales totals (lines, distinct orders, sales) up to date as sales
    extract files land; late lines update the totals of their order date."""
    root = _stream_root(spark, "daily_sales", root)
    tables = StreamTables(spark, root + "/tables")

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        with _new_files(batch_df, tables, batch_id, ["sales_details"]) as batch:
            rows = (batch.typed_rows("sales_details")
                    .select(int_to_date("sls_order_dt", strict=False).alias("order_date"), "sls_ord_num", "sls_sales")
                    .where(F.col("order_date").isNotNull()))
            pairs = rows.where(F.col("sls_ord_num").isNotNull()).select("order_date", "sls_ord_num").distinct()
            # Earlier pairs are stored by order date: read only the dates this batch
            # touches (at most one per calendar day), so the work follows the batch.
            days = [r[0] for r in pairs.select("order_date").distinct().collect()]
            earlier = (tables.read("order_pairs", "sls_ord_num string, order_date date", before=batch_id)
                       .where(F.col("order_date").isin(days)))
            new_pairs = pairs.join(earlier.select("order_date", "sls_ord_num"), ["order_date", "sls_ord_num"],
                                   "left_anti")
            tables.write_batch("order_pairs", new_pairs, batch_id, partition_by="order_date")
            new_orders = new_pairs.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
            deltas = (rows.groupBy("order_date")
                      .agg(F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("sales"))
                      .join(new_orders, "order_date", "left")
                      .select("order_date", "lines", F.coalesce("orders", F.lit(0)).alias("orders"), "sales"))
            tables.write_batch("deltas", deltas, batch_id)
            tables.write_batch(LEDGER, batch.audit, batch_id)
        daily_sales_totals(spark, root).write.mode("overwrite").parquet(root + "/daily_totals")

    return _run(extract_stream(spark, landing_dir, files_per_batch), handle, root + "/checkpoint", available_now)


def daily_sales_totals(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Current daily totals: ``order_date, lines, orders, sales``."""
    root = _stream_root(spark, "daily_sales", root)
    deltas = StreamTables(spark, root + "/tables").read(
        "deltas", "order_date date, lines bigint, orders bigint, sales decimal(28,2)")
    return (deltas.groupBy("order_date")
            .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("sales").cast("decimal(28,2)").alias("sales")))


# Current customers --------------------------------------------------------------

CUSTOMER_STATE = "customer_state"
STATE_BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("cst_id"), F.lit(buckets)).cast("int")


def stream_customer_upserts(spark: SparkSession, landing_dir: str, root: str | None = None,
                            as_of: _dt.datetime | str | None = None, available_now: bool = True,
                            files_per_batch: int | None = None, buckets: int = STATE_BUCKETS):
    """Merge customer extract lines into a current-customer table as files land.

    The state keeps, per customer id, the raw record with the latest creation
    date (NULL dates lose; ties resolved as in the cleaned layer), so an older
    record never replaces a newer one whatever order files arrive in.  It is one
    table partitioned by a hash bucket of the id: a batch reads the buckets its
    customers fall in and writes their new versions beside the old ones.  Readers
    take a bucket's newest version from finished batches, so a batch that stops
    part-way changes nothing and can be replayed.  Choose ``buckets`` by the size of
    the customer base, once, before the first run.
    """
    root = _stream_root(spark, "customer_upserts", root)
    tables = StreamTables(spark, root + "/tables")

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        with _new_files(batch_df, tables, batch_id, ["cust_info"]) as batch:
            rows = batch.typed_rows("cust_info").where(F.col("cst_id").isNotNull()).withColumn("bucket", _bucket(buckets))
            touched = [r[0] for r in rows.select("bucket").distinct().collect()]
            if touched:
                old = _customer_state(tables, before=batch_id).where(F.col("bucket").isin(touched))
                merged = latest_record(old.unionByName(rows), ["cst_id"], ["cst_create_date"])
                tables.write_batch(CUSTOMER_STATE, merged.withColumn("bucket", _bucket(buckets)), batch_id, partition_by="bucket")
            tables.write_batch(LEDGER, batch.audit, batch_id)

    return _run(extract_stream(spark, landing_dir, files_per_batch), handle, root + "/checkpoint", available_now)


def _customer_state(tables: StreamTables, before: int | None = None) -> DataFrame:
    """The newest finished version of every bucket, of batches below ``before`` if given."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW["crm_cust_info"].fields)
    state = tables.read_finished(CUSTOMER_STATE, f"{columns}, bucket int")
    if before is not None:
        state = state.where(F.col("batch_id") < before)
    newest = state.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
    return state.join(newest, ["bucket", "batch_id"], "left_semi").drop("batch_id")


def current_customers(spark: SparkSession, root: str | None = None,
                      as_of: _dt.datetime | str | None = None) -> DataFrame:
    """The current-customer table, cleaned like the cleaned layer's customers."""
    root = _stream_root(spark, "customer_upserts", root)
    state = _customer_state(StreamTables(spark, root + "/tables")).drop("bucket")
    return silver_customers(state, resolve_as_of(spark, as_of))
