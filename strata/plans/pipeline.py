"""Warehouse loads: raw extracts -> raw tables -> cleaned tables -> star schema -> checks.

Each stage replaces its tables in the :class:`~strata.sources.storage.TableStore`
and returns a small report DataFrame.  A stage that fails raises and leaves its
tables (and every later stage's tables) as they were.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import quality
from strata.plans.warehouse import Warehouse
from strata.schemas import EXTRACT_KINDS, GOLD, SILVER
from strata.sources.extracts import ExtractBatch
from strata.sources.storage import TableStore

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_extract_lines"

# Warehouse attribute suffix -> stored cleaned table.
SILVER_NAMES = {
    "customers": "crm_cust_info",
    "products": "crm_prd_info",
    "sales": "crm_sales_details",
    "demographics": "erp_cust_az12",
    "locations": "erp_loc_a101",
    "categories": "erp_px_cat_g1v2",
}


def load_bronze(spark: SparkSession, extract_lines: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Parse all extract files into the six typed raw tables and quarantine bad lines.

    Returns per raw table: ``files, row_count, rejected, failed_files``.
    """
    store = store or TableStore(spark)
    with ExtractBatch(extract_lines) as batch:
        tables = {table: batch.typed_rows(kind) for kind, table in EXTRACT_KINDS.items()}
        tables[QUARANTINE_TABLE] = batch.rejected_lines()
        store.replace_all("bronze", tables)
        return batch.load_report()


def load_silver(spark: SparkSession, raw: dict[str, DataFrame], as_of: _dt.datetime | str | None = None,
                store: TableStore | None = None) -> DataFrame:
    """Rebuild the six cleaned tables together; report ``table_name, row_count``.

    All six are written before any is published, so a failure (an impossible
    sales date, for instance) replaces none of them.
    """
    store = store or TableStore(spark)
    w = Warehouse(spark, "", as_of, raw=raw)
    counts = store.replace_all("silver", w.silver_tables())
    store.publish("silver")
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def stored_warehouse(spark: SparkSession, store: TableStore, raw: dict[str, DataFrame], as_of=None) -> Warehouse:
    """A :class:`Warehouse` over ``raw`` whose cleaned tables are the stored ones."""
    w = Warehouse(spark, "", as_of, raw=raw)
    silver = store.snapshot("silver")
    w.adopt({f"silver_{n}": silver.read(t) for n, t in SILVER_NAMES.items()})
    return w


def build_gold(spark: SparkSession, warehouse: Warehouse, store: TableStore | None = None) -> DataFrame:
    """Store the two dimensions and the fact; report row counts.

    Analysts find them as ``gold.dim_customers``, ``gold.dim_products`` and ``gold.fact_sales``, and in this session
    also without ``gold``.  These names follow every later load.
    """
    store = store or TableStore(spark)
    tables = warehouse.gold_tables()
    counts = store.replace_all("gold", tables)
    store.publish("gold")
    for name in tables:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM gold.`{name}`")
    return spark.createDataFrame([(t, counts[t]) for t in tables], "table_name string, row_count bigint")


def open_warehouse(spark: SparkSession, store: TableStore | None = None, as_of=None) -> Warehouse:
    """The stored cleaned tables and star schema, for reports that need no raw tables.

    All come from the loads that were the newest on opening, also if others finish while reports run.
    Also makes the tables known to SQL as ``silver.<table>`` and ``gold.<table>``, which follow later loads.
    """
    store = store or TableStore(spark)
    w = Warehouse(spark, "", as_of, raw={})
    silver, gold = store.publish("silver"), store.publish("gold")
    w.adopt({f"silver_{n}": silver.read(t) for n, t in SILVER_NAMES.items()} | {name: gold.read(name) for name in GOLD})
    return w


def catalogue(store: TableStore) -> DataFrame:
    """Every column of the stored cleaned tables and star schema: position, type, rows and NULLs."""
    found = None
    for layer, tables in (("silver", SILVER), ("gold", GOLD)):
        snapshot = store.snapshot(layer)
        for table in tables:
            df = snapshot.read(table)
            counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.struct(*[F.count(c).alias(c) for c in df.columns]).alias("filled"))
            columns = F.array(*[
                F.struct(F.lit(name).alias("column_name"), F.lit(i).alias("position"), F.lit(type_name).alias("data_type"),
                         F.col("row_count"), (F.col("row_count") - F.col("filled")[name]).alias("nulls"))
                for i, (name, type_name) in enumerate(df.dtypes, 1)])
            rows = counts.select(F.lit(layer).alias("schema_name"), F.lit(table).alias("table_name"), F.inline(columns))
            found = rows if found is None else found.unionByName(rows)
    return found


def store_warehouse(spark: SparkSession, warehouse: Warehouse, store: TableStore | None = None) -> DataFrame:
    """Store the cleaned tables and the star schema built from them, and return their :func:`catalogue`."""
    store = store or TableStore(spark)
    store.replace_all("silver", warehouse.silver_tables())
    build_gold(spark, stored_warehouse(spark, store, {}, warehouse.as_of), store)
    open_warehouse(spark, store, warehouse.as_of)
    return catalogue(store)


CHECKS = [
    "check_customer_pk", "check_customer_key_spaces", "check_product_pk", "check_product_name_spaces",
    "check_product_cost", "check_product_date_order", "check_raw_due_date", "check_sales_date_order",
    "check_sales_consistency", "check_birthdate_range", "check_category_spaces", "check_customer_key_unique",
    "check_product_key_unique", "check_fact_orphans", "check_customer_id_unique", "check_product_number_unique",
]


def run_checks(w: Warehouse) -> dict[str, DataFrame]:
    """Every data-quality check on one warehouse, by name."""
    return {
        "check_customer_pk": quality.check_customer_pk(w.silver_customers),
        "check_customer_key_spaces": quality.check_customer_key_spaces(w.silver_customers),
        "check_product_pk": quality.check_product_pk(w.silver_products),
        "check_product_name_spaces": quality.check_product_name_spaces(w.silver_products),
        "check_product_cost": quality.check_product_cost(w.silver_products),
        "check_product_date_order": quality.check_product_date_order(w.silver_products),
        "check_raw_due_date": quality.check_raw_due_date(w.raw_table("crm_sales_details")),
        "check_sales_date_order": quality.check_sales_date_order(w.silver_sales),
        "check_sales_consistency": quality.check_sales_consistency(w.silver_sales),
        "check_birthdate_range": quality.check_birthdate_range(w.silver_demographics, w.as_of),
        "check_category_spaces": quality.check_category_spaces(w.silver_categories),
        "check_customer_key_unique": quality.check_customer_key_unique(w.dim_customers),
        "check_product_key_unique": quality.check_product_key_unique(w.dim_products),
        "check_fact_orphans": quality.check_fact_orphans(w.fact_sales, w.dim_customers, w.dim_products),
        "check_customer_id_unique": quality.check_customer_id_unique(w.dim_customers),
        "check_product_number_unique": quality.check_product_number_unique(w.dim_products),
    }


def quality_report(w: Warehouse) -> DataFrame:
    """One row per check: ``check_name, offending_rows, passed``, computed in one Spark job.

    Checks that look at each row by itself are counted together, in one pass over their table.
    """
    by_table = quality.offending_rows_by_table()
    counted = {name for checks in by_table.values() for name in checks}
    counts = [df.select(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("offending_rows"))
              for name, df in run_checks(w).items() if name not in counted]
    for table, checks in by_table.items():
        found = getattr(w, table).agg(*[count.alias(name) for name, count in checks.items()])
        counts.append(found.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.col(name).alias("offending_rows")) for name in checks]))))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("check_name", "offending_rows", (F.col("offending_rows") == 0).alias("passed"))


def refresh_warehouse(spark: SparkSession, extract_lines: DataFrame, raw: dict[str, DataFrame],
                      as_of: _dt.datetime | str | None = None, store: TableStore | None = None) -> DataFrame:
    """Run raw load, cleaning, star schema and checks in order, stopping at the first failure.

    Returns ``layer, table_name, row_count`` for every stage output; the stage
    durations are stored with the run in the ``audit.refresh_runs`` table.
    """
    store = store or TableStore(spark)
    rows, timings = [], []

    def stage(layer, fn):
        start = time.time()
        report = fn().collect()
        timings.append((layer, time.time() - start))
        log.info("stage %s took %.1fs", layer, timings[-1][1])
        return report

    bronze = stage("bronze", lambda: load_bronze(spark, extract_lines, store))
    rows += [("bronze", r["table_name"], r["row_count"]) for r in bronze]
    silver = stage("silver", lambda: load_silver(spark, raw, as_of, store))
    rows += [("silver", r["table_name"], r["row_count"]) for r in silver]
    w = stored_warehouse(spark, store, raw, as_of)
    gold = stage("gold", lambda: build_gold(spark, w, store))
    rows += [("gold", r["table_name"], r["row_count"]) for r in gold]
    stored = store.snapshot("gold")
    w.adopt({t: stored.read(t) for t in GOLD})
    checks = stage("checks", lambda: quality_report(w))
    rows += [("checks", r["check_name"], r["offending_rows"]) for r in checks]
    run_at = _dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    store.replace("audit", "refresh_runs", spark.createDataFrame(
        [(run_at, layer, float(seconds)) for layer, seconds in timings],
        "run_at string, layer string, seconds double"))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
