"""Stored warehouse tables with full-refresh semantics.

Each load writes a complete new version of a table into its own folder
(``<root>/<layer>/<table>/load=<timestamp>-<id>``).  When all tables of a load are
written, one file under ``<root>/<layer>/_loads`` names them, and readers take the
newest version named there.  So a rerun replaces rather than appends, and a load
that stops at any point leaves the layer as it was.

A reader of several tables takes a :class:`LayerSnapshot`, which looks at that list once, so
a load that finishes meanwhile never mixes with an earlier one.

For SQL, :meth:`TableStore.publish` gives the tables lasting names, ``<layer>.<table>``.  These
views select the version that one small view, ``<layer>.current_load``, names for
each table.  Replacing that view brings all names to the new load in one step.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.session import run_concurrently, warehouse_root

_LOADS = "_loads"
CURRENT_LOAD = "current_load"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


class LayerSnapshot:
    """The tables of one layer as they were when the snapshot was taken, whatever is loaded later."""

    def __init__(self, spark: SparkSession, path: str, versions: dict[str, str]):
        self.spark = spark
        self.path = path
        self.versions = versions

    def read(self, table: str) -> DataFrame:
        if table not in self.versions:
            raise FileNotFoundError(f"no committed version of {table} under {self.path}")
        return self.spark.read.parquet(f"{self.path}/{table}/load={self.versions[table]}")


class TableStore:
    """Versioned Parquet tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _loads(self, layer: str) -> list[tuple[str, list[str]]]:
        """Version and tables of each finished load of a layer, oldest first."""
        fs, p = _fs(self.spark, f"{self.root}/{layer}/{_LOADS}")
        names = sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []
        return [(version, tables.split("+")) for version, _, tables in (name.partition("=") for name in names)]

    def _finish(self, layer: str, version: str, tables: list[str]) -> None:
        """Make one load's tables visible, all at once: a single empty file names them."""
        fs, p = _fs(self.spark, f"{self.root}/{layer}/{_LOADS}/{version}={'+'.join(sorted(tables))}")
        fs.create(p).close()

    def exists(self, layer: str, table: str) -> bool:
        return any(table in tables for _, tables in self._loads(layer))

    @staticmethod
    def _new_version() -> str:
        return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
        """Write ``df`` to ``path``; return the number of rows written, counted during the write."""
        observation = Observation()
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return int(observation.get["rows"])

    def replace(self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of the table and return the stored table."""
        version = self._new_version()
        self._write(df, f"{self.path(layer, table)}/load={version}", partition_by)
        self._finish(layer, version, [table])
        return self.read(layer, table)

    def replace_all(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Replace several tables together.  Readers see none of them until every
        write succeeded, and then all of them.  Returns the rows written per table."""
        version = self._new_version()
        # The writes are independent jobs; run them side by side.
        counts = run_concurrently({table: (lambda d=df, path=f"{self.path(layer, table)}/load={version}": self._write(d, path))
                                   for table, df in tables.items()})
        self._finish(layer, version, list(tables))
        return counts

    def snapshot(self, layer: str) -> LayerSnapshot:
        """The layer's newest tables, all as of now."""
        versions = {table: version for version, tables in self._loads(layer) for table in tables}
        return LayerSnapshot(self.spark, f"{self.root}/{layer}", versions)

    def publish(self, layer: str) -> LayerSnapshot:
        """Bring the lasting names ``<layer>.<table>`` to the newest load, all in one step, and return what they show.

        A query sees one load under all names, even while another is published.  The names last as long
        as the session's catalogue does.  Each catalogue schema serves one store.
        """
        shown = self.snapshot(layer)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
        loads = ", ".join(f"'{version}' AS `{table}`" for table, version in sorted(shown.versions.items()))
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{CURRENT_LOAD}` AS SELECT {loads}")
        for table in shown.versions:
            columns = ", ".join(f"`{c}`" for c in shown.read(table).columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{table}` AS SELECT {columns} FROM parquet.`{self.path(layer, table)}` "
                           f"WHERE load = (SELECT `{table}` FROM `{layer}`.`{CURRENT_LOAD}`)")
        return shown

    def read(self, layer: str, table: str) -> DataFrame:
        """One table's newest version.  For several tables that belong together, take a :meth:`snapshot`."""
        return self.snapshot(layer).read(table)
