import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from helpers import AS_OF, data_dir, duck


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="strata-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("strata-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("strata.as_of", AS_OF.isoformat())
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def star(spark, tmp_path_factory):
    """Per scale, a DuckDB connection that also has the star schema; test_star_schema checks that itself."""
    from strata.plans import jobs

    made = {}

    def connection(scale):
        if scale not in made:
            made[scale] = duck(data_dir(scale))
            for table in ("dim_customers", "dim_products", "fact_sales"):
                path = str(tmp_path_factory.mktemp(table) / "rows")
                getattr(jobs, table)(spark, data_dir(scale)).write.parquet(path)
                made[scale].execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        return made[scale]
    return connection
