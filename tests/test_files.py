"""Extract files written to storage read back exactly as the line table they came from."""

import os
import tempfile

from helpers import assert_same_rows, data_dir
from strata.sources.files import read_extract_files
from strata.sources.tables import read_table


def write_files(rows, root):
    by_file = {}
    for name, no, line in rows:
        by_file.setdefault(name, {})[no] = line
    for name, lines in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            for no in sorted(lines):
                text = lines[no]
                f.write(text if text.endswith("\r") else text + "\n")
                if text.endswith("\r"):
                    f.write("\n")


def test_round_trip(spark):
    table = read_table(spark, data_dir("sf0.01"), "extract_lines").collect()
    root = tempfile.mkdtemp(prefix="strata-files-")
    write_files(table, root)
    got = read_extract_files(spark, root).collect()
    # The line break (LF or CRLF) is not part of a line read from a file.
    expected = [(r["file_name"], r["line_no"], r["line"].removesuffix("\r")) for r in table]
    assert_same_rows(got, expected)


def test_line_numbers_survive_small_splits(spark):
    root = tempfile.mkdtemp(prefix="strata-files-")
    # Made-up customer lines, enough to fill many small file splits.
    rows = [("crm/cust_info_20240101_00_000.csv", i, f"{i},CX{i:011d},made,up,M,F,2020-01-01") for i in range(1, 5001)]
    write_files(rows, root)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.text(f"{root}/*/*.csv").rdd.getNumPartitions() > 4
        got = read_extract_files(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(got, rows)


def test_bronze_load_from_files_equals_load_from_lines(spark):
    from strata.plans import jobs
    table = read_table(spark, data_dir("sf0.001"), "extract_lines").collect()
    root = tempfile.mkdtemp(prefix="strata-files-")
    write_files(table, root)
    from_files = jobs.load_bronze_files(spark, root).collect()
    from_lines = jobs.load_bronze(spark, data_dir("sf0.001")).collect()
    assert_same_rows(from_files, from_lines)
