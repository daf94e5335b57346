"""Read extract files from storage as ``(file_name, line_no, line)`` rows.

Files are read with Spark's text source, so a large file is split across many
tasks.  A line's number is the number of lines in earlier splits of the same
file (ordered by their byte offset, ``_metadata.file_block_start``) plus its
position inside its own split.  The per-split counts are one row per split and
the in-split position is a window over one split's lines, so no step gathers
a whole file, let alone all files, in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_extract_files(spark: SparkSession, root: str, pattern: str = "*/*.csv") -> DataFrame:
    """Lines of every file matching ``root/pattern``; ``file_name`` is the path below ``root``.

    Line breaks may be LF or CRLF; the break itself is not part of ``line``.
    """
    root = root.rstrip("/")
    raw = (spark.read.format("text").load(f"{root}/{pattern}")
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.col("value").alias("line")))
    in_split = Window.partitionBy("path", "block").orderBy("row_id")
    positioned = raw.select("path", "block", "line", F.row_number().over(in_split).alias("pos"))
    splits = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = positioned.join(offsets, ["path", "block"])
    # Paths come back as URIs; keep the part below the root folder.
    relative = F.regexp_extract(F.col("path"), r"([^/]+/[^/]+)$", 1)
    return numbered.select(relative.alias("file_name"),
                           (F.col("before") + F.col("pos")).cast("bigint").alias("line_no"),
                           "line")
