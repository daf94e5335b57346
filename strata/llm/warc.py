"""Web pages as records of WARC archives, with the byte offset of each record in its archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def warc_records(pages: DataFrame, pages_per_archive: int) -> DataFrame:
    """``archive``, ``page_id``, ``record``: each page as the bytes of a WARC resource record.

    An archive has consecutive page ids.  A missing url or page is an empty one; pages without an id are left out.
    """
    content = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digest = F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), content))
    uuid = F.concat_ws("-", *[F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    header = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid,
                      F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                      F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    return pages.where("page_id is not null").select(F.floor(F.col("page_id") / pages_per_archive).alias("archive"), "page_id",
                                                     F.concat(header, content, F.lit("\r\n\r\n")).cast("binary").alias("record"))


def with_offsets(records: DataFrame) -> DataFrame:
    """Add ``offset``, where a record begins when the archive's records follow each other by ``page_id``.

    Give it ``length`` instead of the records' bytes: an archive's rows meet in one task.
    """
    before = Window.partitionBy("archive").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
