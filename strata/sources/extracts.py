"""Parse raw extract files held as text lines into the typed raw tables.

Extract files arrive as rows ``(file_name, line_no, line)``.  A file's kind is
the part of its name after the folder and before the first ``_yyyymmdd``; the
kind fixes the raw table and its columns.  Line 1 is a header.  A data line is
split on commas (quotes are ordinary characters), one final carriage return is
ignored, an empty field is NULL and spaces are kept.

A line is *bad* when its field count differs from the table's, a number or
date field does not convert (ids, quantities and sales dates are integers,
amounts ``decimal(18,2)``, other dates ``yyyy-mm-dd``), or a text field is
longer than its declared length.  A file with more than ``max_bad_lines`` bad
lines loads nothing; otherwise its good lines load.

Lines are split and checked once, by one expression that looks up the rules of
the line's kind.  :class:`ExtractBatch` stores the outcome by kind in the folder
shared for checkpoints; audit, typed tables and quarantine read it from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.schemas import EXTRACT_KINDS, RAW, text_limit
from strata.session import ensure_checkpoint_dir, reliable_checkpoint
from strata.sources.storage import _fs

MAX_BAD_LINES = 10

# kind = text after the folder up to the first "_yyyymmdd"; the date follows it.
FILE_NAME_PATTERN = r"^(?:.*/)?(.+?)_([0-9]{8})(?:[_.].*)?$"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_OTHER_KIND = "other"


def _kind() -> Column:
    return F.regexp_extract("file_name", FILE_NAME_PATTERN, 1)


def with_file_info(lines: DataFrame) -> DataFrame:
    """Add the extract ``kind`` and ``file_date`` taken from the file name."""
    return lines.select("*", _kind().alias("kind"),
                        F.try_to_date(F.regexp_extract("file_name", FILE_NAME_PATTERN, 2), "yyyyMMdd").alias("file_date"))


def _rules() -> Column:
    """Per kind, the type and the longest text of each field."""
    return F.create_map(*[part for kind, table in EXTRACT_KINDS.items() for part in (F.lit(kind), F.array(*[
        F.struct(F.lit(f.dataType.simpleString()).alias("type"), F.lit(text_limit(table, f.name)).alias("longest"))
        for f in RAW[table].fields]))])


def _fits(value: Column, rule: Column) -> Column:
    """Whether a field is empty or converts to its type."""
    def number(pattern: str, data_type: str) -> Column:
        return value.rlike(pattern) & value.try_cast(data_type).isNotNull()

    return (F.when(value == "", True)
            .when(rule["type"] == "string", F.length(value) <= rule["longest"])
            .when(rule["type"] == "bigint", number(_INTEGER, "bigint"))
            .when(rule["type"] == "int", number(_INTEGER, "int"))
            .when(rule["type"] == "decimal(18,2)", number(_DECIMAL, "decimal(18,2)"))
            .otherwise(value.rlike(_ISO_DATE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()))


def checked_lines(lines: DataFrame, keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """The ``keys`` of each line with ``line_no``, ``kind``, ``bad``, the ``fields`` of a good line and the ``line`` if it is bad.

    Headers are neither good nor bad: ``bad`` is NULL.  All data lines of an unknown kind are bad.
    """
    split = lines.select(*keys, "line_no", "line", _kind().alias("kind"),
                         F.split(F.regexp_replace(F.coalesce("line", F.lit("")), "\r$", ""), ",", -1).alias("fields"))
    ruled = split.withColumn("rules", F.try_element_at(_rules(), F.col("kind")))
    good = (F.size("fields") == F.size("rules")) & F.forall(F.zip_with("fields", "rules", _fits), lambda fits: fits)
    judged = ruled.withColumn("bad", F.when(F.col("line_no") > 1, ~F.coalesce(good, F.lit(False))))
    return judged.select(*keys, "line_no", F.when(F.col("rules").isNull(), _OTHER_KIND).otherwise(F.col("kind")).alias("kind"), "bad",
                         F.when(~F.col("bad"), F.col("fields")).alias("fields"), F.when(F.col("bad"), F.col("line")).alias("line"))


def file_audit(checked: DataFrame, max_bad_lines: int = MAX_BAD_LINES, keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """One row per file: kind, file date, data lines, bad lines, accepted."""
    files = checked.groupBy(*keys).agg(F.count("bad").alias("data_lines"), F.count_if("bad").alias("bad_lines"))
    return with_file_info(files).select(*keys, "kind", "file_date", "data_lines", "bad_lines",
                                        (F.col("bad_lines") <= max_bad_lines).alias("accepted"))


class ExtractBatch:
    """Parsed extract lines: per-file audit, good typed rows and rejected lines.

    ``kinds`` limits the batch to extracts of those kinds.  Files named in ``loaded``
    (``file_name``) are left out.  With ``keys`` such as ``("delivered_on", "file_name")``
    a file may come more than once; each delivery is judged by itself, and of
    a name only the first accepted one counts (by the other keys, in order).

    The checked lines stay in the checkpoint folder for results that are read later; call
    :meth:`close`, or use the batch in a ``with`` statement, to remove them once all results are written.
    """

    def __init__(self, lines: DataFrame, max_bad_lines: int = MAX_BAD_LINES, kinds: Sequence[str] | None = None,
                 loaded: DataFrame | None = None, keys: Sequence[str] = ("file_name",)):
        self.spark, self.keys = lines.sparkSession, list(keys)
        if kinds is not None:
            lines = lines.where(_kind().isin(*kinds))
        checked = checked_lines(lines, keys)
        self._folder = f"{ensure_checkpoint_dir(self.spark)}/extracts-{uuid.uuid4().hex}"
        checked.write.partitionBy("kind").parquet(self._folder)
        self.checked = self.spark.read.schema(checked.schema).parquet(self._folder)
        audit = file_audit(self.checked, max_bad_lines, keys)
        if loaded is not None:
            audit = audit.join(loaded.select("file_name").distinct(), "file_name", "left_anti").select(*audit.columns)
        self.audit = reliable_checkpoint(audit)
        if len(self.keys) > 1:
            self.audit = reliable_checkpoint(self._first_accepted())
        self._files = bounded_broadcast(self.audit.select(*self.keys, "accepted"))

    def _first_accepted(self) -> DataFrame:
        """The audit without deliveries that follow an accepted one of the same name."""
        delivery = F.struct(*[k for k in self.keys if k != "file_name"])
        first = self.audit.where("accepted").groupBy("file_name").agg(F.min(delivery).alias("first"))
        return (self.audit.join(first, "file_name", "left").where(F.col("first").isNull() | (delivery <= F.col("first")))
                .select(*self.audit.columns))

    def close(self) -> None:
        fs, folder = _fs(self.spark, self._folder)
        fs.delete(folder, True)

    def __enter__(self) -> "ExtractBatch":
        return self

    def __exit__(self, *exc) -> None:
        self.close()

    def typed_rows(self, kind: str, with_position: bool = False) -> DataFrame:
        """Good lines of accepted files of one kind, typed like the raw table."""
        good = self.checked.where((F.col("kind") == kind) & ~F.col("bad"))
        fields = [F.nullif(F.get("fields", F.lit(i)), F.lit("")).try_cast(f.dataType).alias(f.name)
                  for i, f in enumerate(RAW[EXTRACT_KINDS[kind]].fields)]
        return (good.join(self._files.where("accepted"), self.keys, "left_semi")
                .select(*([*self.keys, "line_no"] if with_position else []), *fields))

    def rejected_lines(self) -> DataFrame:
        """Every bad line with its file and whether that file failed as a whole."""
        return self.checked.where("bad").join(self._files, self.keys).select(
            *self.keys, "line_no", "line", (~F.col("accepted")).alias("file_failed"))

    def load_report(self) -> DataFrame:
        """Per raw table: files, rows loaded, rejected lines of loaded files, failed files."""
        return load_report(self.audit)


def load_report(audit: DataFrame) -> DataFrame:
    """Per raw table, from the audit of its files: ``table_name, files, row_count, rejected, failed_files``."""
    kinds = audit.sparkSession.createDataFrame(list(EXTRACT_KINDS.items()), "kind string, table_name string")
    per_kind = audit.groupBy("kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(F.col("accepted"), F.col("data_lines") - F.col("bad_lines"))).alias("row_count"),
        F.sum(F.when(F.col("accepted"), F.col("bad_lines"))).alias("rejected"),
        F.count_if(~F.col("accepted")).alias("failed_files"))
    return kinds.join(per_kind, "kind", "left").select("table_name", *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files", "row_count", "rejected", "failed_files")])
