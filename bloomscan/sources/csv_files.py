"""Semicolon-separated observation files and CSV export/import of tables.

Landed yearly files may be UTF-8 or ISO-8859-1 and order their columns
differently.  Every file is one row (its bytes) and is parsed where it lies, so
files are read in parallel and the list of files never reaches the driver.
"""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomscan.sources.tables import RAW_COLUMNS

# Header names of the official files and the package's column names.
FILE_COLUMNS = {
    "Havaintopaikka": "site",
    "ELY-keskus": "region",
    "Päivämäärä": "obs_date",
    "LevätilanneNum": "level",
    "LevätilanneTxt": "level_text",
    "Seuranta": "tracking",
    "Ylläpito": "upkeep",
    "Lisätiedot": "notes",
    "Koordinaatit": "coords",
}

# Yearly observation files: Havainto + two digits + .csv, any case.
YEARLY_GLOB = "[Hh][Aa][Vv][Aa][Ii][Nn][Tt][Oo][0-9][0-9].[Cc][Ss][Vv]"

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
# Records per written file.  Texts may hold line breaks, so a file is read whole by
# one task; more rows make more files, not larger ones.
FILE_RECORDS = 250_000


YEARLY_NAME = r"(?i)(^|/)havainto[0-9]{2}\.csv$"
FILE_ROW_SCHEMA = "file_id long, path string, record long, " + ", ".join(
    f"{name} string" for name in FILE_COLUMNS.values()
)


def _records(content: bytes, encoding: str | None) -> list[list[str | None]] | None:
    """A file's records in the order of ``FILE_COLUMNS``; None if it is unreadable."""
    content = content.removeprefix(codecs.BOM_UTF8)
    try:
        text = content.decode(encoding or "utf-8")
    except UnicodeDecodeError:
        text = content.decode("iso-8859-1")
    csv.field_size_limit(max(len(text), 1 << 17))
    try:
        # Strict, so that a quote left open is an error.
        records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";", strict=True) if r]
    except csv.Error:
        return None
    if not records or max(map(len, records)) > len(records[0]):
        return None
    header = records[0]
    places = [header.index(name) if name in header else len(header) for name in FILE_COLUMNS]
    return [[(r[i] or None) if i < len(r) else None for i in places] for r in records[1:]]


def parse_observation_files(files: DataFrame, encoding: str | None = None) -> DataFrame:
    """The records of yearly files as raw text columns, stacked by column name.

    ``files`` has ``file_id``, ``path`` and ``content`` (the file's bytes).  Files
    with other names are left out.  Without ``encoding`` a file is UTF-8 if all of
    it is valid, else ISO-8859-1.  Absent columns, missing fields and empty text
    become null; other text stays as it is.  A file gives no rows if it is empty,
    leaves a quote open or has a record longer than its header.  Adds
    ``source_file`` and ``obs_key``, a stable key of each record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, path, content in zip(*(batch.column(i) for i in range(3))):
                rows = _records(content.as_py() or b"", encoding)
                if rows:
                    columns = [pa.array(c, pa.string()) for c in zip(*rows)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([file_id.as_py()] * len(rows), pa.int64()),
                            pa.array([path.as_py()] * len(rows), pa.string()),
                            pa.array(range(len(rows)), pa.int64()), *columns,
                        ],
                        names=["file_id", "path", "record", *FILE_COLUMNS.values()],
                    )

    yearly = files.where(F.col("path").rlike(YEARLY_NAME)).select("file_id", "path", "content")
    return yearly.mapInArrow(parse, FILE_ROW_SCHEMA).select(
        "file_id", *FILE_COLUMNS.values(), F.col("path").alias("source_file"),
        F.xxhash64("file_id", "path", "record").alias("obs_key"),
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """The ``file_id`` of files that are empty, leave a quote open or have a record longer than their header."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            broken = [_records(content.as_py() or b"", None) is None for content in batch["content"]]
            yield batch.select(["file_id"]).filter(pa.array(broken, pa.bool_()))

    return files.select("file_id", "content").mapInArrow(check, "file_id bigint")


def scan_observation_files(spark: SparkSession, folder: str, encoding: str | None = None) -> DataFrame:
    """All yearly files under ``folder`` as raw text rows, ready for the ingest.

    See ``parse_observation_files``; ``source_file`` is the file's path.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", YEARLY_GLOB).load(folder)
        .select(F.lit(None).cast("long").alias("file_id"), "path", "content")
    )
    return parse_observation_files(files, encoding).select(*RAW_COLUMNS, "obs_key")


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """``;``-separated CSV with a header and no index column, UTF-8.

    An existing folder at ``path`` is replaced only with ``replace=True``.
    """
    mode = "overwrite" if replace else "errorifexists"
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("encoding", "UTF-8")
    writer.option("maxRecordsPerFile", FILE_RECORDS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with a declared schema."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("encoding", "UTF-8")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
