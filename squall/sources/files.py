"""Raw file sources: CSV sets read by their own headers, zipped CSV archives, CSV output.

Spark's CSV reader maps every file of a folder to one header by position, so
files whose columns differ or move would land in the wrong columns. These
readers take each file whole through the ``binaryFile`` source and parse it
in ``mapInPandas`` by its own header, one task per file; only the wanted
columns are kept, and a file that cannot be read is reported instead of
stopping the job. The results have the shape of the Parquet input tables,
so landing raw files once lets every job run on them unchanged.
"""

from __future__ import annotations

import fnmatch
import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import config
from squall.functions.weather import finite_number
from squall.sources.tables import conform, schema_fields, table_path
from squall.workspace import Workspace, hadoop_path, path_exists

# Rows per Arrow batch handed back to Spark from one file.
CHUNK_ROWS = 50_000

WEATHER_CELLS = [c for c, _ in schema_fields("weather_reports") if c != "file_name"]

PARSED_WEATHER_SCHEMA = (
    "file_name string, header array<string>, n_lines int, fetched_at timestamp, "
    "line_no int, error string, "
    + ", ".join(f"{c} string" for c in WEATHER_CELLS)
)


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _binary_files(
    spark: SparkSession, folder: str, glob: str, only: list[str] | None = None
) -> DataFrame:
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if only is None:
        return reader.load(folder)
    return reader.load(only) if only else reader.load(folder).where(F.lit(False))


def empty_files(spark: SparkSession, folder: str, glob: str) -> list[tuple[str, object]]:
    """(name, modification time) of zero-byte files under ``folder`` matching ``glob``.

    A zero-byte file yields no input split, so the binaryFile source never
    sees it; a listing finds such broken downloads so they can be reported.
    """
    from datetime import datetime, timezone

    p, fs = hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        name = st.getPath().getName()
        if st.getLen() == 0 and fnmatch.fnmatch(name, glob):
            when = datetime.fromtimestamp(st.getModificationTime() / 1000, tz=timezone.utc)
            out.append((name, when.replace(tzinfo=None)))
    return sorted(out)


def _read_text_csv(content: bytes, usecols: Sequence[str] | None = None) -> pd.DataFrame:
    wanted = set(usecols) if usecols is not None else None
    return pd.read_csv(
        io.BytesIO(content),
        dtype=str,
        keep_default_na=False,
        na_values=["", "nan", "NaN"],
        usecols=(lambda c: c in wanted) if wanted is not None else None,
    )


def _weather_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_name", "header", "n_lines", "fetched_at", "line_no", "error", *WEATHER_CELLS]
    for pdf in batches:
        for path, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
            name = _name(path)
            try:
                frame = _read_text_csv(bytes(content))
                header, error = [str(c) for c in frame.columns], None
            except Exception as exc:  # unreadable file: reported, not fatal
                frame, header, error = None, None, f"{type(exc).__name__}: {exc}"
            n = 0 if frame is None else len(frame)
            yield pd.DataFrame(
                [[name, header, n, mtime, None, error] + [None] * len(WEATHER_CELLS)],
                columns=columns,
            )
            if frame is None:
                continue
            for start in range(0, n, CHUNK_ROWS):
                part = frame.iloc[start : start + CHUNK_ROWS]
                out = pd.DataFrame(
                    {c: (part[c] if c in part.columns else None) for c in WEATHER_CELLS}
                )
                out.insert(0, "error", None)
                out.insert(0, "line_no", range(start + 1, start + 1 + len(part)))
                out.insert(0, "fetched_at", mtime)
                out.insert(0, "n_lines", n)
                out.insert(0, "header", [header] * len(part))
                out.insert(0, "file_name", name)
                yield out[columns]


def parse_weather_files(
    spark: SparkSession, folder: str, glob: str = "*.csv", only: list[str] | None = None
) -> DataFrame:
    """One 'file' row per weather CSV (line_no null; header null when unreadable) and one
    row per data line with its cells matched by column name (absent columns are null).
    ``only`` names the files to read; without it, all of the folder are."""
    files = _binary_files(spark, folder, glob, only)
    parsed = files.select("path", "modificationTime", "content").mapInPandas(
        _weather_rows, PARSED_WEATHER_SCHEMA
    )
    empty = empty_files(spark, folder, glob)
    if not empty:
        return parsed
    rows = [(n, None, 0, t, None, "empty file") + (None,) * len(WEATHER_CELLS) for n, t in empty]
    return parsed.unionByName(spark.createDataFrame(rows, PARSED_WEATHER_SCHEMA))


def weather_files_table(parsed: DataFrame) -> DataFrame:
    """The downloaded-file table: name, station, year, header, line count, fetch time."""
    files = parsed.where(F.col("line_no").isNull())
    station = (
        parsed.where(F.col("line_no") == 1)
        .select("file_name", F.col("STATION").alias("station_id"))
    )
    year = F.regexp_extract("file_name", r"_(\d{4})", 1).try_cast("int")
    return conform(
        files.join(station, "file_name", "left").withColumn("year", year),
        "weather_files",
    )


def weather_reports_table(parsed: DataFrame) -> DataFrame:
    """Report lines with their file name, in the report table's column order."""
    return conform(parsed.where(F.col("line_no").isNotNull()), "weather_reports")


PARSED_FLIGHT_SCHEMA = "file_name string, fetched_at timestamp, error string, " + ", ".join(
    f"{c} string" for c, _ in schema_fields("flights") if c != "file_name"
)
FLIGHT_CELLS = [c for c, _ in schema_fields("flights") if c != "file_name"]


def _flight_rows(columns: Sequence[str]):
    wanted = list(columns)
    out_cols = ["file_name", "fetched_at", "error", *FLIGHT_CELLS]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                name = _name(path)
                try:
                    with zipfile.ZipFile(io.BytesIO(bytes(content))) as archive:
                        members = [m for m in archive.namelist() if m.lower().endswith(".csv")]
                        if not members:
                            raise ValueError("archive holds no CSV file")
                        frames = {m: _read_text_csv(archive.read(m), wanted) for m in members}
                    needed = [c for c in config.FLIGHT_COLUMNS if c in wanted]
                    for member, part in frames.items():
                        if missing := [c for c in needed if c not in part.columns]:
                            raise ValueError(f"missing columns in {member}: " + ",".join(missing))
                    frame = pd.concat(frames.values(), ignore_index=True)
                except Exception as exc:  # unreadable archive: reported, not fatal
                    yield pd.DataFrame(
                        [[name, mtime, f"{type(exc).__name__}: {exc}"] + [None] * len(FLIGHT_CELLS)],
                        columns=out_cols,
                    )
                    continue
                for start in range(0, len(frame), CHUNK_ROWS):
                    part = frame.iloc[start : start + CHUNK_ROWS]
                    out = pd.DataFrame(
                        {c: (part[c] if c in part.columns else None) for c in FLIGHT_CELLS}
                    )
                    out.insert(0, "error", None)
                    out.insert(0, "fetched_at", mtime)
                    out.insert(0, "file_name", name)
                    yield out[out_cols]

    return rows


def parse_flight_archives(
    spark: SparkSession,
    folder: str,
    glob: str = "T_ONTIME_REPORTING_*.zip",
    columns: Sequence[str] = config.FLIGHT_COLUMNS,
    only: list[str] | None = None,
) -> DataFrame:
    """Rows of all CSVs inside each archive, only ``columns`` read; an archive that
    cannot be opened, or any CSV of which lacks a needed column, gives one row with ``error`` set.
    ``only`` names the archives to read; without it, all of the folder are."""
    files = _binary_files(spark, folder, glob, only)
    parsed = files.select("path", "modificationTime", "content").mapInPandas(
        _flight_rows(columns), PARSED_FLIGHT_SCHEMA
    )
    empty = empty_files(spark, folder, glob)
    if not empty:
        return parsed
    rows = [(n, t, "empty file") + (None,) * len(FLIGHT_CELLS) for n, t in empty]
    return parsed.unionByName(spark.createDataFrame(rows, PARSED_FLIGHT_SCHEMA))


def _typed(c: str, t: str):
    """Text cell to the declared type, null where it holds none; '930.0' still reads as an int."""
    if t == "int":
        x = finite_number(F.col(c))
        return F.when(x == F.floor(x), x.try_cast("int")).alias(c)
    if t == "double":
        return finite_number(F.col(c)).alias(c)
    return F.col(c).try_cast(t).alias(c)


def flights_table(parsed: DataFrame) -> DataFrame:
    """Flight rows of the readable archives with the flight table's types."""
    ok = parsed.where(F.col("error").isNull())
    typed = ok.select(
        "file_name", *[_typed(c, t) for c, t in schema_fields("flights") if c != "file_name"]
    )
    return conform(typed, "flights")


def rejected_archives(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("file_name", "error")


def scan_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A headed CSV table read by column name into the declared schema of ``name``."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return conform(df, name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV table, replacing any earlier one.

    Values are written exactly: the writer's default trimming of leading and
    trailing spaces is turned off, times keep their microseconds, and empty text stays distinct from null.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


# Stands for null while reading what write_csv wrote; a cell of a single NUL reads as null too.
_NO_CELL = "\u0000"


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``write_csv`` stored: a cell without quotes or text is null, a quoted one without text is empty."""
    return spark.read.option("header", True).option("nullValue", _NO_CELL).schema(schema).csv(path)


def _not_landed(spark: SparkSession, folder: str, glob: str, log: str) -> list[str]:
    """Paths of the files that ``log`` does not list with their present modification time.

    Only names and times are read. Spark's own file index keeps the same names on the driver.
    """
    files = _binary_files(spark, folder, glob).select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
    )
    if path_exists(spark, log):
        known = spark.read.schema("file_name string, fetched_at timestamp_ntz").parquet(log)
        files = files.join(known, ["file_name", "fetched_at"], "left_anti")
    return [r.path for r in files.select("path").collect()]


def replace_files(rows: DataFrame, path: str) -> None:
    """Store ``rows`` with one folder per source file, replacing those of the files in ``rows`` only."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(path)
    )


def clear_files(rows: DataFrame, path: str, names: list[str]) -> None:
    """Leave the source files ``names`` without rows in a table that ``replace_files`` stored."""
    escape = rows.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    none = rows.drop("file_name").limit(0)
    for name in names:
        folder = f"{path}/file_name={escape(name)}"
        if path_exists(rows.sparkSession, folder):
            none.write.mode("overwrite").parquet(folder)


def land_weather_files(spark: SparkSession, folder: str, data_dir: str, glob: str = "*.csv") -> None:
    """Add raw weather CSVs to the weather_files and weather_reports tables of ``data_dir``.

    Files landed before are skipped unless their modification time has changed; then
    their lines are replaced, by none if they have no more. Reports keep their line number as ``line_no``. The
    file table is written last, so what a stopped run left undone is landed by the next.
    """
    files = table_path(data_dir, "weather_files")
    new = _not_landed(spark, folder, glob, files)
    parsed = Workspace(spark, data_dir).write(
        parse_weather_files(spark, folder, glob, new), "landing", "weather"
    )
    lines = parsed.where(F.col("line_no").isNotNull())
    cells = [F.col(c) for c, _ in schema_fields("weather_reports")]
    reports = table_path(data_dir, "weather_reports")
    replace_files(lines.select(*cells, "line_no"), reports)
    emptied = parsed.where("line_no IS NULL AND header IS NOT NULL AND n_lines = 0").select("file_name").collect()
    clear_files(lines.select(*cells, "line_no"), reports, [r.file_name for r in emptied])
    replace_files(weather_files_table(parsed), files)


def land_flight_archives(
    spark: SparkSession, folder: str, data_dir: str, glob: str = "T_ONTIME_REPORTING_*.zip"
) -> DataFrame:
    """Add monthly archives to the flights table of ``data_dir``; returns the rejected ones.

    Archives landed before are skipped unless their modification time has changed; then
    their rows are replaced. A log beside the table lists every archive with its time
    and, if it could not be read, the error; the rows it had before then stay. The
    log is written last, so what a stopped run left undone is landed by the next.
    """
    log = table_path(data_dir, "flight_archive_log")
    new = _not_landed(spark, folder, glob, log)
    parsed = parse_flight_archives(spark, folder, glob, columns=FLIGHT_CELLS, only=new)
    parsed = Workspace(spark, data_dir).write(parsed, "landing", "flights")
    replace_files(flights_table(parsed), table_path(data_dir, "flights"))
    seen = parsed.groupBy("file_name", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"))
    replace_files(seen.agg(F.max("error").alias("error")), log)
    return rejected_archives(spark.read.schema("file_name string, error string").parquet(log))
