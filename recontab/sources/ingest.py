"""Load a folder of delivered raw extract files into a numbered lines table.

Each file is read with Spark's text source split on line feeds only (a
carriage return stays part of its line).  That source drops a byte-order mark at
the start of a file; the file is then longer than its lines, and the mark is put
back, since it is text in a file that turns out to be Latin-1.  Lines are
numbered from 1 in file order however the files are split for reading: every
split is identified by (file, byte offset of the split); lines inside a split
are consecutive in the scan, and a split's first line number is the number of
lines in earlier splits of the same file, taken from a small per-split count.

Ingest is restartable: files whose id is already in the output table are
skipped, and each run appends its files in one committed write.  The encoding of
each file is kept in a second table beside the lines.
"""
from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recontab.functions.text import WS_CHARS
from recontab.operators.files import extract_manifest
from recontab.session import broadcast_if_small, materialize
from recontab.sources.lines import build_line_store

LINES = "file_id long, line_no long, raw binary"
ENCODINGS = "file_id long, encoding string, n_lines long, has_bom boolean"
FILE_ID_NAME = "\\A(?:file_id=)?([0-9]{1,18})(?:\\.[A-Za-z0-9]+)?\\z"
RAW_COLUMNS = "path string, file_id long, block_start long, file_size long, _id long, raw binary"


def _file_id(url: Column) -> Column:
    """The id that a file's whole name, or its folder ``file_id=<id>``, gives; else a hash of its URL.

    Digits in a longer name, such as the time in ORDERS_20250106_0800.txt, are no id.
    """
    name, folder = F.substring_index(url, "/", -1), F.regexp_extract(url, "file_id=([0-9]{1,18})/[^/]*\\z", 1)
    return (F.when(folder != "", folder.try_cast("long"))
            .when(name.rlike(FILE_ID_NAME), F.regexp_extract(name, FILE_ID_NAME, 1).try_cast("long"))
            .otherwise(F.xxhash64(url)))


def _plain_url(url: Column) -> Column:
    """Local files are written with one slash or three after their scheme."""
    return F.regexp_replace(url, "\\Afile:/+", "file:/")


def _scan(spark: SparkSession, paths: str | list[str], recursive: bool) -> DataFrame:
    """Raw lines of text files with their URL, split offset and scan order."""
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", recursive).text(paths)
    return df.select(_plain_url(F.col("_metadata.file_path")).alias("path"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.col("_metadata.file_size").alias("file_size"),
                     F.monotonically_increasing_id().alias("_id"),
                     F.col("value").cast("binary").alias("raw"))


def scan_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of all files below a folder, with the file id of each."""
    scanned = _scan(spark, folder, True)
    return scanned.select("path", _file_id(F.col("path")).alias("file_id"), "block_start", "file_size", "_id", "raw")


def files_in(spark: SparkSession, path: str) -> list[tuple[str, str, int, int]]:
    """URL, name, size and time of change (milliseconds) of the files right in a folder, by name.

    Empty files are listed, subfolders and names starting with ``_`` or ``.`` are not.  The
    path of a file gives that file.  A path where nothing lies raises FileNotFoundError.
    """
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(where):
        raise FileNotFoundError(path)
    listed = [(f.getPath(), f) for f in fs.listStatus(where) if f.isFile()]
    return sorted((p.toUri().toString(), p.getName(), f.getLen(), f.getModificationTime())
                  for p, f in listed if not p.getName().startswith(("_", ".")))


def scan_extracts(spark: SparkSession, extracts: dict[str, int]) -> tuple[DataFrame, list[int]]:
    """Raw lines of extracts given by path, with the file ids that ``extracts`` has for them.

    A path names a file, or a folder whose files are the parts of one extract in the order
    of their names.  Returns the lines and the ids of extracts that do not exist.
    """
    parts, missing = [], []
    for path, file_id in extracts.items():
        try:
            parts += [(url, file_id) for url, _, size, _ in files_in(spark, path) if size]
        except FileNotFoundError:
            missing.append(file_id)
    if not parts:
        return spark.createDataFrame([], RAW_COLUMNS), missing
    known = spark.createDataFrame(parts, "url string, file_id long").select(_plain_url(F.col("url")).alias("path"), "file_id")
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    uri = spark.sparkContext._jvm.java.net.URI
    names = [re.sub(r"([\\*?\[\]{}])", r"\\\1", new_path(uri(url)).toString()) for url, _ in parts]  # no wildcards
    scanned = _scan(spark, names, False).join(broadcast_if_small(known), "path")
    return scanned.select("path", "file_id", "block_start", "file_size", "_id", "raw"), missing


def number_raw_lines(scanned: DataFrame) -> DataFrame:
    """Line numbers from 1 in file order, independent of the split layout.

    Files that share an id are parts of one extract, in the order of their names.
    """
    splits = scanned.groupBy("file_id", "path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"),
        F.sum(F.octet_length("raw") + 1).alias("_bytes"), F.max("file_size").alias("_size"))
    prior = Window.partitionBy("file_id").orderBy("path", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    # Each line counts with its line feed, which the last line may lack: 2 or 3 bytes are missing with a mark.
    marked = F.col("_size") - F.sum("_bytes").over(Window.partitionBy("file_id", "path")) >= 2
    offsets = splits.select("path", "block_start", "_first",
                            F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_offset"), marked.alias("_marked"))
    df = scanned.join(broadcast_if_small(offsets), ["path", "block_start"])
    line_no = F.col("_offset") + F.col("_id") - F.col("_first") + 1
    opens = (F.col("block_start") == 0) & (F.col("_id") == F.col("_first"))
    raw = F.when(F.col("_marked") & opens, F.concat(F.unhex(F.lit("EFBBBF")), F.col("raw"))).otherwise(F.col("raw"))
    return df.select("file_id", line_no.alias("line_no"), raw.alias("raw"))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; empty when nothing, or only a stopped write, is there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ingest_folder(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Ingest the files of ``folder``; append them to ``out_path`` when given.

    Returns the decoded lines of the ingested files: file_id, line_no, line,
    encoding.  With ``out_path`` the raw numbered lines are written there, and
    each file's encoding to ``<out_path>_encodings``.  Files already present are
    skipped, so a stopped run can simply be rerun.
    """
    scanned = scan_raw_files(spark, folder)
    if out_path is not None:
        scanned = scanned.join(read_if_written(spark, out_path, LINES).select("file_id").distinct(), "file_id", "left_anti")
    numbered = number_raw_lines(materialize(scanned, "ingest_scan"))
    if out_path is not None:
        numbered.write.mode("append").parquet(out_path)
        numbered = spark.read.schema(LINES).parquet(out_path)
    store = build_line_store(numbered.withColumn("loaded_at", F.lit(None).cast("timestamp")))
    if out_path is not None:
        encodings = f"{out_path.rstrip('/')}_encodings"
        known = read_if_written(spark, encodings, ENCODINGS).select("file_id")
        new = store.files.select("file_id", "encoding", "n_lines", "has_bom").join(known, "file_id", "left_anti")
        materialize(new, "ingest_encodings").write.mode("append").parquet(encodings)
    return store.decoded().select("file_id", "line_no", "line", "encoding")


def list_folder(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """The files right in a delivery folder, empty ones included, as rows of ``extract_files``.

    Only names, sizes and times are read.  ``file_id`` is the one that folder ingest gives.
    """
    found = spark.createDataFrame(files_in(spark, folder), "url string, file_name string, size_bytes long, changed long")
    return found.select(
        _file_id(_plain_url(F.col("url"))).alias("file_id"), F.lit(side).alias("side"), F.lit(folder).alias("folder"), "file_name",
        "size_bytes", F.timestamp_millis("changed").alias("delivered_at"))


def folder_manifest(spark: SparkSession, folder: str, prefix: str = "", max_mb: float = 500) -> DataFrame:
    """Table name, size and oversize flag of the files in a delivery folder whose names start with ``prefix``.

    ``side`` is the name of the folder.  Case and white space around the prefix do not matter.
    """
    side = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).getName()
    return extract_manifest(list_folder(spark, folder, side), prefix.strip(WS_CHARS), max_mb).select(
        "side", "file_name", "table_name", "size_bytes", "oversize")
