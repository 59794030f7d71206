"""Shared intermediate tables of one tables folder within one Spark application.

Most jobs build on the same few steps: the numbered lines store, the split
rows of every request side, their scan facts, the prepared rows and the row
statuses.  A Workspace computes each once, writes it under the checkpoint
folder and hands the written table to every job that needs it.

Variants of preparation:
  plain     exclude, trim, canonicalise when requested
  numbers   as plain, with number normalisation after trimming
  repaired  as plain, with mojibake repair of every line before splitting
"""
from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.operators import matching, prepare
from recontab.session import materialize
from recontab.sources.lines import LineStore, build_line_store

VARIANTS = ("plain", "numbers", "repaired")

TABLES = ("extract_files", "extract_lines", "reconcile_requests", "line_checks", "field_drops")

_LOCK = threading.Lock()
_REGISTRY: dict[tuple[str, str], tuple[tuple, "Workspace"]] = {}


def _state(spark: SparkSession, tables_dir: str) -> tuple:
    """Size, number of files and time of the last change of each table."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    state = []
    for name in TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            content = fs.getContentSummary(path)
            state.append((name, content.getLength(), content.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(state)


def workspace(spark: SparkSession, tables_dir: str) -> "Workspace":
    """The Workspace of ``tables_dir`` in this application.

    It is shared as long as the tables stay as they are; once files have been
    added, removed or replaced, the next call gets a new one.
    """
    tables_dir = tables_dir.rstrip("/")
    key = (spark.sparkContext.applicationId, tables_dir)
    with _LOCK:
        state = _state(spark, tables_dir)
        if key not in _REGISTRY or _REGISTRY[key][0] != state:
            _REGISTRY[key] = state, Workspace(spark, tables_dir)
        return _REGISTRY[key][1]


class Workspace:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._cache: dict = {}

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.dir}/{name}.parquet")

    # lines ---------------------------------------------------------------
    def line_store(self) -> LineStore:
        return self._get("store", lambda: build_line_store(self.table("extract_lines")))

    def lines(self) -> DataFrame:
        """Decoded lines: file_id, line_no, line, encoding, is_data, pos, ..."""
        return self.line_store().decoded()

    def data_lines(self, variant: str = "plain") -> DataFrame:
        if variant == "repaired":
            return self._get(("data", variant), lambda: materialize(prepare.number_repaired(
                materialize(prepare.repaired_lines(self.lines()), "repaired_text")), "repaired_lines"))
        return self.lines().where("is_data").select("file_id", "line_no", "pos", "line")

    # requests ------------------------------------------------------------
    def requests(self) -> DataFrame:
        return self.table("reconcile_requests")

    def sides(self) -> DataFrame:
        return prepare.request_sides(self.requests())

    def both_ids(self) -> DataFrame:
        """Request ids that name both a left and a right file."""
        return self.requests().where(F.col("right_file_id").isNotNull()).select("request_id")

    # scan ----------------------------------------------------------------
    def _line_source(self, variant: str) -> str:
        return "repaired" if variant == "repaired" else "plain"

    def rows(self, variant: str = "plain") -> DataFrame:
        """Split data lines of every request side: request_id, side, pos, line_no, fields.

        Not written: it is the lines store joined to the (broadcast) request
        sides and split, which is as cheap to redo as to read back, and at
        scale it is a full copy of the lines per request.
        """
        src = self._line_source(variant)
        return prepare.split_rows(self.data_lines(src), self.sides())

    def stats(self, variant: str = "plain") -> DataFrame:
        src = self._line_source(variant)
        return self._get(("stats", src), lambda: materialize(
            prepare.scan_stats(self.rows(src), self.sides()), f"stats_{src}"))

    # preparation ---------------------------------------------------------
    def prepared(self, variant: str = "plain") -> DataFrame:
        """Prepared rows of every scanned side: request_id, side, pos, line_no, cells, content, fingerprint."""
        def build():
            excluded = prepare.excluded_cells(self.rows(variant), self.stats(variant))
            return materialize(prepare.prepare_cells(excluded, normalize=(variant == "numbers")),
                               f"prepared_{variant}")
        return self._get(("prepared", variant), build)

    def info(self, variant: str = "plain") -> DataFrame:
        return self._get(("info", variant), lambda: materialize(
            matching.request_info(self.requests(), self.stats(variant)), f"info_{variant}"))

    def statuses(self, variant: str = "plain") -> DataFrame:
        return self._get(("statuses", variant), lambda: materialize(
            matching.classify_rows(self.prepared(variant), self.info(variant)), f"statuses_{variant}"))

    def summary(self, variant: str = "plain") -> DataFrame:
        def build():
            tallies = matching.fingerprint_tallies(self.prepared(variant), self.info(variant))
            return matching.summarize(self.info(variant), matching.match_counts(tallies))
        return self._get(("summary", variant), build)
