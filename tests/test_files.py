"""File checks over a made-up delivery log."""
import datetime as dt

import pytest

from recontab.operators.files import pair_extracts
from recontab.plans import jobs
from tests.tables import T0, lines_of, request, write_tables

D = dt.datetime


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tmp = tmp_path_factory.mktemp("files")
    files = [
        (1, "source", "/in", "ORD_20250105_0930.txt", 6, D(2025, 1, 5, 12, 0)),
        (2, "target", "/out", "ord_20250105_0930.TXT", 9, D(2025, 1, 7, 9, 30)),
        (3, "source", "/in", "orders.txt", 0, None),
        (4, "target", "/out", "x_ord.txt", 5, D(2025, 1, 8)),
        (5, "target", "/out", " Ord_20250105_0930.txt", 9, D(2025, 1, 6)),
        (6, "source", "/in", "CLI_20251399_0000.txt", 4, D(2025, 2, 1)),
    ]
    lines = lines_of(1, ["a!@#b", "c"]) + lines_of(2, ["a!@#b", "cc"]) + [(2, 2, bytearray(b"cc"), T0)] \
        + lines_of(4, ["late"], start=D(2025, 1, 10))
    reqs = [request(1, 1, 2, prefix="ord", exclude=[1, 1, -1, 9]), request(2, 6, None, prefix=" cli "),
            request(3, 2, 1, prefix="ORD")]
    return write_tables(spark, tmp, files=files, lines=lines, requests=reqs)


def test_manifest(spark, folder):
    rows = {r.file_id: (r.table_name, r.oversize) for r in jobs.extract_manifest(spark, folder, prefix="ord").collect()}
    assert rows == {1: ("ORD", False), 2: ("ord", False), 3: ("orders", False)}


def test_pair_extracts(spark, folder):
    p = {r.request_id: (r.left_status, r.right_status, r.left_file_id, r.right_file_id)
         for r in jobs.pair_extracts(spark, folder).collect()}
    assert p[1] == ("ok", "ok", 1, 2)
    assert p[2] == ("ok", "missing", 6, None)  # white space around the prefix does not count


def test_a_blank_prefix_names_no_file(spark):
    files = spark.createDataFrame([(1, "source", "ord.txt", 5), (2, "target", " ord.txt", 5)], "file_id long, side string, file_name string, size_bytes long")
    requests = spark.createDataFrame([(1, " \t"), (2, "\xa0ORD"), (3, None)], "request_id long, table_prefix string")
    got = {r.request_id: (r.left_status, r.right_status) for r in pair_extracts(requests, files).collect()}
    assert got == {1: ("missing", "missing"), 2: ("ok", "missing"), 3: ("missing", "missing")}


def test_lateness(spark, folder):
    r = {x.file_id: x for x in jobs.delivery_lateness(spark, folder).collect()}
    assert r[1].stamped_at == D(2025, 1, 5, 9, 30) and r[1].lag_hours == pytest.approx(2.5) and r[1].late is False
    assert r[2].lag_hours == pytest.approx(48.0) and r[2].late is True
    assert r[3].stamped_at is None and r[6].stamped_at is None and r[5].stamped_at == D(2025, 1, 5, 9, 30)


def test_latest_resent_orphans(spark, folder):
    latest = {(r.side, r.table_name): r.file_id for r in jobs.latest_delivery_per_table(spark, folder).collect()}
    assert latest[("target", "ord")] == 2 and latest[("source", "ord")] == 1 and ("source", "orders") not in latest
    resent = {r.file_id: (r.n_copies, r.copy_rank) for r in jobs.resent_files(spark, folder).collect()}
    assert resent == {2: (2, 2), 5: (2, 1)}
    orphans = {r.file_id for r in jobs.orphan_extracts(spark, folder).collect()}
    assert orphans == {3, 4, 6}


def test_sizes_and_loads(spark, folder):
    s = {r.file_id: (r.loaded_bytes, r.n_lines, r.consistent) for r in jobs.size_consistency(spark, folder).collect()}
    assert s[1] == (8, 2, False) and s[2] == (9, 2, True) and s[3] == (0, 0, True)
    dup = {r.file_id: (r.n_rows, r.n_distinct, r.n_repeated) for r in jobs.duplicate_load_rows(spark, folder).collect()}
    assert dup == {2: (3, 2, 1)}


def test_request_validation(spark, folder):
    v = {r.request_id: r for r in jobs.request_validation(spark, folder).collect()}
    assert (v[1].left_ok, v[1].right_ok, v[1].prefix_ok, v[1].n_bad_exclusions, v[1].runnable) == \
        (True, True, True, 3, True)
    assert (v[2].right_ok, v[2].prefix_ok, v[2].n_bad_exclusions, v[2].runnable) == (False, True, 0, False)
    assert (v[3].left_ok, v[3].right_ok) == (False, False)
