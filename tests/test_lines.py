"""Decoding, numbering, scanning and the line tools on small made-up files."""
import pytest
from pyspark.sql import functions as F

from recontab.plans import jobs
from recontab.session import latest_run
from recontab.sources.lines import build_line_store
from tests.tables import LINES, T0, lines_of, request, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tmp = tmp_path_factory.mktemp("lines")
    lines = (
        lines_of(1, ["a!@#b!@#c", "   ", "1!@#!@#NA", "4!@#5"])
        + lines_of(2, ['"x!@#y"!@#z'])
        + lines_of(3, ["a!@#b", "c!@#d", "1!@#2!@#3"])
        # one UTF-8 line, then one Latin-1 line: the whole file is Latin-1
        + lines_of(4, ["São".encode("utf-8"), "São".encode("latin-1")])
        # byte-order mark on line 1, carriage returns, a repeated chunk
        + lines_of(5, [b"\xef\xbb\xbfh1!@#h2\r", b"v1!@#v2\r", b"", b"v1!@#v2"])
        + [(5, 2, bytearray(b"v1!@#v2\r"), T0)]
        + lines_of(6, ["a", "b", "a", "a ", "", ""])
        + lines_of(7, ["a!@#b!@#c", "x", "p!@#q"])
        + lines_of(8, ["1.000,50!@# abc"]) + lines_of(9, ["1000.5!@#abc"])
        + lines_of(10, [b"\xef\xbb\xbf  ", b"r1", b"r2"])
    )
    reqs = [request(1, 1, 2), request(2, 3, 2), request(3, 5, 10)]
    checks = [(1, 8, 1, 9, 1, "!@#", True), (2, 8, 1, 9, 1, "!@#", False),
              (3, 7, 0, 7, 2, "!@#", False), (4, 7, 9, 7, None, "!@#", True)]
    drops = [(1, 7, 1, "!@#", T0), (2, 7, 3, "!@#", T0)]
    return write_tables(spark, tmp, lines=lines, requests=reqs, checks=checks, drops=drops)


def _by_key(df, key, val):
    return {tuple(r[k] for k in key): r[val] for r in df.collect()}


def test_decoding_and_cleanup(spark, folder):
    lines = _by_key(jobs.scan_lines(spark, folder), ["file_id", "line_no"], "line")
    assert lines[(4, 1)] == "SÃ£o" and lines[(4, 2)] == "São"
    assert lines[(5, 1)] == "h1!@#h2" and lines[(5, 2)] == "v1!@#v2" and lines[(5, 3)] == ""
    assert sum(1 for k in lines if k[0] == 5) == 4
    enc = {r.file_id: (r.encoding, r.n_lines, r.n_invalid_lines, r.has_bom)
           for r in jobs.scan_encoding_fallback(spark, folder).collect()}
    assert enc[4] == ("ISO-8859-1", 2, 1, False)
    assert enc[5] == ("UTF-8", 4, 0, True)


def test_scan_delimited(spark, folder):
    rows = {(r.request_id, r.side, r.pos): (r.cells, r.ok) for r in jobs.scan_delimited(spark, folder).collect()}
    assert rows[(1, "left", 0)] == (["a", "b", "c"], True)
    assert rows[(1, "left", 1)] == (["1", "", "NA"], True)
    assert rows[(1, "left", 2)] == (["4", "5", None], True)
    assert rows[(1, "right", 0)] == (['"x', 'y"', "z"], True)
    assert {v for k, v in rows.items() if k[:2] == (2, "left")} == {(None, False)}
    assert len([k for k in rows if k[:2] == (2, "left")]) == 3


def test_bom_only_first_line_is_blank(spark, folder):
    rows = {(r.side, r.pos): r.cells for r in jobs.scan_delimited(spark, folder).where("request_id = 3").collect()}
    assert rows[("right", 0)] == ["r1"] and rows[("right", 1)] == ["r2"]
    assert rows[("left", 0)] == ["h1", "h2"] and len([k for k in rows if k[0] == "left"]) == 3


def test_positions_do_not_depend_on_block_size(spark, folder):
    raw = spark.read.parquet(f"{folder}/extract_lines.parquet")
    cols = ["file_id", "line_no", "line", "is_data", "pos"]
    a = build_line_store(raw).decoded().select(*cols)
    b = build_line_store(raw, block_size=2).decoded().select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedup_lines(spark, folder):
    kept = sorted(r.line_no for r in jobs.dedup_lines_rows(spark, folder).where("file_id = 6").collect())
    assert kept == [1, 2, 4, 5]
    stats = {r.file_id: (r.n_unique, r.n_removed) for r in jobs.dedup_stats(spark, folder).collect()}
    assert stats[6] == (4, 2)


def test_drop_field(spark, folder):
    cut = {(r.drop_id, r.line_no): r.line for r in jobs.drop_field_rows(spark, folder).collect()}
    assert cut == {(1, 1): "a!@#c", (1, 2): "x", (1, 3): "p"}


def test_line_lookup_and_pairs(spark, folder):
    found = {(r.file_id, r.line_no) for r in jobs.line_lookup(spark, folder).collect()}
    assert found == {(8, 1), (9, 1), (7, 2)}
    pairs = {r.check_id: r for r in jobs.compare_line_pairs(spark, folder).collect()}
    assert pairs[1].equal is True and pairs[1].left_fields == ["1000.5", "abc"]
    assert pairs[2].equal is False
    assert pairs[3].left_line is None and pairs[3].right_line == "x" and pairs[3].equal is None
    assert pairs[4].left_line is None and pairs[4].right_line is None


def test_preview_and_field_profile(spark, folder):
    prev = jobs.preview_lines(spark, folder).where("file_id = 6").orderBy("rank").collect()
    assert [(r.rank, r.line) for r in prev] == [(1, "a"), (2, "b"), (3, "a"), (4, "a"), (5, "")]
    prof = {(r.file_id, r.delimiter): (r.n_fields, r.n_lines) for r in jobs.field_profile(spark, folder).collect()}
    assert prof == {(7, "!@#"): (3, 3)}


def test_validation_and_quarantine(spark, folder):
    v = {r.file_id: r for r in jobs.validate_extracts(spark, folder).collect()}
    assert (v[3].w, v[3].n_long, v[3].valid) == (2, 1, False)
    assert (v[1].n_blank, v[1].n_short, v[1].valid) == (1, 1, True)
    assert (v[5].n_cr, v[5].n_blank) == (2, 1)
    q = {(r.file_id, r.line_no): r.reason for r in jobs.quarantine_rows(spark, folder).collect()}
    assert q[(3, 3)] == "long" and q[(1, 4)] == "short"


def test_written_outputs_read_back_in_order(spark, folder, tmp_path):
    out = str(tmp_path / "delimited")
    rows = jobs.write_delimited(spark, folder, out_dir=out)
    back = (spark.read.option("lineSep", "\n").text(latest_run(spark, out))
            .select("request_id", F.col("_metadata.file_name").alias("f"),
                    F.monotonically_increasing_id().alias("i"), "value"))
    for rid in [1, 3]:
        got = [r.value for r in back.where(f"request_id = {rid}").orderBy("f", "i").collect()]
        want = [r.line for r in rows.where(f"request_id = {rid}").orderBy("line_no").collect()]
        assert got == want


def test_results_follow_the_tables(spark, tmp_path):
    folder = write_tables(spark, tmp_path, lines=lines_of(1, ["a", "b"]))
    assert jobs.scan_lines(spark, folder).count() == 2
    more = spark.createDataFrame(lines_of(2, ["c"]), LINES)
    more.write.mode("append").parquet(f"{folder}/extract_lines.parquet")
    assert jobs.scan_lines(spark, folder).count() == 3


def test_a_rerun_holds_nothing_of_the_run_before(spark, tmp_path):
    out = str(tmp_path / "unmatched")
    lines = lines_of(1, ["a!@#1", "b!@#2"])
    before = write_tables(spark, tmp_path, lines=lines + lines_of(2, ["a!@#1", "x!@#2"]), requests=[request(1, 1, 2)])
    after = write_tables(spark, tmp_path, lines=lines + lines_of(2, ["a!@#1", "b!@#2"]), requests=[request(1, 1, 2)])
    assert jobs.export_unmatched(spark, before, out_dir=out).count() == 1
    assert not spark.read.text(latest_run(spark, out)).isEmpty()
    assert jobs.export_unmatched(spark, after, out_dir=out).isEmpty()
    assert spark.read.schema("value string").text(latest_run(spark, out)).isEmpty()


def test_null_among_excluded_columns_excludes_nothing(spark, tmp_path):
    folder = write_tables(spark, tmp_path, lines=lines_of(1, ["a!@#b!@#c"]) + lines_of(2, ["a!@#b!@#c"]),
                          requests=[request(1, 1, 2, exclude=[None, 1])])
    assert {tuple(r.cells) for r in jobs.exclude_columns(spark, folder).collect()} == {("a", "c")}
