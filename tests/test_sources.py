"""Quoted CSV, raw-file ingest across splits, and streaming landing order."""
import csv
import datetime as dt
import io
import os
import random
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from recontab.operators.files import extract_manifest
from recontab.plans import jobs
from recontab.session import finish_run, latest_run, materialize, new_run
from recontab.sources.ingest import folder_manifest, ingest_folder
from tests.tables import lines_of, request, write_tables


def test_quoted_csv(spark, tmp_path):
    # Made-up comma-delimited extract with quoting and a field spanning two lines.
    left = lines_of(1, ['1,"a,b","x""y"', '2,"multi', 'line",z', "", "3,,"])
    right = lines_of(2, ['1,"open', "2,b,c"])
    folder = write_tables(spark, tmp_path, lines=left + right, requests=[request(1, 1, 2, delimiter=",")])
    rows = {(r.side, r.pos): (r.cells, r.ok) for r in jobs.scan_quoted_csv(spark, folder).collect()}
    assert rows[("left", 0)] == (["1", "a,b", 'x"y'], True)
    assert rows[("left", 1)] == (["2", "multi\nline", "z"], True)
    assert rows[("left", 2)] == (["3", "", ""], True)
    assert len([k for k in rows if k[0] == "left"]) == 3
    assert {v for k, v in rows.items() if k[0] == "right"} == {(None, False)}


def test_quoted_csv_reads_stray_quotes_as_the_csv_module_does(spark, tmp_path):
    # Random lines of a made-up extract in which quotes stand anywhere.
    rnd = random.Random(11)
    files = [["".join(rnd.choices('ab",', [3, 2, 1, 2], k=rnd.randint(0, 9))) for _ in range(rnd.randint(1, 30))] for _ in range(60)]
    lines = [row for k, texts in enumerate(files) for row in lines_of(k, texts)]
    folder = write_tables(spark, tmp_path, lines=lines + lines_of(900, ["x"]),
                          requests=[request(k, k, 900, delimiter=",") for k in range(len(files))])
    got = {}
    for r in jobs.scan_quoted_csv(spark, folder).where("side = 'left'").collect():
        got.setdefault(r.request_id, {})[r.pos] = r.cells
    for k, texts in enumerate(files):
        want = [r for r in csv.reader(io.StringIO("\n".join(texts) + "\n", newline="")) if r]
        rows = got.get(k, {})
        assert len(rows) == len(want), texts
        if any(c is not None for c in rows.values()):
            width = len(want[0])
            assert [rows[p] for p in sorted(rows)] == [r + [None] * (width - len(r)) for r in want]


def _write_raw_files(folder, contents):
    for name, data in contents.items():
        (folder / name).write_bytes(data)


def test_ingest_numbers_lines_across_splits(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    big = b"".join(b"line %05d\n" % i for i in range(400))
    _write_raw_files(raw, {"11.txt": big, "12.txt": b"S\xe3o\r\nok\n", "13.txt": b""})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        out = ingest_folder(spark, str(raw))
        got = {(r.file_id, r.line_no): (r.line, r.encoding) for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len([k for k in got if k[0] == 11]) == 400
    assert all(got[(11, i + 1)] == ("line %05d" % i, "UTF-8") for i in range(400))
    assert got[(12, 1)] == ("São", "ISO-8859-1") and got[(12, 2)] == ("ok", "ISO-8859-1")
    assert not [k for k in got if k[0] == 13]


def test_ingest_resumes_without_repeats(spark, tmp_path):
    raw = tmp_path / "raw2"
    raw.mkdir()
    _write_raw_files(raw, {"21.txt": b"a\nb\n"})
    table = str(tmp_path / "lines_table")
    ingest_folder(spark, str(raw), table)
    _write_raw_files(raw, {"22.txt": b"c\n"})
    out = ingest_folder(spark, str(raw), table)
    assert sorted((r.file_id, r.line_no, r.line) for r in out.collect()) == [(21, 1, "a"), (21, 2, "b"), (22, 1, "c")]


def test_ingest_keeps_byte_order_marks_and_records_encodings(spark, tmp_path):
    raw = tmp_path / "raw3"
    raw.mkdir()
    bom = b"\xef\xbb\xbf"
    _write_raw_files(raw, {"31.txt": bom + b"abc\nS\xe3o\n", "32.txt": bom + "São".encode(), "33.txt": b"a\n\nb"})
    table = str(tmp_path / "marked")
    got = {(r.file_id, r.line_no): r.line for r in ingest_folder(spark, str(raw), table).collect()}
    assert got == {(31, 1): "ï»¿abc", (31, 2): "São", (32, 1): "São", (33, 1): "a", (33, 2): "", (33, 3): "b"}
    for _ in range(2):
        kept = sorted(map(tuple, spark.read.parquet(table + "_encodings").collect()))
        assert kept == [(31, "ISO-8859-1", 2, True), (32, "UTF-8", 1, True), (33, "UTF-8", 3, False)]
        ingest_folder(spark, str(raw), table)


def test_ingest_after_a_stopped_first_write(spark, tmp_path):
    raw, table = tmp_path / "raw4", tmp_path / "stopped"
    raw.mkdir()
    (table / "_temporary").mkdir(parents=True)
    _write_raw_files(raw, {"41.txt": b"a\n"})
    assert [tuple(r) for r in ingest_folder(spark, str(raw), str(table)).collect()] == [(41, 1, "a", "UTF-8")]


def test_ingest_keeps_files_whose_names_end_alike(spark, tmp_path):
    raw = tmp_path / "alike"
    raw.mkdir()
    _write_raw_files(raw, {"ORDERS_20250106_0800.txt": b"a\nb\n", "CLIENTS_20250107_0800.txt": b"c\nd\ne\n", "ORDERS.txt": b"f\n", "7.txt": b"g\n"})
    parts = raw / "file_id=9"
    parts.mkdir()
    _write_raw_files(parts, {"part-1.txt": b"\xef\xbb\xbfh\n", "part-2.txt": b"i\n"})
    got = ingest_folder(spark, str(raw)).collect()
    assert sorted(r.line for r in got) == list("abcdefghi")
    assert len({(r.file_id, r.line_no) for r in got}) == 9 and len({r.file_id for r in got}) == 5
    assert {(r.file_id, r.line_no): r.line for r in got if r.file_id < 10 and r.file_id > 0} == {(7, 1): "g", (9, 1): "h", (9, 2): "i"}


def test_stopped_runs_are_not_the_latest(spark, tmp_path):
    assert latest_run(spark, str(tmp_path / "none")) is None
    first, second = (new_run(spark, "job", "", str(tmp_path)) for _ in range(2))
    finish_run(spark, first)
    spark.range(1).write.parquet(second)  # stopped before its end
    assert latest_run(spark, str(tmp_path)).endswith(first.rsplit("/", 1)[1])


def test_manifest_of_a_folder(spark, tmp_path):
    raw = tmp_path / "source"
    (raw / "older").mkdir(parents=True)
    _write_raw_files(raw, {"ORD_1.txt": b"12345", "ord_2.txt": b"", " ord.txt": b"1", "x_ord.txt": b"1"})
    _write_raw_files(raw / "older", {"ORD_0.txt": b"1"})
    got = folder_manifest(spark, str(raw), " Ord\t", max_mb=3 / 1048576)
    assert sorted(map(tuple, got.collect())) == [("source", "ORD_1.txt", "ORD", 5, True), ("source", "ord_2.txt", "ord", 0, False)]


def _land(tmp_path, rows, order):
    """Write each chunk as one Parquet file in the landing folder, in arrival order."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    landing = tmp_path / f"landing-{'-'.join(map(str, order))}"
    landing.mkdir()
    schema = pa.schema([("file_id", pa.int64()), ("line_no", pa.int64()), ("raw", pa.binary()),
                        ("loaded_at", pa.timestamp("us", tz="UTC"))])
    for i, chunk in enumerate(order):
        cols = list(zip(*rows[chunk]))
        stamps = [x.replace(tzinfo=dt.timezone.utc) for x in cols[3]]
        table = pa.table([list(cols[0]), list(cols[1]), [bytes(b) for b in cols[2]], stamps], schema=schema)
        pq.write_table(table, str(landing / f"chunk-{i}.parquet"))
    return str(landing)


def test_csv_record_split_agrees_with_python_csv(spark):
    import csv
    import io
    from pyspark.sql import functions as F
    from recontab.sources.csv import split_csv_record
    records = ['a,b,c', '"a,b",c', '"a""b",c', '"ab"c,d', 'x,a"b"c,d', ',', '"",""', '"a\nb",c',
               ' "a",b', '"a"""', '"""a"', 'a,"b,"",c",d', '"x"y"z",w', 'a,,b,', '"' + 'x' * 20000 + '",y',
               'a\x00b,"c,\x00d",e']
    got = {r.t: r.f for r in spark.createDataFrame([(t,) for t in records], "t string")
           .select("t", split_csv_record(F.col("t")).alias("f")).collect()}
    for t in records:
        want = list(csv.reader(io.StringIO(t, newline=""), strict=False))
        assert len(want) == 1 and got[t] == want[0], t


def test_keyed_tables_have_one_small_file_for_each_key(spark, tmp_path):
    from recontab.session import write_keyed_parquet

    rows = spark.range(90).selectExpr("id", "id % 3 AS part").repartition(8)
    out = write_keyed_parquet(rows, str(tmp_path / "keyed"), "part")
    assert [len(list((tmp_path / "keyed" / f"part={k}").glob("*.parquet"))) for k in range(3)] == [1, 1, 1]
    assert spark.read.parquet(out).count() == 90


def test_intermediate_tables_shrink_hex_digests(spark):
    """A hex digest holds half a byte in each character, and takes little more than that when written."""
    digests = spark.range(20_000).repartition(1).select(F.md5(F.col("id").cast("string")).alias("digest"))
    files = materialize(digests, "digests").inputFiles()
    assert sum(os.path.getsize(unquote(urlparse(f).path)) for f in files) < 20 * 20_000
