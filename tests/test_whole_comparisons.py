"""Comparisons of whole extracts against a plain version of their rules over the same rows."""
import math
import os
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from recontab.operators import compare, values
from recontab.plans import deliveries, jobs
from tests.tables import T0, lines_of, write_tables

SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
FLOAT = re.compile(r"[+-]?(?:(?:D(?:\.(?:D)?)?|\.D)(?:e[+-]?D)?|inf|infinity|nan)".replace("D", r"[0-9]+(?:_[0-9]+)*"), re.I)


def trim(cells):
    return [c if c is None else c.strip(SPACE) for c in cells]


def number(cell):
    s = (cell or "").replace(" ", "")
    if "." in s and "," in s:
        s = s.replace(".", "").replace(",", ".") if s.rfind(",") > s.rfind(".") else s.replace(",", "")
    elif "," in s:
        s = s.replace(",", "." if s.count(",") == 1 else "")
    return float(s) if FLOAT.fullmatch(s) else None


def plain_numbers(cells):
    return [c if number(c) is None else repr(number(c)) for c in cells]


def canonical(cells):
    keep = re.compile("[^A-Za-z0-9.,;:_()/" + re.escape(SPACE) + "-]")
    return [c if c is None else keep.sub(".", c.replace(",", ".").replace(" ", "").replace("\xa0", "")) for c in cells]


def repair(cell):
    specials = {bytes([b]).decode("cp1252"): chr(b) for b in range(0x80, 0xA0) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}
    for _ in range(2 if cell else 0):
        try:
            cell = "".join(specials.get(c, c) for c in cell).encode("latin-1").decode()
        except UnicodeError:
            break
    return cell


@pytest.fixture(scope="module", params=["odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


class Sides:
    """Rows of both sides of each request: {(request, side): {pos: cells}}."""

    def __init__(self, spark, tables_dir):
        def rows(df):
            found = defaultdict(dict)
            for r in df.collect():
                found[r.request_id, r.side][r.pos] = r.cells
            return found

        self.scanned, self.excluded, self.prepared = (rows(job(spark, tables_dir)) for job in (jobs.scan_delimited, jobs.exclude_columns, jobs.prepare_table))
        named = [r.request_id for r in spark.read.parquet(f"{tables_dir}/reconcile_requests.parquet").collect() if r.right_file_id is not None]
        failed = {k for (k, _), found in self.scanned.items() if None in found.values()}
        self.both = [k for k in named if k not in failed]
        self.comparable = [k for k in self.both if len({len(next(iter(self.excluded[k, s].values()))) for s in ("left", "right") if self.excluded[k, s]}) < 2]


@pytest.fixture(scope="module")
def sides(spark, tables_dir):
    found = Sides(spark, tables_dir)
    assert found.comparable
    return found


def test_corrections_make_the_target_hold_the_sources_rows(spark, tables_dir, sides):
    got = defaultdict(list)
    for r in jobs.target_corrections(spark, tables_dir).collect():
        side = "left" if r.action == "insert" else "right"
        assert r.cells == sides.scanned[r.request_id, side][r.pos]
        got[r.request_id, side].append(r.pos)
    want = {}
    for k in sides.comparable:
        left, right = ({p: tuple(c) for p, c in sides.prepared[k, s].items()} for s in ("left", "right"))
        for side, own, other in (("left", left, right), ("right", right, left)):
            there, extra = Counter(other.values()), []
            for pos in sorted(own):
                there[own[pos]] -= 1
                extra += [pos] if there[own[pos]] < 0 else []
            if extra:
                want[k, side] = extra
    assert {k: sorted(v) for k, v in got.items()} == want


def test_the_lightest_cleaning_explains_a_match(spark, tables_dir, sides):
    cleanings = {"raw": list, "trimmed": trim, "canonical": lambda c: canonical(trim(c)), "numbers": lambda c: canonical(plain_numbers(trim(c))),
                 "repaired": lambda c: canonical(plain_numbers(trim([repair(x) for x in c])))}
    want = {}
    for k in sides.comparable:
        for stage, clean in cleanings.items():
            there = {tuple(clean(c)) for c in sides.excluded[k, "right"].values()}
            for pos, cells in sides.excluded[k, "left"].items():
                if want.get((k, pos), "none") == "none":
                    want[k, pos] = stage if tuple(clean(cells)) in there else "none"
    got = jobs.explain_matches(spark, tables_dir).collect()
    assert len(got) == len(want) and {(r.request_id, r.pos): r.stage for r in got} == want


@pytest.mark.parametrize("position", [0, 3])
def test_keys_show_what_changed(spark, tables_dir, sides, position):
    want = {}
    for k in sides.comparable:
        rows = defaultdict(lambda: ([], []))
        for n, s in enumerate(("left", "right")):
            for cells in sides.prepared[k, s].values():
                rows[(cells[position] if position < len(cells) else None) or ""][n].append(tuple(cells))
        for key, (left, right) in rows.items():
            changes = []
            if key == "":
                status = "no_key"
            elif not left or not right:
                status = "left_only" if left else "right_only"
            elif len(set(left)) > 1 or len(set(right)) > 1:
                status = "ambiguous"
            else:
                changes = [(i, a, b) for i, (a, b) in enumerate(zip(left[0], right[0])) if a != b]
                status = "changed" if changes else "equal"
            want[k, key] = (status, len(left), len(right), changes)
    got = jobs.reconcile_by_key(spark, tables_dir, position).collect()
    assert len(got) == len(want)
    assert {(r.request_id, r.key): (r.status, r.n_left, r.n_right, [tuple(c) for c in r.changes]) for r in got} == want


def total(numbers):
    return float(sum(Decimal(repr(x)) for x in numbers))


def test_control_totals_are_exact(spark, tables_dir, sides):
    want = {}
    for k in sides.both:
        columns = {s: defaultdict(list) for s in ("left", "right")}
        for s, found in columns.items():
            for cells in sides.excluded[k, s].values():
                for i, c in enumerate(trim(cells)):
                    if number(c) is not None and math.isfinite(number(c)):
                        found[i].append(number(c))
        for i in {*columns["left"], *columns["right"]}:
            pairs = [columns["left"][i], columns["right"][i]]
            want[k, i] = [f(v) if v or f is len else None for f in (len, total, min, max) for v in pairs]
    got = {(r.request_id, r.position): list(r)[2:] for r in jobs.control_totals(spark, tables_dir).collect()}
    assert got == want


def _fits(kind, value):
    import datetime as dt
    if kind in ("date", "timestamp"):
        form, pattern = ("%Y-%m-%d", r"\d{4}-\d\d-\d\d") if kind == "date" else ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
        try:
            return bool(re.fullmatch(pattern, value, re.A) and dt.datetime.strptime(value, form))
        except ValueError:
            return False
    if kind == "bigint":
        return bool(re.fullmatch("-?[0-9]+", value)) and -2**63 <= int(value) < 2**63
    return kind == "string" or kind == "double" and number(value) is not None


def test_types_and_misfits(spark, tables_dir, sides):
    want = {}
    for k in sides.both:
        columns = [list(zip(*map(trim, sides.excluded[k, s].values()))) for s in ("left", "right")]
        filled = [[[v for v in column if v] for column in side] for side in columns]
        types = [["void" if not c else next(t for t in ("bigint", "double", "date", "timestamp", "string") if all(_fits(t, v) for v in c))
                  for c in side] for side in filled]
        even = len(types[0]) == len(types[1])
        for i in range(max(map(len, types))):
            left, right = (t[i] if i < len(t) else None for t in types)
            want[k, i] = (left, right, left != right if even else None, sum(not _fits(left, v) for v in filled[1][i]) if even else None)
    got = {(r.request_id, r.position): tuple(r)[2:] for r in jobs.compare_typed_tables(spark, tables_dir).collect()}
    assert got == want


def _rejoined(fields, width):
    """Lengths of the records that lines with so many fields make up."""
    at, lengths = 0, []
    while at < len(fields):
        total, end = fields[at], at + 1
        while total < width and end < len(fields) and fields[end] < width:
            total, end = total + fields[end] - 1, end + 1
            if total == width:
                break
        lengths.append(end - at if end > at + 1 and total == width else 1)
        at += lengths[-1]
    return lengths


def test_split_records_are_rejoined(spark, tables_dir):
    delimiter = {}
    for table, columns in (("reconcile_requests", ("left_file_id", "right_file_id")), ("field_drops", ("file_id",))):
        for r in spark.read.parquet(f"{tables_dir}/{table}.parquet").collect():
            for c in columns:
                delimiter.setdefault(r[c], set()).add(r.delimiter)
    lines = defaultdict(list)
    for r in jobs.scan_lines(spark, tables_dir).orderBy("file_id", "line_no").collect():
        if len(delimiter.get(r.file_id, ())) == 1 and "," not in delimiter[r.file_id] and r.line.strip(SPACE):
            lines[r.file_id].append((r.line_no, r.line, len(r.line.strip(SPACE).split(*delimiter[r.file_id]))))
    want = {}
    for file_id, found in lines.items():
        at = 0
        for n in _rejoined([f for *_, f in found], found[0][2]):
            part = found[at:at + n]
            want[file_id, part[0][0]] = ("\n".join(x for _, x, _ in part).strip(SPACE), n, found[0][2] if n > 1 else part[0][2])
            at += n
    got = {(r.file_id, r.line_no): tuple(r)[2:] for r in jobs.rejoin_split_records(spark, tables_dir).collect()}
    assert got == want and any(n > 1 for _, n, _ in want.values())


def test_deliveries_are_paired_and_drift_is_measured(spark, tables_dir):
    """Both jobs read the files by themselves; their laws must hold."""
    files = {r.file_id: r for r in spark.read.parquet(f"{tables_dir}/extract_files.parquet").collect()}
    pairs = deliveries.reconcile_all_deliveries(spark, tables_dir).collect()
    assert sorted(r.name for r in pairs) == sorted({f.file_name.strip(SPACE).lower() for f in files.values()})
    for r in pairs:
        assert all(i is None or files[i].side == s for i, s in ((r.source_file_id, "source"), (r.target_file_id, "target")))
        if r.status == "compared":
            assert r.n_found + r.n_missing == r.n_source and 0 <= r.n_extra <= r.n_target
    drift = deliveries.column_drift(spark, tables_dir).collect()
    assert drift and all(r.n_new <= (r.n_distinct or 0) and r.n_gone <= (r.prev_n_distinct or 0) for r in drift)
    assert all((r.n_distinct or 0) - r.n_new == (r.prev_n_distinct or 0) - r.n_gone for r in drift)


def test_sums_do_not_depend_on_row_order(spark):
    rnd = random.Random(8)
    numbers = [rnd.choice([repr(rnd.uniform(-1e9, 1e9)), f"{rnd.randrange(10**6)},{rnd.randrange(100):02}", "0.1", "-0.3"]) for _ in range(400)]
    wide = ["1e300", "-1e300", "7", "1e-20", "inf", "nan", "x", None, ""]
    sums = set()
    for _ in range(3):
        rnd.shuffle(numbers)
        rnd.shuffle(wide)
        rows = [(1, "left", k, [v, w]) for k, (v, w) in enumerate(zip(numbers, wide + [None] * 400))]
        df = spark.createDataFrame(rows, "request_id long, side string, pos long, cells array<string>").repartition(3)
        sums.add(tuple(map(tuple, values.control_totals(df).orderBy("position").collect())))
    (first, second), = sums
    assert first[:3] == (1, 0, 400) and first[4] == total(map(number, numbers))
    assert second[:4] == (1, 1, 4, 0) and second[4:] == (7.0, None, -1e300, None, 1e300, None)


def test_copies_cancel_one_for_one_and_widths_must_agree(spark):
    schema = "request_id long, side string, pos long, cells array<string>"
    left, right = ["a", "b", "a", None, "a"], ["a", "c", "", "a"]
    rows = spark.createDataFrame([(1, s, k, [c]) for s, cells in (("left", left), ("right", right)) for k, c in enumerate(cells)], schema)
    stats = spark.createDataFrame([(k, s, ok, n, w) for k, *both in [(1, (True, 5, 1), (True, 4, 1)), (2, (True, 5, 1), (True, 5, 2)),
                                                                     (3, (True, 5, 1), (True, 0, 0)), (4, (True, 5, 1), (False, 5, 1))]
                                   for s, (ok, n, w) in zip(("left", "right"), both)] + [(5, "left", True, 1, 1)],
                                  "request_id long, side string, ok boolean, n long, w_prep int")
    ids = compare.comparable(stats)
    assert sorted(r[0] for r in ids.collect()) == [1, 3]
    got = sorted(map(tuple, compare.target_corrections(rows, rows, ids).collect()), key=str)
    assert got == sorted([(1, "insert", 1, ["b"]), (1, "insert", 3, [None]), (1, "insert", 4, ["a"]),
                          (1, "delete", 1, ["c"]), (1, "delete", 2, [""])], key=str)


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """A made-up delivery log: a resend, an empty file, quoted CSV and a file without counterpart."""
    import datetime as dt
    files = [(k, side, "/d", name, 9, None if day is None else T0 + dt.timedelta(days=day)) for k, side, name, day in [
        (1, "source", "ORD_1.txt", 1), (2, "target", " ord_1.TXT", 1), (3, "target", "ord_1.txt", 3), (4, "target", "ord_1.txt", 5),
        (5, "source", "csv.txt", None), (6, "target", "csv.txt", 2), (7, "source", "only.txt", 2), (8, "source", "ord_2.txt", 2), (9, "target", "ord_2.txt", 9)]]
    texts = {1: ["1!@#a b!@#s", "2!@#b!@#s", "2!@#b!@#s", "3!@#c!@#s"], 2: ["9!@#9!@#t"], 3: ["1!@#ab!@#t", "", "2!@#b!@#t", "4!@#d!@#t"], 4: [" ", ""],
             5: ['1,"x,y",s', '2,"q', 'r",s'], 6: ['2,"q', 'r",t', '1,"x,y",t'], 7: ["1!@#2"], 8: ["1!@#2!@#3", "5!@#b!@#7"], 9: ["1!@#2"]}
    return write_tables(spark, tmp_path_factory.mktemp("delivered"), files=files, lines=[r for k, t in texts.items() for r in lines_of(k, t)])


def test_deliveries_are_paired_by_name_and_time(spark, delivered):
    got = {r.name: tuple(r)[1:] for r in deliveries.reconcile_all_deliveries(spark, delivered).collect()}
    assert got == {
        "ord_1.txt": (1, 3, "compared", 4, 3, 3, 1, 1, 75.0), "csv.txt": (5, 6, "compared", 2, 2, 2, 0, 0, 100.0),
        "only.txt": (7, None, "no_target", *[None] * 6), "ord_2.txt": (8, 9, "width_mismatch", *[None] * 6)}


def test_drift_since_the_previous_delivery(spark, delivered):
    got = {(r.file_id, r.position): tuple(r)[2:] for r in deliveries.column_drift(spark, delivered).collect()}
    assert {k for k, _ in got} == {3, 4, 8, 9}
    assert got[3, 0] == (2, 100.0, 100.0, 3, 1, 1, 1, 100.0, 100.0, 3, 1)
    assert got[8, 1] == (1, 100.0, 100.0, 2, 3, 1, 3, 50.0, 0.0, 1, 2)
    assert got[4, 0] == (3, 0.0, 100.0, 0, 3, None, 1, None, 100.0, 0, 3)
    assert got[4, 2] == (3, None, 100.0, None, 1, None, 1, None, 0.0, 0, 1)
