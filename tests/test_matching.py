"""Golden matching cases, run end to end from raw lines.

Each letter is a one-cell row; the rows are made up for the tests.
"""
import pytest

from recontab.operators import analysis
from recontab.plans import jobs
from tests.tables import lines_of, request, write_tables

LEFT, RIGHT = 1, 2


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tmp = tmp_path_factory.mktemp("matching")
    lines = (lines_of(LEFT, "ABBCDE") + lines_of(RIGHT, "BAEXA")
             + lines_of(3, "AAB") + lines_of(4, "ABB")
             + lines_of(7, ["a!@#b!@#c", "d!@#e!@#f"]) + lines_of(8, ["a!@#b", "x!@#y"]))
    reqs = [
        request(1, LEFT, RIGHT),
        request(2, LEFT, RIGHT, scope="all"),
        request(3, LEFT, RIGHT, cap=4),
        request(4, LEFT, RIGHT, lookup=False),
        request(5, RIGHT, LEFT),
        request(6, 3, 4),
        request(7, 5, 6),            # both files empty
        request(8, 7, 8),            # widths 3 and 2
        request(9, LEFT, None),      # no right file
    ]
    return write_tables(spark, tmp, lines=lines, requests=reqs)


def _statuses(spark, folder, rid):
    rows = jobs.classify_rows_only(spark, folder).where(f"request_id = {rid}").collect()
    return {(r.side, r.pos): (r.status, r.is_surplus) for r in rows}


def _summary(spark, folder, rid):
    return jobs.summary_only(spark, folder).where(f"request_id = {rid}").collect()[0]


def test_basic(spark, folder):
    st = _statuses(spark, folder, 1)
    left = [st[("left", p)][0] for p in range(6)]
    assert left == ["found", "found", "found", "missing", "missing", "surplus"]
    right = [st[("right", p)][0] for p in range(5)]
    assert right == ["found", "found", "missing", "missing", "found"]
    matches = {r.pos: r.right_positions for r in jobs.match_rows(spark, folder).where("request_id = 1").collect()}
    assert matches == {0: [1, 4], 1: [0], 2: [0]}
    s = _summary(spark, folder, 1)
    assert (s.status, s.n1, s.n2, s.n_found, s.n_missing, s.n_surplus_left, s.n_right_found) == \
        ("compared", 6, 5, 3, 2, 1, 3)
    assert s.similarity == pytest.approx(50.0)


def test_scope_all(spark, folder):
    st = _statuses(spark, folder, 2)
    assert st[("left", 5)] == ("found", False)
    assert st[("right", 2)][0] == "found"
    assert _summary(spark, folder, 2).similarity == pytest.approx(400 / 6)


def test_cap_and_export_order(spark, folder):
    st = _statuses(spark, folder, 3)
    assert [st[("left", p)][0] for p in range(6)] == ["found", "found", "found", "missing", "over_cap", "surplus"]
    export = jobs.export_unmatched_rows(spark, folder).where("request_id = 3").orderBy("line_no").collect()
    assert [(r.line_no, r.pos, r.content) for r in export] == [(1, 4, "D"), (2, 3, "C")]
    assert _summary(spark, folder, 3).n_over_cap == 1


def test_lookup_off(spark, folder):
    st = _statuses(spark, folder, 4)
    assert [st[("left", p)][0] for p in range(6)] == ["unchecked"] * 5 + ["surplus"]
    assert [st[("right", p)][0] for p in range(5)] == ["unchecked"] * 5
    assert jobs.export_unmatched_rows(spark, folder).where("request_id = 4").count() == 0
    assert _summary(spark, folder, 4).similarity == 0.0


def test_swapped(spark, folder):
    st = _statuses(spark, folder, 5)
    assert [st[("left", p)][0] for p in range(5)] == ["found", "found", "found", "missing", "found"]
    assert st[("right", 5)] == ("found", True)
    matches = {r.pos: r.right_positions for r in jobs.match_rows(spark, folder).where("request_id = 5").collect()}
    assert matches == {0: [1, 2], 1: [0], 2: [5], 4: [0]}
    assert _summary(spark, folder, 5).similarity == pytest.approx(400 / 6)


def test_matches_are_not_consumed(spark, folder):
    assert _summary(spark, folder, 6).similarity == pytest.approx(100.0)


def test_both_empty_scores_100(spark, folder):
    s = _summary(spark, folder, 7)
    assert (s.status, s.n1, s.n2, s.similarity) == ("compared", 0, 0, 100.0)
    assert jobs.compare_schemas(spark, folder).where("request_id = 7").count() == 0


def test_width_mismatch_skips_matching(spark, folder):
    s = _summary(spark, folder, 8)
    assert (s.status, s.w1, s.w2, s.n1, s.n2, s.d1, s.d2) == ("width_mismatch", 3, 2, 2, 2, 2, 2)
    assert s.n_found is None and s.similarity is None
    schema = {r.position: (r.presence, r.type_differs)
              for r in jobs.compare_schemas(spark, folder).where("request_id = 8").collect()}
    assert schema == {0: ("both", None), 1: ("both", None), 2: ("left_only", None)}


def test_no_right(spark, folder):
    s = _summary(spark, folder, 9)
    assert (s.status, s.n1, s.n2, s.w2) == ("no_right", 6, None, None)


def test_statuses_partition_each_side(spark, folder):
    df = jobs.classify_rows_only(spark, folder)
    counts = {(r.request_id, r.side): r["count"] for r in df.groupBy("request_id", "side").count().collect()}
    assert counts[(1, "left")] == 6 and counts[(1, "right")] == 5
    assert df.select("request_id", "side", "pos").distinct().count() == df.count()


def test_summary_agrees_with_row_statuses(spark, folder):
    st = jobs.classify_rows_only(spark, folder)
    for s in jobs.summary_only(spark, folder).where("status = 'compared'").collect():
        rows = st.where(f"request_id = {s.request_id}")
        left = rows.where("side = 'left'")
        assert left.where("status = 'found'").count() == s.n_found
        assert left.where("status = 'missing'").count() == s.n_missing
        assert left.where("status = 'over_cap'").count() == s.n_over_cap
        assert rows.where("side = 'right' and status = 'found'").count() == s.n_right_found
        assert rows.where("side = 'right' and is_surplus").count() == s.n_right_surplus


def test_sample_unmatched_order(spark, folder):
    rows = jobs.sample_unmatched(spark, folder).where("request_id = 3 and side = 'left'").orderBy("rank").collect()
    assert [(r.rank, r.pos, r.n_more) for r in rows] == [(1, 4, 0), (2, 3, 0), (3, 5, 0)]


def test_content_index_and_coverage(spark, folder):
    idx = {r.fingerprint: r.positions for r in
           jobs.content_index(spark, folder).where("request_id = 1 and side = 'right'").collect()}
    assert sorted(idx.values()) == [[0], [1, 4], [2], [3]]
    cov = {r.side: (r.n_found, r.n_not_found) for r in
           jobs.match_coverage(spark, folder).where("request_id = 1").collect()}
    assert cov == {"left": (3, 3), "right": (3, 2)}


def test_null_and_empty_cells_are_one_variant(spark):
    rows = [(1, "left", "|", c) for c in (["a", None], ["a", ""], ["b*", "x"], ["b$", "x"], ["b$", "x"])]
    trimmed = spark.createDataFrame(rows, "request_id long, side string, delimiter string, cells array<string>")
    got = [tuple(r) for r in analysis.canonicalization_collisions(trimmed).collect()]
    assert got == [(1, "left", "b.|x", 2, 3)]
