"""Fingerprints that tell which paragraphs differ between two texts.

A fingerprint is an invertible Bloom lookup table of a text's paragraph digests:
each digest is added to one cell in each of three rows.  Subtracting two tables
leaves the digests that only one text has.  Cells that hold a single digest give
it away; taking it out of its other cells frees more, until all are found.  Where
too many differ for the table, it is doubled: one more bit of a digest tells which
half it goes to.  Halves that still hold too many are doubled again, until every
digest that only one text has is found.

Everything here is a DataFrame expression.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

ROWS = 3
CELLS = 16  # in each row of a table; the square of QUARTER
QUARTER = 4
ROOM = 24  # differing digests that a table mostly gives back
ROUNDS = 16
# Paragraphs are lines and sentences; long ones are cut.
_PARAGRAPH = r"[^\n.!?]{1,60}[\n.!?]*|[\n.!?]+"


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def _row(digests: str, shift: int, digest: str, number: str) -> str:
    """SQL: a row of cells by the four bits of each digest from ``shift`` on.

    Digests are dealt by two bits and then by two more, which looks at each 8 times
    instead of 16.
    """
    def dealt(array: str, by: int, to: str) -> str:
        return f"filter({array}, h -> (shiftrightunsigned({digest}, {by}) & {QUARTER - 1}L) = {to})"
    return f"""flatten(transform(sequence(0L, {QUARTER - 1}L), i -> aggregate(
        array({dealt(digests, shift + 2, "i")}), cast(array() as array<struct<n: int, sum: bigint, checks: bigint>>),
        (none, part) -> transform(sequence(0L, {QUARTER - 1}L), j -> aggregate(
            {dealt("part", shift, "j")}, named_struct('n', 0, 'sum', 0L, 'checks', 0L),
            (c, h) -> named_struct('n', c.n + {number}, 'sum', c.sum ^ {digest}, 'checks', c.checks ^ xxhash64({digest})))))))"""


def _sketch(digests: str, digest: str = "h", number: str = "1") -> str:
    """SQL: the table of an array whose items ``h`` have this digest and count as this number."""
    return f"concat({', '.join(_row(digests, 16 * row, digest, number) for row in range(ROWS))})"


def _subtract(a: str, b: str) -> str:
    return f"""zip_with({a}, {b}, (x, y) -> named_struct(
        'n', x.n - y.n, 'sum', x.sum ^ y.sum, 'checks', x.checks ^ y.checks))"""


def _peel(difference: str) -> str:
    return f"""aggregate(sequence(1, {ROUNDS}),
        named_struct('cells', {difference}, 'found', cast(array() as array<bigint>), 'more', true),
        (s, k) -> if(not s.more, s, aggregate(
            array(array_distinct(transform(filter(s.cells, c -> abs(c.n) = 1 and c.checks = xxhash64(c.sum)),
                                           c -> named_struct('n', c.n, 'sum', c.sum)))),
            s, (t, single) -> if(size(single) = 0, named_struct('cells', t.cells, 'found', t.found, 'more', false), named_struct(
                'cells', {_subtract("t.cells", _sketch("single", "h.sum", "h.n"))},
                'found', concat(t.found, transform(single, p -> p.sum)), 'more', true)))))"""


def _is_empty(cells: str) -> str:
    return f"forall({cells}, c -> c.n = 0 and c.sum = 0 and c.checks = 0)"


def sketch(digests_col: str) -> Column:
    """The table of an array of digests: number, XOR and XOR of the checks of each cell.

    Each row of cells takes other bits of the digests.
    """
    return F.expr(_sketch(digests_col))


def subtract(a: str, b: str) -> Column:
    """The table of what two tables do not share."""
    return F.expr(_subtract(a, b))


def peel(difference: str) -> Column:
    """Take out single digests, round by round: ``cells`` left and ``found`` digests."""
    return F.expr(_peel(difference))


def recover(a: str, b: str, room: int = ROOM) -> Column:
    """All digests that only one of two arrays has, from tables that are doubled until they peel.

    Tables for more than ``room`` digests of both arrays together are doubled untried.
    The last bit tells any two digests apart, so nothing stays unfound.
    """
    half = "filter(x.{0}, h -> (shiftrightunsigned(h, 63 - bit) & 1L) = side)"
    return F.expr(f"""aggregate(sequence(0, 64),
        named_struct('open', array(named_struct('a', {a}, 'b', {b})), 'found', cast(array() as array<bigint>)),
        (state, bit) -> if(size(state.open) = 0, state, aggregate(
            array(transform(state.open, o -> named_struct('a', o.a, 'b', o.b, 'peeled', if(
                size(o.a) + size(o.b) > {room}, null, {_peel(_subtract(_sketch("o.a"), _sketch("o.b")))})))),
            state, (last, tried) -> named_struct(
                'open', flatten(transform(
                    filter(tried, x -> x.peeled is null or not {_is_empty("x.peeled.cells")}),
                    x -> transform(array(0L, 1L), side -> named_struct('a', {half.format("a")}, 'b', {half.format("b")})))),
                'found', concat(last.found, flatten(transform(
                    filter(tried, x -> x.peeled is not null and {_is_empty("x.peeled.cells")}), x -> x.peeled.found)))))),
        state -> state.found)""")


def likeness(differing: Column, size_a: Column, size_b: Column) -> Column:
    """Jaccard similarity of two sets of these sizes of which so many digests are in one only."""
    total = size_a + size_b
    return F.when(total == 0, 1.0).otherwise(F.greatest(F.lit(0.0), (total - differing) / (total + differing)))


def as_text(cells: str) -> Column:
    """A table as hexadecimal text, cell by cell."""
    return F.expr(f"array_join(transform({cells}, c -> concat_ws('.', hex(c.n), hex(c.sum), hex(c.checks))), '-')")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts with a key of id and text, and the number of each copy of a repeated row.

    Ids are left out: both uses of the texts then need the same columns and share one shuffle.
    """
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    return keyed.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))


def preceding(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each row, the row before it by ascending id.

    Returns ``key`` and ``place`` to find it by, its length ``n``, the same three of
    the row ``before``, and its id as ``doc``.

    Rows are ordered within ranges of ids; only the ends of the ranges, a row for
    each, are put in order together.  The last row comes before the first.
    """
    narrow = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("doc"),
                         F.coalesce(F.length(text_col), F.lit(0)).alias("n"))
    dealt = materialize(narrow.repartitionByRange("doc", "key").withColumn("part", F.spark_partition_id())
                        .withColumn("row", F.monotonically_increasing_id())
                        .withColumn("copy", F.row_number().over(Window.partitionBy("part", "key").orderBy("row"))),
                        "document-ranges")
    inside = Window.partitionBy("part").orderBy(F.col("doc").asc_nulls_first(), "row")
    near = dealt.select("key", "doc", "copy", "n", "part", F.struct(*[F.lag(c).over(inside).alias(c) for c in ("key", "copy", "n")]).alias("last"))
    over = Window.orderBy("part")
    ends = dealt.groupBy("part").agg(F.max_by(F.struct("key", "copy", "n"), F.struct("doc", "row")).alias("end"))
    everywhere = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("part", F.coalesce(F.lag("end").over(over), F.last("end").over(everywhere)).alias("end_before"))
    return near.join(ends, "part").select(
        "key", "doc", F.col("copy").alias("place"), "n",
        F.when(F.col("last.key").isNull(), F.col("end_before")).otherwise(F.col("last")).alias("before"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its last quarter taken from the next document.

    Returns id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness of the text's paragraphs to the edited
    text's and to the next document's, from the digests recovered) and ``n_recovered``:
    how many paragraph digests the edit changed.  A null text counts as empty; two empty texts are alike.  Rows with equal ids follow
    each other in the order of a hash of their texts.  Other columns are ignored.
    """
    order = preceding(docs, id_col, text_col)
    texts = _keyed(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    # Copies are compared as a range: as a join key they would have the texts shuffled once more.
    placed = texts.join(order.withColumnRenamed("key", "of"), (F.col("key") == F.col("of"))
                        & (F.col("copy") <= F.col("place")) & (F.col("copy") >= F.col("place"))).drop("of", "copy")
    given = (placed.select(F.col("before.key").alias("to"), F.col("before.copy").alias("copy"), digests(F.col("text")).alias("other"),
                           F.expr("left(text, cast(before.n div 4 as int))").alias("gift")))

    edited = (placed.join(given, (F.col("key") == F.col("to"))
                          & (F.col("copy") <= F.col("place")) & (F.col("copy") >= F.col("place")))
              .withColumn("edited", F.concat(F.expr("left(text, cast(n - n div 4 as int))"), "gift"))
              .select("doc", "n", "other", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                      digests(F.col("text")).alias("mine"), digests(F.col("edited")).alias("theirs")))
    small = (edited.withColumn("a", sketch("mine")).withColumn("b", sketch("theirs"))
             .withColumn("peeled", peel(_subtract("a", "b"))))
    # An edit keeps about three quarters of the digests; the next document may share none.
    found = (small.withColumn("changed", F.when(F.expr(_is_empty("peeled.cells")), F.size("peeled.found"))
                              .otherwise(F.size(recover("mine", "theirs", 4 * ROOM))))
             .withColumn("apart", F.size(recover("mine", "other"))))
    return found.select(
        F.col("doc").alias(id_col), F.col("n").cast("bigint").alias("n_chars"), "edited_sha256",
        as_text("a").alias("fingerprint"), as_text("b").alias("edited_fingerprint"),
        likeness(F.col("changed"), F.size("mine"), F.size("theirs")).alias("near_edited"),
        likeness(F.col("apart"), F.size("mine"), F.size("other")).alias("near_next"), F.col("changed").alias("n_recovered"))
