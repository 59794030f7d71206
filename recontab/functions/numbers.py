"""Locale-tolerant number normalisation as native Spark expressions.

``1.000,50``, ``1,000.50`` and ``1 000,5`` all mean one thousand and a half.
A cell is rewritten to the plain number when, after removing the thousands
marks, it reads as a decimal floating-point literal (the grammar of Python's
``float``: optional sign, digits with single underscores between them, an
optional fraction and exponent, or inf / infinity / nan in any case).  The
number is then rendered the way Python's ``repr`` writes floats, so digests
of normalised cells are stable: shortest round-trip digits, at least one
fractional digit, positional between 1e-4 and 1e16 and exponent form outside.
Other cells are returned unchanged.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = "[0-9]+(?:_[0-9]+)*"
# Decimal float literal accepted by Python's float(), ASCII digits only.
FLOAT_LITERAL = (
    "(?i)\\A[+-]?(?:(?:" + _D + "(?:\\.(?:" + _D + ")?)?|\\." + _D + ")(?:e[+-]?" + _D + ")?"
    "|inf|infinity|nan)\\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` (keeps expression trees small)."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _unmark(c: Column) -> Column:
    """Remove spaces and thousands marks; leave a single decimal point."""
    def body(s1):
        has_dot = F.instr(s1, ".") > 0
        has_comma = F.instr(s1, ",") > 0
        n_comma = F.length(s1) - F.length(F.replace(s1, F.lit(","), F.lit("")))
        return (
            F.when(has_dot & has_comma & s1.rlike(",[^.,]*\\z"),
                   F.translate(F.replace(s1, F.lit("."), F.lit("")), ",", "."))
            .when(has_dot & has_comma, F.replace(s1, F.lit(","), F.lit("")))
            .when(n_comma == 1, F.replace(s1, F.lit(","), F.lit(".")))
            .when(n_comma > 1, F.replace(s1, F.lit(","), F.lit("")))
            .otherwise(s1)
        )
    return let(F.replace(c, F.lit(" "), F.lit("")), body)


def _layout(p: Column, d: Column, neg: Column) -> Column:
    """Python layout of significant digits ``d`` with the decimal point after ``p`` digits."""
    nd = F.length(d)
    e10 = p - 1
    positional = (
        F.when(p <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -p), d))
        .when(p >= nd, F.concat(d, F.repeat(F.lit("0"), p - nd), F.lit(".0")))
        .otherwise(F.concat(F.substr(d, F.lit(1), p), F.lit("."), F.substr(d, p + 1)))
    )
    scientific = F.concat(
        F.substring(d, 1, 1),
        F.when(nd > 1, F.concat(F.lit("."), F.substr(d, F.lit(2)))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(e10 < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(e10) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(e10).cast("string"),
    )
    return F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")),
                    F.when((e10 >= -4) & (e10 < 16), positional).otherwise(scientific))


def _shortest_digits(v: Column, p: Column, d: Column) -> Column:
    """Python's shortest round-trip digits of ``abs(v)`` and their point
    position, from Java's digits ``d`` with the point after ``p`` digits.

    Java 17 sometimes prints a digit or two more than the shortest form that
    reads back as the same double, and its trailing digits may be inexact.
    For k = 1, 2, ... below the length of ``d`` the two k-digit neighbours
    of ``d`` are tried; when
    both read back as ``v`` the one nearer to ``v`` is taken, by comparing
    ``v`` with their midpoint read as a (correctly rounded) double.  When the
    midpoint reads as ``v`` too, an integral ``v`` below 2**63 is compared
    with it exactly as a long, any other with ``d``.
    """
    a = F.abs(v)
    integral = (a < F.lit(9.2e18)) & (F.floor(a) == a)

    def read(digits, exp10):
        return F.concat(digits, F.lit("e"), exp10.cast("string")).try_cast("double")

    def pick(c, k):
        lo, hi, mid = c["lo"], c["hi"], c["mid"]
        lo_ok = read(lo, p - k) == a
        hi_ok = read(hi, p - k) == a
        mid_v = read(mid, p - k - 1)
        e = p - k - 1
        v_scaled = F.concat(a.cast("bigint").cast("string"), F.repeat(F.lit("0"), F.greatest(-e, F.lit(0))))
        mid_scaled = F.concat(mid, F.repeat(F.lit("0"), F.greatest(e, F.lit(0))))
        v_above_mid = v_scaled.cast("decimal(38,0)") > mid_scaled.cast("decimal(38,0)")
        d_above_mid = (F.concat(F.lit("0."), d).cast("decimal(38,37)")
                       >= F.concat(F.lit("0."), mid).cast("decimal(38,37)"))
        tie_break = F.when(integral, v_above_mid).otherwise(d_above_mid)
        take_hi = F.when(lo_ok & hi_ok, F.when(mid_v != a, mid_v < a).otherwise(tie_break)).otherwise(hi_ok)
        return F.when(lo_ok | hi_ok, F.when(take_hi, hi).otherwise(lo))

    def candidate(k):
        lo = F.substr(d, F.lit(1), k)
        near = F.struct(lo.alias("lo"), (lo.cast("decimal(38,0)") + F.lit(1)).cast("string").alias("hi"),
                        F.concat(lo, F.lit("5")).alias("mid"))
        chosen = let(near, lambda c: pick(c, k))
        return let(chosen, lambda x: F.when(x.isNotNull(), F.struct(
            (p + F.length(x) - k).alias("p"), F.regexp_replace(x, "0+\\z", "").alias("d"))))
    # Lengths 1 ... len(d) - 1, shortest first; coalesce stops at the first
    # that reads back, so most values try few or none.
    none = F.lit(None).cast("struct<p:int,d:string>")
    lengths = F.sequence(F.lit(1), F.least(F.length(d) - 1, F.lit(17)))
    shorter = F.when(F.length(d) > 1, F.aggregate(lengths, none, lambda acc, k: F.coalesce(acc, candidate(k))))
    return F.coalesce(shorter, F.struct(p.cast("int").alias("p"), d.alias("d")))


def _render_java(s: Column, v: Column) -> Column:
    """Re-lay out Java's shortest digits (``1.0E16``, ``0.001``) of ``v`` in Python's form."""
    int_part = F.regexp_extract(s, "\\A-?([0-9]*)", 1)
    digits0 = F.concat(int_part, F.regexp_extract(s, "\\.([0-9]*)", 1))
    exp = F.coalesce(F.regexp_extract(s, "E(-?[0-9]+)", 1).try_cast("int"), F.lit(0))
    no_lead = F.regexp_replace(digits0, "\\A0+", "")
    point = F.length(int_part) + exp - (F.length(digits0) - F.length(no_lead))
    digits = F.regexp_replace(no_lead, "0+\\z", "")
    parts = F.struct(point.alias("p"), digits.alias("d"), s.startswith("-").alias("neg"))
    return let(parts, lambda t: let(_shortest_digits(v, t["p"], t["d"]),
                                    lambda pd: _layout(pd["p"], pd["d"], t["neg"])))


def python_float_repr(x) -> Column:
    """Render a double the way Python's repr(float) does.

    Java prints shortest digits too, but switches to exponent form at other
    thresholds (1e-3 and 1e7) and writes ``1.0E16``; the digits are re-laid
    out here.  NaN is 'nan', infinities 'inf' / '-inf', zeros '0.0' / '-0.0'.
    """
    def body(v):
        return (
            F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(v), F.lit("nan"))
            .when(v == float("inf"), F.lit("inf"))
            .when(v == float("-inf"), F.lit("-inf"))
            .when(v == 0, v.cast("string"))
            .otherwise(_render_java(v.cast("string"), v))
        )
    return let(_col(x), body)


def _parse(s2: Column) -> Column:
    cleaned = F.regexp_replace(F.replace(s2, F.lit("_"), F.lit("")), "(?i)\\A[+-](nan)\\z", "$1")
    return F.when(s2.rlike(FLOAT_LITERAL), cleaned.try_cast("double"))


# A plain decimal: sign, integer digits without leading zeros (group 1, not
# all zero) and fraction digits without trailing zeros (group 2).
_PLAIN_DECIMAL = "\\A[+-]?0*([1-9][0-9]*)(?:\\.([0-9]*?)0*)?\\z"


def _plain_decimal_repr(u: Column) -> Column:
    """Python's float repr of ``u`` when it is a plain decimal of magnitude at
    least 1 with at most 15 significant digits, else NULL.

    Such a decimal converts to the double nearest to it and back without loss
    (15 is the number of decimal digits every double preserves), so the
    shortest repr is the same digits, laid out positionally below 1e16.
    """
    whole = F.regexp_extract(u, _PLAIN_DECIMAL, 1)
    frac = F.regexp_extract(u, _PLAIN_DECIMAL, 2)
    short = u.rlike(_PLAIN_DECIMAL) & (F.length(whole) + F.length(frac) <= 15)
    sign = F.when(u.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.when(short, F.concat(sign, whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac)))


def normalize_number(c) -> Column:
    """Rewrite a number-like cell as a plain Python-style float; other text stays."""
    def general(u, cell):
        return let(_parse(u), lambda v: F.when(v.isNotNull(), python_float_repr(v)).otherwise(cell))

    def body(cell):
        return F.when(cell.isNull(), cell).otherwise(
            let(_unmark(cell), lambda u: F.coalesce(_plain_decimal_repr(u), general(u, cell))))
    c = _col(c)
    # Without a digit, inf or nan no cell reads as a number.
    return F.when(c.isNull() | ~c.rlike("(?i)[0-9]|inf|nan"), c).otherwise(let(c, body))


def is_number_like(c) -> Column:
    """True when normalize_number turns the cell into a number."""
    return _parse(_unmark(_col(c))).isNotNull()


def normalize_cells(cells) -> Column:
    return F.transform(_col(cells), lambda x: normalize_number(x))


def number_style(c) -> Column:
    """Classify how a cell writes a number (first match wins, whole cell)."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c.rlike("\\A-?[0-9]+(\\.[0-9]+)?\\z"), F.lit("plain"))
        .when(c.rlike("\\A-?[0-9]+,[0-9]+\\z"), F.lit("decimal_comma"))
        .when(c.rlike("\\A-?[0-9]{1,3}(\\.[0-9]{3})+,[0-9]+\\z"), F.lit("dot_thousands"))
        .when(c.rlike("\\A-?[0-9]{1,3}(,[0-9]{3})+\\.[0-9]+\\z"), F.lit("comma_thousands"))
        .when(c == "", F.lit("empty"))
        .otherwise(F.lit("text"))
    )
