from pyspark.sql import functions as F

from recontab.functions import (
    WS_CHARS, canonicalize_cell, fingerprint, normalize_number, repair_mojibake, strip_ws,
)
from recontab.functions.text import CANON_KEEP_PUNCT, is_blank


def _apply(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whitespace_set_matches_python_strip():
    assert sorted(WS_CHARS) == sorted(c for c in map(chr, range(0x3001)) if c.strip() == "")


def test_strip_all_unicode_whitespace(spark):
    vals = ["  a b  ", "\xa0x\t", "　y ", "​z", None]
    assert _apply(spark, vals, strip_ws) == ["a b", "x", "y", "​z", None]


def test_trim_then_canonicalize(spark):
    cases = {
        "  a b  ": "ab", "\xa0x\t": "x", "1.000,50": "1.000.50", "1,000.50": "1.000.50",
        "1 000,5": "1000.5", "São": "S.o", "Sõo": "S.o", "SÃ£o": "S..o", "a😀b": "a.b",
        "a|b": "a.b", "+5": ".5", "a\tb": "a\tb", "": "", "(a/b)-c_d;e:f": "(a/b)-c_d;e:f",
    }
    got = _apply(spark, list(cases), lambda c: canonicalize_cell(strip_ws(c)))
    assert got == list(cases.values())


def test_normalize_numbers_matches_python_float(spark):
    cases = {
        "1.000,50": "1000.5", "1,000.50": "1000.5", "1 000,5": "1000.5", "1,000": "1.0", "1.000": "1.0",
        "1,000,000": "1000000.0", "7": "7.0", "007": "7.0", "7,0": "7.0", "1e3": "1000.0",
        "1_000": "1000.0", "10000000": "10000000.0", "1e16": "1e+16", "0,0001": "0.0001",
        "-0": "-0.0", "NaN": "nan", "Infinity": "inf", "-inf": "-inf", "1e-5": "1e-05",
        "123456789012345678": "1.2345678901234568e+17", ".5": "0.5", "5.": "5.0",
        "1.000.000": "1.000.000", "100-": "100-", "1d": "1d", "0x1p3": "0x1p3",
        "Rua A, 10": "Rua A, 10", "": "", "١٢": "١٢", "1__0": "1__0",
    }
    assert _apply(spark, list(cases), normalize_number) == list(cases.values())


def test_fingerprints(spark):
    rows = [(["a", "b", "c"],), (["a|b", "c"],), (["a", "b|c"],), (["a", "", "c"],),
            (["1000.5", "abc"],), ([""],), (["a", None],)]
    df = spark.createDataFrame(rows, "c array<string>")
    got = [r[0] for r in df.select(fingerprint(F.col("c"))).collect()]
    assert got[:3] == ["2e077b3ec5932ac3cf914ebdf242b4ee"] * 3
    assert got[3] == "e6fbce8028f60aa19bc41c6a6488fa6d"
    assert got[4] == "711fdd6d4c0e9e250ec7f43658be2e80"
    assert got[5] == "d41d8cd98f00b204e9800998ecf8427e"
    import hashlib
    assert got[6] == hashlib.md5(b"a|None").hexdigest()


def test_repair_mojibake(spark):
    # Garbled values are made up: UTF-8 text decoded as Windows-1252 once or twice.
    vals = ["SÃ£o", "aÃ§Ã£o", "â‚¬ 5", "SÃƒÂ£o", "São", "SÃO", "plain", None]
    assert _apply(spark, vals, repair_mojibake) == ["São", "ação", "€ 5", "São", "São", "SÃO", "plain", None]


def test_repair_is_idempotent_on_repaired_text(spark):
    vals = ["São", "ação", "€ 5", "naïve café"]
    assert _apply(spark, vals, lambda c: repair_mojibake(repair_mojibake(c))) == vals


def test_normalize_numbers_random_against_python(spark):
    import random
    rnd = random.Random(7)
    vals = []
    for _ in range(3000):
        digits = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 20)))
        cut = rnd.randint(0, len(digits))
        v = rnd.choice(["", "-", "+"]) + digits[:cut] + rnd.choice([".", ""]) + digits[cut:]
        vals.append(v + rnd.choice(["", "", "", "", "e5", "e-7", "E+20"]))
    vals += ["0", "-0", "0.0", "000.000", "1.", "-1.", ".1", "0.0001", "0.00001", "999999999999999",
             "9999999999999999", "999999999999999.9", "100000000000000000000", "-000123.4500",
             "858626454917051677", "7.409546e-320", "-9.e-320", "1e300", "5e-324"]
    assert _apply(spark, vals, normalize_number) == [repr(float(v)) for v in vals]


def test_normalize_numbers_with_thousands_marks(spark):
    worked = {"1.234,50": "1234.5", "1,234.50": "1234.5", "1234,5": "1234.5", "1,234,567": "1234567.0",
              "1.234.567,8": "1234567.8", "1 234,5": "1234.5", "12,5e3": "12500.0", "a,b": "a,b", "1.2.3": "1.2.3"}
    assert _apply(spark, list(worked), normalize_number) == list(worked.values())


def test_every_character_is_masked_or_kept(spark):
    codes = [c for c in range(1, 0x11000) if not 0xD800 <= c < 0xE000]
    chars = spark.createDataFrame([(chr(c),) for c in codes], "c string")
    for c, masked, blank in chars.select("c", canonicalize_cell(F.concat(F.lit("\u2003"), "c", F.lit("x"))), is_blank("c")).collect():
        kept = c.isascii() and c.isalnum() or c in CANON_KEEP_PUNCT or c in WS_CHARS
        expected = {",": ".", " ": "", "\xa0": ""}.get(c, c if kept else ".")
        assert (masked, blank) == (f"\u2003{expected}x", c in WS_CHARS)
