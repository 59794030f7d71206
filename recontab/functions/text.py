"""Text expressions: whitespace stripping, canonical text, literal split, digests.

Whitespace is the set Python's ``str.strip`` removes: 29 code points.  Spark's
plain ``trim`` only removes spaces and Java's ``\\s`` misses most of them, so the
set is spelled out and used both as a ``trim`` character set and as a regex
class.
"""
from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace code points of Python's str.strip(): tab through carriage
# return, U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
assert len(WS_CHARS) == 29

# The same set as a Java regex character class body.
WS_CLASS = "\\t-\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"

# Characters kept by canonicalisation besides ASCII letters, digits and whitespace.
CANON_KEEP_PUNCT = ".,;:_()/-"


def _listed(chars: str) -> str:
    return "".join(f"\\x{{{ord(c):X}}}" for c in chars)


# A character that canonicalisation masks.  Java looks up single characters below U+0100
# in a bit set, but tries ranges and later characters one after another; so the former are
# listed, and the few others are only looked at behind a character that is not among them.
_KEPT = string.ascii_letters + string.digits + CANON_KEEP_PUNCT + WS_CHARS
_MASKED = f"[^{_listed(''.join(c for c in _KEPT if ord(c) < 256))}](?<![{_listed(''.join(c for c in _KEPT if ord(c) > 255))}])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (the 29 code points); NULL stays NULL."""
    return F.trim(_col(c), F.lit(WS_CHARS))


def is_blank(c) -> Column:
    """True when the text is empty after stripping whitespace; stops at the first other character."""
    return ~_col(c).rlike("[^" + WS_CLASS + "]")


def trim_cells(cells) -> Column:
    """Strip every cell of an array; NULL cells stay NULL."""
    return F.transform(_col(cells), lambda x: strip_ws(x))


def canonicalize_cell(c) -> Column:
    """Mask formatting noise in one cell.

    In order: ',' becomes '.', U+0020 and U+00A0 are deleted, then every code
    point that is not an ASCII letter or digit, whitespace or one of
    ``. , ; : _ ( ) / -`` becomes one '.'.  Case and inner tabs are kept.
    """
    step = _col(c)
    for char, kept in ((",", "."), (" ", ""), ("\xa0", "")):
        step = F.replace(step, F.lit(char), F.lit(kept))
    return F.regexp_replace(step, _MASKED, ".")


def canonicalize_cells(cells) -> Column:
    return F.transform(_col(cells), lambda x: canonicalize_cell(x))


def _quote_pattern(delim) -> Column:
    """A Java regex matching the delimiter literally (\\Q...\\E, with \\E escaped)."""
    d = _col(delim)
    return F.concat(F.lit("\\Q"), F.replace(d, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def split_literal(text, delim) -> Column:
    """Split on a delimiter taken literally (never as a pattern), keeping empty pieces."""
    return F.split(_col(text), _quote_pattern(delim), -1)


def join_cells(cells, delim) -> Column:
    """Join cells with a (per-row) delimiter, writing NULL cells as ''."""
    return F.call_function("array_join", _col(cells), _col(delim), F.lit(""))


def fingerprint(cells) -> Column:
    """Lower-case hex MD5 of the UTF-8 cells joined by '|', NULL written as 'None'.

    Pipes inside cells are not escaped, so ['a|b','c'] and ['a','b|c'] share a
    digest; canonicalisation masks pipes and removes that collision.
    """
    return F.md5(F.array_join(_col(cells), "|", "None"))
