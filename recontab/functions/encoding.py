"""Mojibake repair: undo UTF-8 text that was decoded as Windows-1252 or Latin-1.

One pass maps the Windows-1252 specials back to the bytes they came from; if
every character is then a single byte, those bytes are decoded as UTF-8 when
they are valid UTF-8.  Clean text is left alone: 'São' holds a character that
is not a valid UTF-8 sequence on its own, so it never decodes.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recontab.functions.numbers import let

# The 27 characters Windows-1252 places at bytes 0x80-0x9F (five bytes there
# are unassigned), and the C1 control characters with the same byte values.
_CP1252_BYTES = [b for b in range(0x80, 0xA0) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)]
CP1252_SPECIALS = "".join(bytes([b]).decode("cp1252") for b in _CP1252_BYTES)
C1_CONTROLS = "".join(chr(b) for b in _CP1252_BYTES)
assert len(CP1252_SPECIALS) == 27


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_mojibake_once(c) -> Column:
    """One repair pass; returns the input unchanged when it does not apply."""
    def body(line):
        as_bytes = F.translate(line, CP1252_SPECIALS, C1_CONTROLS)
        single_byte = ~as_bytes.rlike("[^\\x{00}-\\x{FF}]")
        raw = F.when(single_byte, F.encode(as_bytes, "ISO-8859-1"))
        fixed = F.when(F.is_valid_utf8(raw.cast("string")), F.decode(raw, "UTF-8"))
        return let(fixed, lambda f: F.when(f.isNotNull() & (f != line), f).otherwise(line))
    c = _col(c)
    # ASCII text maps to itself: no Windows-1252 specials, and its Latin-1
    # bytes decode as the same UTF-8 text.
    return F.when(c.isNull() | ~c.rlike("[^\\x{00}-\\x{7F}]"), c).otherwise(let(c, body))


def repair_mojibake(c, passes: int = 2) -> Column:
    """Apply the repair pass a fixed number of times (two handles double encoding)."""
    out = _col(c)
    for _ in range(passes):
        out = repair_mojibake_once(out)
    return out
