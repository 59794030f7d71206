"""Column expressions used throughout the library (JVM-side, no Python UDFs)."""
from recontab.functions.text import (
    WS_CHARS, WS_CLASS, strip_ws, trim_cells, canonicalize_cell, canonicalize_cells,
    split_literal, join_cells, fingerprint, is_blank,
)
from recontab.functions.numbers import let, normalize_number, normalize_cells, python_float_repr, number_style, is_number_like
from recontab.functions.encoding import repair_mojibake_once, repair_mojibake

__all__ = [
    "WS_CHARS", "WS_CLASS", "strip_ws", "trim_cells", "canonicalize_cell", "canonicalize_cells",
    "split_literal", "join_cells", "fingerprint", "is_blank",
    "let", "normalize_number", "normalize_cells", "python_float_repr", "number_style", "is_number_like",
    "repair_mojibake_once", "repair_mojibake",
]
