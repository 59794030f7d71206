"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes the same result as the job of that name
over the tables registered as views under their names.  The tests run them
with DuckDB and compare.  Queries over decoded lines, prepared rows or row
statuses are written as a final SELECT over the common table expressions
(``lines``, ``data_rows``, ``numbered``, ``side_facts``, ``fingerprinted``,
``thresholds``, ``statuses``) of ``sql/row_statuses.sql``, which is put in
front of them.
"""
from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs whose SQL is a final SELECT over the expressions of row_statuses.sql.
OVER_STATUSES = ("classify_rows", "unmatched_left", "matched_right", "unmatched_right", "match_coverage",
                 "similarity_score", "compare_row_counts", "duplication_profile", "surplus_rows",
                 "scan_delimited", "exclude_columns", "trim_cells", "canonicalize_text", "prepare_table",
                 "row_fingerprint", "content_index", "match_rows", "line_lookup", "preview_lines",
                 "field_count_histogram", "key_conflicts", "field_profile", "top_repeated_rows",
                 "export_unmatched", "sample_unmatched", "cell_diff_by_key", "trim_impact",
                 "number_format_profile", "compare_schemas", "fingerprint_collisions", "drop_field",
                 "canonicalization_collisions", "validate_extracts", "quarantine_bad_lines",
                 "request_validation", "write_delimited")


def reference_sql() -> dict[str, str]:
    statuses = (SQL_DIR / "row_statuses.sql").read_text()
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.stem == "row_statuses":
            continue
        text = p.read_text()
        out[p.stem] = statuses + text if p.stem in OVER_STATUSES else text
    return out
