"""Comma-delimited extracts with CSV quoting, from numbered lines.

A file's text is its lines joined by line feeds.  A field in double quotes may
hold commas and line feeds, and a doubled quote inside quotes is one quote.
A quote opens a quoted field only at the field's start; elsewhere outside
quotes it is an ordinary character.

Records are found without reading a file in one task.  Whether a line ends
inside quotes depends on whether it starts inside them, so both cases are worked
out for each line on its own.  Most lines end the same way in either case; from
the last such line on, the lines that turn the state round are counted, over
blocks of line numbers.  A line that starts outside quotes starts a record.
Lines are then grouped per record, and each record is split into fields by
native expressions: a quoted field holds the text up to its closing quote, with
doubled quotes read as one, followed by any text after the closing quote as it
is.

A file that ends inside quotes (an unclosed quote) keeps its rows, with ok false
and NULL cells, as do files with a record longer than the first.  No text is
gathered for the records of an unclosed file.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recontab.operators.numbering import add_positions, add_running_last, add_running_sum
from recontab.session import broadcast_if_small, materialize

# Inside quotes: everything up to a quote that is not doubled.  Loops run once per
# doubled quote and never go back, so matching is linear.
_QUOTED = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|)'
_STAYS_OPEN = f'(?:{_FIELD},)*+"{_QUOTED}\\z'
_OPENS = f'(?s)\\A{_STAYS_OPEN}'  # a line that starts outside quotes and ends inside
_KEEPS_OPEN = f'(?s)\\A{_QUOTED}(?:\\z|"[^,]*+,{_STAYS_OPEN})'  # one that starts and ends inside
_QUOTED_FIELD = f'(?s)\\A"({_QUOTED})"(.*)\\z'


def split_csv_record(record: Column) -> Column:
    """Fields of one CSV record (comma, double-quote quoting, doubled quotes), in linear time."""
    def unquote(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _QUOTED_FIELD, 2))).otherwise(field)
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f"(?s),({_FIELD})"), F.lit(1))
    return F.transform(fields, unquote)


def _quote_states(lines: DataFrame) -> DataFrame:
    """Add ``inside`` and ``ends_inside``: whether each line starts and ends inside quotes."""
    from_outside, from_inside = F.col("line").rlike(_OPENS), F.col("line").rlike(_KEEPS_OPEN)
    both = lines.withColumn("_o", from_outside).withColumn("_i", from_inside)
    turns = add_running_sum(both.withColumn("_turn", (F.col("_o") & ~F.col("_i")).cast("long")),
                            ["file_id"], "line_no", "_turn", "_turns")
    odd = F.col("_turns") % 2 == 1
    # A line that ends one way in either case settles the state, here as it was before any turn.
    settled = turns.withColumn("_settled", F.when(F.col("_o") == F.col("_i"), F.col("_o") != odd))
    known = add_running_last(settled, ["file_id"], "line_no", "_settled", "_last")
    inside = F.coalesce("_last", F.lit(False)) != odd
    return (known.withColumn("inside", inside)
            .withColumn("ends_inside", F.when(F.col("inside"), F.col("_i")).otherwise(F.col("_o")))
            .drop("_o", "_i", "_turn", "_turns", "_settled", "_last"))


def csv_records(lines: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Records of the given files: file_id, pos, fields (NULL in files ending inside quotes), file_ok."""
    src = lines.join(broadcast_if_small(file_ids), "file_id").select("file_id", "line_no", "line")
    states = materialize(_quote_states(src), "quote_states")
    starts = states.withColumn("_start", (~F.col("inside")).cast("long"))
    recs = add_running_sum(starts, ["file_id"], "line_no", "_start", "rec", inclusive=True)
    closed = states.groupBy("file_id").agg((~F.max_by("ends_inside", "line_no")).alias("file_ok"))
    recs = recs.join(broadcast_if_small(closed), "file_id")
    grouped = recs.groupBy("file_id", "rec", "file_ok").agg(
        F.count(F.lit(1)).alias("_nlines"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("file_ok"), F.struct("line_no", "line")))),
                                 lambda x: x["line"]), "\n").alias("text"),
        F.max(F.length("line")).alias("_maxlen"))
    non_empty = grouped.where(~((F.col("_nlines") == 1) & (F.col("_maxlen") == 0)))
    numbered = add_positions(non_empty, ["file_id"], "rec")
    return numbered.select("file_id", "pos", "file_ok",
                           F.when(F.col("file_ok"), split_csv_record(F.col("text"))).alias("fields"))


def scan_quoted_csv(lines: DataFrame, sides: DataFrame) -> DataFrame:
    """Positional tables of the comma-delimited sides: request_id, side, pos, cells, ok."""
    csv_sides = sides.where(F.col("delimiter") == ",").select("request_id", "side", "file_id")
    recs = csv_records(lines, csv_sides.select("file_id").distinct())
    nf = F.size("fields")
    widths = recs.groupBy("file_id").agg(F.min_by(nf, "pos").alias("w"), F.max(nf).alias("_max"),
                                         F.bool_and(F.col("file_ok") & F.col("fields").isNotNull()).alias("_closed"))
    ok = F.col("_closed") & (F.col("_max") <= F.col("w"))
    df = recs.join(broadcast_if_small(widths), "file_id")
    cells = F.when(ok, F.transform(F.sequence(F.lit(0), F.col("w") - 1), lambda i: F.get(F.col("fields"), i)))
    per_file = df.select("file_id", "pos", cells.alias("cells"), ok.alias("ok"))
    return per_file.join(broadcast_if_small(csv_sides), "file_id").select("request_id", "side", "pos", "cells", "ok")
