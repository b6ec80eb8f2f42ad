"""Uploaded CSV recordings stored as text lines, one row per line.

A recording's lines in ``line_no`` order form a CSV file: line 0 is the header, commas
separate fields, double quotes quote (``""`` escapes a quote), one trailing carriage
return is ignored and empty lines are skipped. Parsing stays in JVM expressions: a
quote-aware split and a per-field unquote.

Row positions (``row_idx``) count the non-empty data lines before a line. Line numbers are
dense, so a position is ``line_no - 1`` minus the empty lines before it. Those are known from
one row per block of lines: how many came in earlier blocks, and which lines of this block
are empty. No line is sorted or compared with lines of other blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelake.operators.joins import join_small

#: Cells that mean "missing", as a CSV loader reads them.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")
#: A decimal number, optionally signed, with optional exponent and surrounding spaces.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
#: A comma outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
#: Lines per block of the row count.
ROW_BLOCK = 1 << 14


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)) \
        .otherwise(line)


def split_fields(text: Column) -> Column:
    """CSV fields of one line as ``array<string>``, quotes removed."""
    def unquote(f: Column) -> Column:
        quoted = F.startswith(f, F.lit('"')) & F.endswith(f, F.lit('"')) & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)
    return F.transform(F.split(text, _FIELD_SPLIT, -1), unquote)


def is_missing_cell(cell: Column) -> Column:
    """True for an absent cell or a missing-value token."""
    return cell.isNull() | cell.isin(list(MISSING_TOKENS))


def is_bad_cell(cell: Column) -> Column:
    """True for a present cell that is neither missing nor a decimal number."""
    return ~is_missing_cell(cell) & ~F.coalesce(cell.rlike(DECIMAL_PATTERN), F.lit(False))


def cell_value(cell: Column) -> Column:
    """The cell as a double; NULL when missing or not a number."""
    return F.when(~is_missing_cell(cell), F.trim(cell).try_cast("double"))


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per recording with its header names: ``recording_id``, ``header``."""
    return (lines.where(F.col("line_no") == 0)
            .select("recording_id", split_fields(clean_line(F.col("line"))).alias("header")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines: ``recording_id``, ``line_no``, ``text`` (no trailing CR)."""
    text = clean_line(F.col("line"))
    return (lines.where(F.col("line_no") > 0)
            .select("recording_id", "line_no", text.alias("text"))
            .where(F.col("text") != ""))


def numbered_data_lines(lines: DataFrame, block: int = ROW_BLOCK) -> DataFrame:
    """Non-empty data lines (``recording_id``, ``line_no``, ``text``) with ``row_idx``."""
    blk = F.expr(f"line_no div {int(block)}").alias("_block")
    empty = (F.col("line_no") > 0) & (clean_line(F.col("line")) == "")
    # collect_list skips the NULLs of other lines, so a list has at most ``block`` numbers.
    gaps = lines.groupBy("recording_id", blk).agg(F.collect_list(F.when(empty, F.col("line_no"))).alias("_gaps"))
    earlier = Window.partitionBy("recording_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    gaps = gaps.withColumn("_before", F.coalesce(F.sum(F.size("_gaps")).over(earlier), F.lit(0)))
    here = F.size(F.filter("_gaps", lambda g: g < F.col("line_no")))
    return (join_small(data_lines(lines).select("*", blk), gaps, ["recording_id", "_block"])
            .withColumn("row_idx", (F.col("line_no") - 1 - F.col("_before") - here).cast("long"))
            .select("recording_id", "line_no", "text", "row_idx"))


def row_ordinals(lines: DataFrame) -> DataFrame:
    """``recording_id``, ``line_no``, ``row_idx`` for every data line."""
    return numbered_data_lines(lines).select("recording_id", "line_no", "row_idx")
