"""Column expressions for the text found in workbook cells.

Cells hold either a number (``value``) or text (``raw``). Text may be a
spreadsheet error token, junk, or a number written with a decimal comma and
thousands dots. These expressions stay inside Spark's generated code; no
Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet error tokens that make a text cell unusable, matched as literal,
# case-sensitive substrings.
ERROR_TOKENS = ("#VALUE!", "#DIV/0!", "#REF!", "#N/A", "#NAME?", "#NUM!", "#NULL!")

# Time-of-day text that marks the closing (end-of-day total) row of a counter.
CLOSING_MARKER = "23:59"

# A plain decimal: optional sign, digits with an optional fraction or a
# leading point, optional exponent. Nothing else (no '1d', 'inf', '1_0').
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def has_error_token(text: Column) -> Column:
    """True when the text contains any spreadsheet error token (null for null)."""
    return reduce(lambda a, b: a | b, [text.contains(t) for t in ERROR_TOKENS])


def matching_error_tokens(text: Column) -> Column:
    """Array of the error tokens contained in the text (nulls where absent)."""
    return F.array(*[F.when(text.contains(t), F.lit(t)) for t in ERROR_TOKENS])


def text_to_number(raw: Column) -> Column:
    """Parse cell text to a double by the ingest rule; anything else is null.

    Outer spaces are removed; text holding an error token is null; when a
    comma is present every '.' is deleted and every ',' becomes '.'; the
    result must be a plain decimal. '1.234,5' -> 1234.5, ' 12 ' -> 12,
    '1,5' -> 1.5, '1d' -> null, '1e3' -> 1000.
    """
    trimmed = F.trim(raw)
    localized = F.when(trimmed.contains(","), F.translate(trimmed, ",.", ".")).otherwise(trimmed)
    return (F.when(has_error_token(trimmed), F.lit(None).cast("double"))
            .when(localized.rlike(PLAIN_DECIMAL), localized.try_cast("double")))


def cell_number(value: Column, raw: Column) -> Column:
    """The number of a cell: its numeric content, else its parsed text."""
    return F.coalesce(value, text_to_number(raw))


def is_closing(dia: Column, hora: Column) -> Column:
    """A row holds the day's total when it has a day and its time text contains 23:59.

    Trimming cannot change a substring match on text without spaces, so the
    untrimmed column is tested; that keeps the predicate pushable to Parquet.
    """
    return dia.isNotNull() & F.coalesce(hora.contains(CLOSING_MARKER), F.lit(False))


def closing_filter(dia: Column, hora: Column) -> Column:
    """``is_closing`` as a row filter: a null test drops the row, so no
    coalesce is needed and Parquet receives the substring predicate."""
    return dia.isNotNull() & hora.contains(CLOSING_MARKER)


def measure_name(sheet: Column, metric: Column) -> Column:
    """Daily measure name: the sheet and the column title joined by '_'."""
    return F.concat(sheet, F.lit("_"), metric)
