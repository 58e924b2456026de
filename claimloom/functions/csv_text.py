"""Parse CSV text into records and cells, and serialize it back to CSV.

Spark's CSV source takes one schema per scan, matches columns by position, cannot skip a banner and
does not distinguish long records from short ones. Each export has its own header and is accepted or
rejected as a whole, so files are parsed with Spark's regex functions and one scan handles every schema.

A cell that starts with a quote extends to its closing quote, and a doubled quote inside it is an escaped
quote. Any other quote is a literal character. Every repeated group below is possessive, which keeps
matching linear in time and constant in stack depth regardless of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    substr,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

UTF8_BOM = b"\xef\xbb\xbf"

_INSIDE_QUOTES = r'(?>[^"]*)(?:""[^"]*)*+'
_QUOTED_OR_UNTERMINATED = rf'"{_INSIDE_QUOTES}"?+'
_COMPLETE_CELL = rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?>[^,\r\n]*)'
_COMPLETE_RECORD = (
    rf'(?:[^"\r\n]++|(?<![^,\r\n])"{_INSIDE_QUOTES}"|(?<=[^,\r\n])")*+(?![^\r\n])'
)
_LINE = r"(?>[^\r\n]*)"
_NOT_BLANK = r"(?![ \t]*+(?:[\r\n]|\z))"
_RECORD = rf'{_NOT_BLANK}(?:[^"\r\n]+|(?<![^,\r\n]){_QUOTED_OR_UNTERMINATED}|")++'

# Fast path: most quoted cells have no embedded quotes, so they are captured already unquoted.
_SIMPLE_OPENING_QUOTE = r'"(?=(?>[^"]*)"(?:,|\z))'
_CELL_AFTER_COMMA = (
    rf',(?:{_SIMPLE_OPENING_QUOTE})?+((?<=")[^"]*|(?:{_QUOTED_OR_UNTERMINATED})?+[^,]*)'
)


def strip_bom(content: Column) -> Column:
    """Remove a leading UTF-8 byte order mark from a file's bytes."""
    has_bom = content.substr(1, len(UTF8_BOM)) == lit(UTF8_BOM)
    return when(has_bom, substr(content, lit(len(UTF8_BOM) + 1))).otherwise(content)


def decode_file_text(content: Column) -> Column:
    """Cast a file's bytes to a string. Invalid UTF-8 is preserved so ``is_valid_utf8`` can still detect it."""
    return strip_bom(content).cast("string")


def first_line(text: Column) -> Column:
    """Return the first line without its terminator, or null if the text is empty or the line is invalid UTF-8."""
    line = substring_index(substring_index(text, "\n", 1), "\r", 1)
    return when(text != "", try_validate_utf8(line))


def _record_pattern(has_banner: bool) -> str:
    return (r"(?<=[\r\n])" if has_banner else r"(?<![^\r\n])") + _RECORD


def split_records(text: Column, has_banner: bool) -> Column:
    """Split the text into raw records, header first. An unterminated quote consumes the rest of the file."""
    return regexp_extract_all(text, lit(_record_pattern(has_banner)), 0)


def first_record(text: Column, has_banner: bool) -> Column:
    """Return the raw header record, or an empty string if the file has no records."""
    return regexp_extract(text, _record_pattern(has_banner), 0)


def truncate_to_complete_records(text: Column, has_banner: bool) -> Column:
    """Truncate the text at the line break before a record with an unterminated quote, if there is one."""
    return regexp_extract(
        text, rf"\A{_LINE if has_banner else ''}(?:[\r\n]*+{_COMPLETE_RECORD})*+", 0
    )


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells."""
    cells = regexp_extract_all(concat(lit(","), record), lit(_CELL_AFTER_COMMA), 1)
    return when(record.contains('"'), transform(cells, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(
        regexp_extract(cell, rf'\A"({_INSIDE_QUOTES})', 1), lit('""'), lit('"')
    )
    trailing_text = regexp_replace(cell, rf"\A{_QUOTED_OR_UNTERMINATED}", "")
    return when(cell.startswith('"'), concat(unescaped, trailing_text)).otherwise(cell)


def parse_first_cell(line: Column) -> Column:
    """Return the unquoted first cell of a single line, or null if its quote is unterminated."""
    pattern = rf"\A{_COMPLETE_CELL}"
    return when(line.rlike(pattern), _unquote(regexp_extract(line, pattern, 0)))


def records_are_well_formed(
    text: Column, has_banner: bool, max_cells: Column | None = None
) -> Column:
    """Check that every quoted cell is terminated and that no record exceeds ``max_cells``, if given."""
    banner_pattern = _LINE if has_banner else ""
    max_delimiters = lit("") if max_cells is None else (max_cells - 1).cast("string")
    pattern = concat(
        lit(
            rf"\A{banner_pattern}(?:(?:[\r\n]++|\A){_COMPLETE_CELL}(?:,{_COMPLETE_CELL}){{0,"
        ),
        max_delimiters,
        lit(r"}+)*+\z"),
    )
    return rlike(text, pattern)


def print_cell(cell: Column) -> Column:
    """Serialize a cell as CSV: empty for null, and quoted only if it contains a comma, quote or line break."""
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(cell, lit("")))


def print_record(cells: Column) -> Column:
    """Serialize an array of cells as a CSV record. A single blank cell is quoted so readers do not skip the line."""
    joined = array_join(transform(cells, print_cell), ",")
    return when(size(cells) > 1, joined).otherwise(
        regexp_replace(joined, r"\A[ \t]*\z", '"$0"')
    )
