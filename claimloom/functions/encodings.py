"""Encoding detection and decoding for files that are not UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, decode, is_valid_utf8, when

from claimloom.functions.csv_text import decode_file_text, strip_bom

# Matches valid UTF-16 after either byte order mark, read as one character per byte. Surrogates must be paired.
_PLAIN = r"[^\xD8-\xDF]"
_HIGH = r"[\xD8-\xDB]"
_LOW = r"[\xDC-\xDF]"
_UTF16 = rf"(?s)\A(?:\xFF\xFE(?:.{_PLAIN}|.{_HIGH}.{_LOW})*+|\xFE\xFF(?:{_PLAIN}.|{_HIGH}.{_LOW}.)*+)\z"


def detect_encoding(content: Column) -> Column:
    """Return ``utf-16`` for valid UTF-16 with a byte order mark, ``utf-8`` for valid UTF-8, otherwise ``latin-1``."""
    return (
        when(decode(content, "ISO-8859-1").rlike(_UTF16), "utf-16")
        .when(is_valid_utf8(content.cast("string")), "utf-8")
        .otherwise("latin-1")
    )


def decode_as(content: Column, encoding: Column) -> Column:
    """Decode the bytes using the encoding returned by ``detect_encoding``."""
    # Spark fails on malformed input, so files in other encodings must not reach the UTF-16 decoder.
    utf16 = decode(when(encoding == "utf-16", content), "UTF-16")
    latin1 = decode(when(encoding == "latin-1", strip_bom(content)), "ISO-8859-1")
    return coalesce(utf16, latin1, decode_file_text(content))
