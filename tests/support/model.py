"""Pure-Python reference parser for the report format.

Parsing character by character is slow, but keeps it simple enough to use as a test oracle for the library.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass

from claimloom.config import DEFAULT_KINDS
from claimloom.functions.text import NULL_TOKENS


@dataclass
class ParsedReport:
    banner: str
    records: list[list[str]]
    is_unfinished: bool

    @property
    def kind(self) -> str | None:
        title = self.banner.partition(",")[0].rpartition(":")[2]
        return next(
            (kind.name for kind in DEFAULT_KINDS if kind.title_marker in title), None
        )

    @property
    def padded(self) -> list[tuple]:
        header, *rows = self.records
        return [(*row, *[None] * (len(header) - len(row))) for row in rows]

    @property
    def cleaned(self) -> list[tuple]:
        distinct_rows = {
            tuple(None if cell in NULL_TOKENS else cell for cell in row)
            for row in self.padded
        }
        return [tuple(cell and cell.strip() for cell in row) for row in distinct_rows]


def parse(text: str, has_banner: bool = True) -> ParsedReport:
    """Parse the banner and complete records, and flag whether the text ends inside a quoted cell."""
    banner = re.match(r"[^\r\n]*", text)[0] if has_banner else ""
    records = []
    cells = [""]
    line = ""
    state = "start"
    for char in text[len(banner) :] + "\n":
        if state == "quoted":
            state, cells[-1] = (
                ("closed", cells[-1]) if char == '"' else (state, cells[-1] + char)
            )
        elif char == '"' and state in ("start", "closed"):
            state, cells[-1] = "quoted", cells[-1] + char * (state == "closed")
        elif char == ",":
            state, cells = "start", [*cells, ""]
        elif char in "\r\n":
            records += [cells] if line.strip(" \t") else []
            state, cells, line = "start", [""], ""
            continue
        else:
            state, cells[-1] = "plain", cells[-1] + char
        line += char
    return ParsedReport(banner, records, state == "quoted")


def detect_file_fault(content: bytes, has_banner: bool = True) -> str | None:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "encoding"
    parsed = parse(text, has_banner)
    faults = {
        "empty": not text,
        "open_quote": parsed.is_unfinished,
        "no_header": not parsed.records,
        "long_row": any(
            len(record) > len(parsed.records[0]) for record in parsed.records
        ),
    }
    return next((name for name, is_detected in faults.items() if is_detected), None)


def decode(content: bytes) -> tuple[str, str]:
    """Return ``(encoding, text)``, using UTF-16 if its BOM is present, else UTF-8, with a Latin-1 fallback."""
    has_utf16_bom = content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    content = content.removeprefix(codecs.BOM_UTF8)
    try:
        return (
            ("utf-16", content.decode("utf-16"))
            if has_utf16_bom
            else ("utf-8", content.decode("utf-8"))
        )
    except UnicodeDecodeError:
        return "latin-1", content.decode("latin-1")
