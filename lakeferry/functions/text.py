"""Payload text handling: UTF-8 repair, validity, trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subsequence
    with one U+FFFD.  Null stays null and valid text is kept exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_utf8(col: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def byte_len(col: Column | str) -> Column:
    """Payload length in bytes (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c)


def trim_blanks_cr(col: Column | str) -> Column:
    """Strip surrounding blanks and carriage returns."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" \r"))


def trim_json_ws(col: Column | str) -> Column:
    """Strip the whitespace JSON allows around a value (space, tab, CR, LF)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" \t\r\n"))


def trim_unicode_ws(col: Column | str) -> Column:
    """Strip surrounding Unicode whitespace (including no-break spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
