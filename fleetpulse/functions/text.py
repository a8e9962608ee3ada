"""String expressions with SQL Server's comparison and slicing rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_key(c: Column | str) -> Column:
    """Comparison key of a catalogue name: trailing spaces removed, case ignored."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def unpadded(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rows with ``names`` cut before their trailing spaces and their lengths in ``<name>_length``.

    Names land padded to 128 characters, which is most of a row. ``padded`` undoes this.
    """
    return rows.withColumns({c: F.rtrim(c) for c in names} | {f"{c}_length": F.length(c) for c in names})


def padded(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """The rows that ``unpadded`` was given."""
    return rows.withColumns({c: F.rpad(c, F.col(f"{c}_length"), " ") for c in names}).drop(*(f"{c}_length" for c in names))


def _utf16(text: Column) -> Column:
    return F.encode(text, "UTF-16LE")


def _unit_high_byte(binary: Column, unit: Column) -> Column:
    """High byte (as two hex digits) of the 1-based UTF-16LE code unit ``unit`` of ``binary``."""
    return F.substring(F.hex(F.substring(binary, (unit - 1) * 2 + 1, 2)), 3, 2)


def utf16_units(text: Column) -> Column:
    """Length of ``text`` in UTF-16 code units (a character outside the BMP counts two)."""
    return (F.octet_length(_utf16(text)) / 2).cast("int")


def utf16_slice(text: Column, start: Column, length: Column) -> Column:
    """``length`` UTF-16 code units of ``text`` from 1-based unit ``start``, stopping at the end.

    A surrogate pair cut in half at either end of the slice is dropped rather than decoded
    into a replacement character.
    """
    binary = _utf16(text)
    total = F.octet_length(binary) / 2
    first = F.greatest(start, F.lit(1))
    last = F.least(start + length - 1, total)
    # Skip a low surrogate at the start and a high surrogate at the end.
    first = F.when(_unit_high_byte(binary, first).isin("DC", "DD", "DE", "DF"), first + 1).otherwise(first)
    last = F.when(_unit_high_byte(binary, last).isin("D8", "D9", "DA", "DB"), last - 1).otherwise(last)
    n = (last - first + 1).cast("int")
    sliced = F.substring(binary, ((first - 1) * 2 + 1).cast("int"), (n * 2).cast("int"))
    return F.when(n <= 0, F.lit("")).otherwise(F.decode(sliced, "UTF-16LE"))


def logical_disk(physical_name: Column | str) -> Column:
    """Volume of a database file path.

    ``\\\\host\\share\\...`` gives ``\\\\host\\share``; a path with a backslash at character 3 or
    later gives the upper-cased text before it (``c:\\data\\a.mdf`` gives ``C:``); anything else
    is returned unchanged. Leading spaces are ignored and the result is cut to 255 characters.
    """
    raw = F.col(physical_name) if isinstance(physical_name, str) else physical_name
    p = F.ltrim(raw)
    backslash = F.lit("\\")
    host_end = F.call_function("locate", backslash, p, F.lit(3))
    share_end = F.when(host_end > 0, F.call_function("locate", backslash, p, host_end + 1)).otherwise(0)
    unc = F.when(share_end > 0, F.substring(p, F.lit(1), share_end - 1)).otherwise(p)
    drive_end = host_end
    disk = (
        F.when(p.startswith("\\\\"), unc)
        .when(drive_end > 0, F.upper(F.substring(p, F.lit(1), drive_end - 1)))
        .otherwise(raw)
    )
    return F.substring(disk, F.lit(1), F.lit(255))
