"""Parsing of untyped request values (all text) into typed values, without ever raising.

ANSI mode is on, so a plain cast of a bad value would fail the whole job: every
conversion here checks the format first and then uses a ``try_`` function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters allowed around a number.
_SPACE = r"[ \t\n\r\x0B\f]"

# A decimal number with optional sign, fraction and exponent, surrounding blanks allowed.
NUMERIC_RE = rf"^{_SPACE}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{_SPACE}*\z"

# Time of day, HH:MM or HH:MM:SS (two-digit hour).
TIME_RE = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"

# Time of day with a one- or two-digit hour, as conflict checks accept it.
LOOSE_TIME_RE = r"^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"

# Calendar date, YYYY-MM-DD (a real date is checked after the pattern).
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# E-mail: ASCII dot-atom local part, '@', two or more dot-separated labels.
_ATEXT = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]"
_LABEL = r"[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL_RE = rf"^{_ATEXT}+(\.{_ATEXT}+)*@{_LABEL}(\.{_LABEL})+\z"


def is_empty(col: Column) -> Column:
    """Missing, '' or '0' (never null)."""
    return F.coalesce(col.isNull() | (col == "") | (col == "0"), F.lit(True))


def is_numeric(col: Column) -> Column:
    return F.coalesce(col.rlike(NUMERIC_RE), F.lit(False))


def to_int(col: Column) -> Column:
    """The number truncated toward zero as BIGINT, exactly; null when not numeric or out of range."""
    number = F.when(is_numeric(col), F.btrim(col, F.lit(" \t\n\r\x0b\f")))
    return number.try_cast("decimal(38,18)").try_cast("bigint")


def time_to_sec(col: Column, loose: bool = False) -> Column:
    """Seconds since midnight of a well-formed time of day, else null."""
    ok = F.coalesce(col.rlike(LOOSE_TIME_RE if loose else TIME_RE), F.lit(False))
    parts = F.split(col, ":")
    secs = (
        F.get(parts, 0).try_cast("int") * 3600
        + F.get(parts, 1).try_cast("int") * 60
        + F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0))
    )
    return F.when(ok, secs)


def to_date_strict(col: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, else null ('2025-02-30' is null)."""
    ok = F.coalesce(col.rlike(DATE_RE) & ~col.startswith("0000"), F.lit(False))
    return F.when(ok, F.try_to_date(col, "yyyy-MM-dd"))


def is_email(col: Column) -> Column:
    return F.coalesce(col.rlike(EMAIL_RE), F.lit(False))


def is_false_flag(col: Column) -> Column:
    """A flag sent as false, 0, '0', '' or 'false'."""
    return F.coalesce(col.isin("false", "0", ""), F.lit(False))


def sec_to_hms(col: Column) -> Column:
    """Seconds since midnight as 'HH:MM:SS'."""
    return F.format_string(
        "%02d:%02d:%02d", F.floor(col / 3600), F.floor(col % 3600 / 60), col % 60
    )
