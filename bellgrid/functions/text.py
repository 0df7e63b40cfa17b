"""Text expressions: trimming, ASCII-only case changes, and comparison ignoring case and accents.

All helpers return Spark Columns built from built-in functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped at both ends of request text: space, tab, LF, CR, NUL, vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"

# Collation used for keys, equality and sorting: ignores case, accents and trailing spaces.
COLLATION = "UNICODE_CI_AI_RTRIM"


def trim_text(col: Column) -> Column:
    """Strip the six blank characters above from both ends (Spark's ``trim`` strips spaces only)."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def ascii_upper(col: Column) -> Column:
    """Upper-case ASCII letters only; accented letters such as 'é' stay as they are."""
    return F.translate(col, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def upper_first(col: Column) -> Column:
    """Raise the first character only, if it is an ASCII letter (``initcap`` would raise every word)."""
    return F.concat(ascii_upper(F.substr(col, F.lit(1), F.lit(1))), F.substr(col, F.lit(2)))


def collated(col: Column) -> Column:
    """The column under the case-, accent- and trailing-space-insensitive collation."""
    return F.collate(col, COLLATION)


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics mapped to their base letter, built from Unicode decomposition.

    Combining marks follow without a counterpart, so a letter written as base and mark becomes its base.
    """
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src + [chr(code) for code in range(0x0300, 0x0370)]), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def fold(col: Column) -> Column:
    """Lower case without accents, one output character per letter (so ``_`` in a pattern matches one)."""
    return F.lower(F.translate(col, ACCENTED, UNACCENTED))


def like_contains(col: Column, pattern: Column) -> Column:
    """SQL LIKE ``%pattern%`` ignoring case and accents; '%' and '_' in the pattern stay wildcards.

    A backslash in the pattern is matched literally.
    """
    escaped = F.replace(fold(pattern), F.lit("\\"), F.lit("\\\\"))
    return F.like(fold(col), F.concat(F.lit("%"), escaped, F.lit("%")))
