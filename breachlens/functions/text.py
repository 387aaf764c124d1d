"""Text normalisation of category values.

Category values arrive with outer whitespace of many kinds and in composed
or decomposed Unicode.  Stripping uses the full set of code points that
count as whitespace for Python's ``str.strip``; Spark's ``trim`` removes only
the ASCII space.  NFC normalisation and full case folding call ICU, which
ships with Spark, through ``reflect``, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points stripped from both ends of a category value: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing whitespace; case and inner spaces stay."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def nfc(c) -> Column:
    """Unicode NFC form of a string; ASCII strings are returned as they are."""
    col = _col(c)
    return F.when(
        col.rlike("[^\\x00-\\x7F]"),
        F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False)),
    ).otherwise(col)


def casefold(c) -> Column:
    """Full Unicode case folding (``Straße`` and ``STRASSE`` fold alike)."""
    col = _col(c)
    return F.when(
        col.rlike("[^\\x00-\\x7F]"),
        F.reflect(F.lit("com.ibm.icu.lang.UCharacter"), F.lit("foldCase"), col, F.lit(True)),
    ).otherwise(F.lower(col))


def strip_category(c) -> Column:
    """The cleaned form of a category: stripped, then NFC."""
    return nfc(strip_whitespace(c))


def canonical_key(c) -> Column:
    """Key under which spellings of one category value meet: stripped, NFC, case-folded."""
    return casefold(nfc(strip_whitespace(c)))
