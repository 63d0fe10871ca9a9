"""Text clean-up expressions that stay inside the JVM.

Spark's ``trim`` removes only the ASCII blank and has no accent folding, so
these helpers build the equivalent from built-in regular expressions and
``translate``; none of them needs a Python UDF.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions in Unicode mode: \s is any Unicode white space.
_OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"
_WHITE_SPACE_RUN = r"(?U)\S+"
_COMBINING_MARKS = r"\p{M}+"


def trim_ws(col: Column) -> Column:
    """Remove outer Unicode white space (tabs, no-break spaces, ...).

    Text with a printable ASCII character at both ends has none, and skips the regular expression.
    """
    bare = F.ascii(col).between(33, 126) & F.ascii(F.substring(col, -1, 1)).between(33, 126)
    return F.when(bare, col).otherwise(F.regexp_replace(col, _OUTER_WHITE_SPACE, ""))


def tokens(col: Column) -> Column:
    """Maximal runs of non-white-space characters, as an array."""
    return F.regexp_extract_all(col, F.lit(_WHITE_SPACE_RUN), 0)


def blank_to_null(col: Column) -> Column:
    """Null for values that are empty once outer white space is removed."""
    trimmed = trim_ws(col)
    return F.when(trimmed != "", trimmed)


@lru_cache(maxsize=1)
def _accent_folding() -> tuple[str, str]:
    """Precomposed characters and the base letter left by canonical decomposition.

    Generated from the Unicode database: every Basic Multilingual Plane
    character whose NFD form, with combining marks removed, is a single other
    character maps to that character.
    """
    source, target = [], []
    for code_point in range(0x00C0, 0x10000):
        if 0xD800 <= code_point <= 0xDFFF:
            continue
        char = chr(code_point)
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(c for c in decomposed
                       if not unicodedata.category(c).startswith("M"))
        if base != char and len(base) == 1:
            source.append(char)
            target.append(base)
    return "".join(source), "".join(target)


_ASCII_ONLY = r"^[\x00-\x7F]*\z"


def strip_accents(col: Column) -> Column:
    """Canonical decomposition with combining marks removed ('NÃO' -> 'NAO').

    Plain ASCII text has nothing to fold and is passed through unchanged,
    which skips the per-character translation for most values.
    """
    source, target = _accent_folding()
    folded = F.regexp_replace(F.translate(col, source, target), _COMBINING_MARKS, "")
    return F.when(col.rlike(_ASCII_ONLY), col).otherwise(folded)


def normalise_status(col: Column) -> Column:
    """Flight status text compared loosely: trimmed, upper case, no accents."""
    return strip_accents(F.upper(trim_ws(col)))
