"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiframe.defaults import NULL_TOKENS

# Surrounding white space in the Unicode sense (spaces, tabs, newlines,
# no-break spaces, ...) plus the ASCII separators 0x1c-0x1f, which common
# string strip functions also remove.
_EDGE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b)))
               + "\u2028\u2029\u202f\u205f\u3000")


def strip_unicode(col: Column) -> Column:
    """Remove surrounding Unicode white space; NULL stays NULL."""
    return F.btrim(col, F.lit(_EDGE_SPACE))


def normalize_key(col: Column) -> Column:
    """Canonical location key: surrounding white space removed, lower-cased."""
    return F.lower(strip_unicode(col))


def null_tokens_to_null(col: Column, tokens=NULL_TOKENS) -> Column:
    """Map text equal to one of the missing-value tokens (exact match) to NULL."""
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)
