"""Text column expressions: cleaning, tokenising and whitespace handling.

All patterns are Java regular expressions evaluated inside the JVM, so they stay in
whole-stage code generation. Lower-casing uses Spark's ``lower``, which applies the full
Unicode mapping (``İ`` becomes ``i`` plus U+0307, a final capital sigma becomes ``ς``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() sees it: Unicode space separators (U+00A0 included),
# U+2028, U+2029, tab to carriage return, U+001C to U+001F and U+0085.
WHITESPACE_CLASS = r"\p{Z}\t-\r\x1c-\x1f\x85"

# A bracketed aside: the shortest span from '[' to the next ']'.
BRACKET_SPAN = r"\[[^\]]*\]"

# Characters blanked before splitting: the 32 ASCII punctuation marks (Java's POSIX
# \p{Punct} is ASCII-only), every Unicode decimal digit and the newline.
BLANKED_CLASS = r"[\p{Punct}\p{Nd}\n]"

# A token: a run of characters that are neither blanked nor whitespace.
TOKEN = r"[^\p{Punct}\p{Nd}" + WHITESPACE_CLASS + r"]+"

# A field of a whitespace-separated record.
FIELD = r"[^" + WHITESPACE_CLASS + r"]+"

NON_WHITESPACE = r"[^" + WHITESPACE_CLASS + r"]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Lower-case, delete bracketed asides, then blank punctuation, digits and newlines.

    Each blanked character becomes exactly one space; nothing is trimmed or collapsed.
    """
    lowered = F.lower(_col(c))
    no_asides = F.regexp_replace(lowered, BRACKET_SPAN, "")
    return F.regexp_replace(no_asides, BLANKED_CLASS, " ")


def tokens(c: Column | str) -> Column:
    """Word tokens of a text: the whitespace-separated pieces of its cleaned form.

    Returns ``array<string>``; a null text gives a null array (so no rows on explode).
    """
    no_asides = F.regexp_replace(F.lower(_col(c)), BRACKET_SPAN, "")
    return F.regexp_extract_all(no_asides, F.lit(TOKEN), 0)


def fields(c: Column | str) -> Column:
    """The whitespace-separated fields of a text, ignoring outer whitespace."""
    return F.regexp_extract_all(_col(c), F.lit(FIELD), 0)


def strip_whitespace(c: Column | str) -> Column:
    """Remove outer Unicode whitespace (carriage returns included)."""
    return F.regexp_replace(_col(c), r"^[" + WHITESPACE_CLASS + r"]+|[" + WHITESPACE_CLASS + r"]+$", "")


def has_text(c: Column | str) -> Column:
    """True when the text has at least one non-whitespace character; false for null."""
    return F.coalesce(_col(c).rlike(NON_WHITESPACE), F.lit(False))


def first_tokens_joined(c: Column | str, n: int) -> Column:
    """The first ``n`` tokens of a text joined by single spaces."""
    return F.array_join(F.slice(tokens(c), 1, n), " ")
