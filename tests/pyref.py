"""Plain-Python statements of the text rules, used as brute-force checks of the Spark
expressions on whole stored tables."""

from __future__ import annotations

import re
import unicodedata


def clean(text: str) -> str:
    """The lower-cased text without bracketed asides, one character at a time.

    An aside runs from an opening bracket to the next closing one, if there is one. ASCII
    punctuation and symbols, decimal digits of any script and newlines become spaces.
    """
    text, out, at = text.lower(), [], 0
    while at < len(text):
        char = text[at]
        closing = text.find("]", at) if char == "[" else -1
        if closing >= 0:
            at = closing + 1
            continue
        kind = unicodedata.category(char)
        blank = kind == "Nd" or char == "\n" or (char.isascii() and kind[0] in "PS")
        out.append(" " if blank else char)
        at += 1
    return "".join(out)


def tokens(text: str | None) -> list[str]:
    return [] if text is None else clean(text).split()


def fits(v: int, bits: int) -> bool:
    return -(1 << (bits - 1)) <= v < (1 << (bits - 1))


def signed_digits(s: str) -> bool:
    return re.fullmatch(r"[+-]?[0-9]+", s) is not None


def lexicon_line(value: str):
    """(word, valence) when the line counts, else None."""
    f = value.split()
    if len(f) != 2 or not signed_digits(f[1]) or not fits(int(f[1]), 32):
        return None
    return f[0], int(f[1])


def pair_line(value: str):
    """(key, valence) for a valid ``key<TAB>integer`` line, else None."""
    parts = value.strip().split("\t")
    if len(parts) != 2:
        return None
    v = parts[1].strip()
    if not signed_digits(v) or not fits(int(v), 64):
        return None
    return parts[0], int(v)


def tuple_line(value: str):
    """(key, valence) of a line such as ``('Key', 3)``, else None."""
    bare = value.strip().lower().translate({ord(mark): None for mark in "()'"})
    key, comma, number = bare.partition(",")
    number = number.strip()
    if comma and signed_digits(number) and fits(int(number), 64):
        return key, int(number)
    return None


NON_CONTENT = re.compile(r"<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->", re.I | re.S)
OPENING_P = re.compile(r"<p(?:\s[^>]*)?>", re.I)
BLOCK_END = re.compile(r"</(?:p|div|article|section|body)\s*>.*", re.I | re.S)
ANY_TAG = re.compile(r"<[^>]*>")


def page_text(html: str | None) -> str | None:
    if html is None:
        return None
    pieces = OPENING_P.split(NON_CONTENT.sub("", html))[1:]
    text = " ".join(ANY_TAG.sub("", BLOCK_END.sub("", p)) for p in pieces)
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = text.replace(entity, char)
    return text
