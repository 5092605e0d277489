"""Paragraph text of raw HTML, as column expressions.

Stored pages are often broken (unclosed ``<p>``, ``</p>`` inside scripts), so instead of a
tree parser the text is cut with five regular-expression steps that run in the JVM:

1. delete script and style elements and comments (shortest match, any case, across lines);
2. split at every opening ``p`` tag and drop the piece before the first;
3. cut each piece at its first closing ``p``, ``div``, ``article``, ``section`` or ``body`` tag;
4. delete every remaining tag;
5. join the pieces with one space and decode ``&lt;``, ``&gt;``, ``&quot;`` and, last, ``&amp;``.

A new ``<p>`` therefore closes the previous paragraph, and each paragraph appears once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_CONTENT = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->"
OPENING_P = r"(?i)<p(?:\s[^>]*)?>"
BLOCK_END = r"(?is)</(?:p|div|article|section|body)\s*>.*"
ANY_TAG = r"<[^>]*>"

# The entities decoded, in order; '&amp;' goes last so '&amp;lt;' stays '&lt;'.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")]


def paragraph_text(html: Column | str) -> Column:
    """Paragraph text of an HTML body; null for null, '' when there is no paragraph."""
    c = F.col(html) if isinstance(html, str) else html
    pieces = F.split(F.regexp_replace(c, NON_CONTENT, ""), OPENING_P, -1)
    paragraphs = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    texts = F.transform(
        paragraphs,
        lambda p: F.regexp_replace(F.regexp_replace(p, BLOCK_END, ""), ANY_TAG, ""),
    )
    text = F.array_join(texts, " ")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text
