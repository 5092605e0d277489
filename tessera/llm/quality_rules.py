"""Rule-based cleaning: drop bad lines first, then documents that lose too much or repeat themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
NOTICE_WORDS = 12
#: Notices that pages carry around their text, as patterns on a lower-cased line of few words.
BOILERPLATE = (
    # any language
    "^(copyright|©|\\(c\\)) ?(©|\\(c\\))? ?\\d{4}",
    "^lorem ipsum",
    # English
    "^(home|menu|login|sign in|subscribe|share this|read more|next page|previous page|back to top)$",
    "^all rights reserved",
    "(accept|uses?|about) cookies",
    "(terms of (use|service)|privacy policy)$",
    "enable javascript",
    # German
    "^(startseite|menü|anmelden|einloggen|abonnieren|weiterlesen|nächste seite|vorherige seite|nach oben)$",
    "^alle rechte vorbehalten",
    "verwende[nt] cookies|cookies (akzeptieren|zulassen|ablehnen)",
    "(nutzungsbedingungen|datenschutzerklärung|impressum)$",
    "javascript (aktivieren|einschalten)",
    # French
    "^(accueil|connexion|se connecter|s'abonner|lire la suite|page suivante|page précédente|haut de page)$",
    "^tous droits réservés",
    "(accepter les|utilise des|utilisons des) cookies",
    "(conditions d'utilisation|politique de confidentialité|mentions légales)$",
    "activer javascript",
    # Spanish
    "^(inicio|menú|iniciar sesión|suscribirse|leer más|página siguiente|página anterior|volver arriba)$",
    "^todos los derechos reservados",
    "(aceptar|utiliza|utilizamos|usamos) cookies",
    "(condiciones de uso|política de privacidad|aviso legal)$",
    "(activar|habilitar) javascript",
)


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def bad_line(line: Column) -> Column:
    """Whether a line breaks a punctuation, navigation or boilerplate rule. Blank lines pass."""
    words = words_of(line)
    n = F.size(words)
    bars = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    marks = F.size(F.filter(words, lambda w: w.rlike("[#*$%&<>]$|[!?]{2,}$")))
    repeats = (n >= 10) & (F.size(F.array_distinct(words)) * 4 < n)
    marked = line.rlike("[#*$%&<>]|[!?]{2}") & (marks * 4 > n)
    notices = (n <= NOTICE_WORDS) & F.lower(F.btrim(line, F.lit(SPACE))).rlike("|".join(f"({p})" for p in BOILERPLATE))
    return (n > 0) & (((bars >= 2) & (bars * 5 >= n)) | marked | repeats | notices)


def text_statistics(docs: DataFrame, text_col: str = "text", window: int = 8) -> DataFrame:
    """``docs`` with counts over the whole text.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` characters of
    ``#*$%&|<>``, ``n_dup_lines`` non-blank lines equal to an earlier one, and
    ``n_repeat_words`` the words inside runs of ``window`` words that occur at least twice.
    A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    d = docs.withColumn("__words", words_of(text)).withColumn("__lines", lines)
    starts = F.when(F.size("__words") >= window, F.sequence(F.lit(1), F.size("__words") - (window - 1)))
    d = d.withColumn("__runs", F.transform(starts, lambda i: F.xxhash64(F.slice("__words", i, window))))

    # Runs in order of their hash stand beside their copies; only texts with copies are sorted.
    ordered = F.array_sort(F.transform("__runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    d = d.withColumn("__runs", F.when(F.size(F.array_distinct("__runs")) < F.size("__runs"), ordered))
    runs, last = F.col("__runs"), F.size("__runs") - 1

    def copied(r: Column, k: Column) -> Column:
        before = F.get(runs, k - 1)["h"] == r["h"]
        return F.coalesce(before, F.lit(False)) | F.coalesce((k < last) & (F.get(runs, k + 1)["h"] == r["h"]), F.lit(False))

    d = d.withColumn("__at", F.array_sort(F.transform(F.filter(runs, copied), lambda r: r["i"])))
    covered = F.transform("__at", lambda i, k: F.least(F.lit(window), F.coalesce(F.get(F.col("__at"), k + 1) - i, F.lit(window))))
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)
    return d.select(
        *docs.columns,
        F.size("__words").cast("long").alias("n_words"),
        total(F.transform("__words", lambda w: F.length(w))).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(total(covered), F.lit(0).cast("long")).alias("n_repeat_words"),
    )


def apply_quality_rules(docs: DataFrame, text_col: str = "text", min_words: int = 20, max_repeated: int = 30, max_lost: int = 30) -> DataFrame:
    """``docs`` with ``clean_text``, the statistics of ``text_statistics``, ``base_failed`` and ``kept``.

    Lines that break a rule are removed first; ``clean_text`` holds the rest unchanged. A
    document fails at once with under ``min_words`` words or with more than ``max_repeated``
    hundredths of its words in repeated runs; it is also rejected when the removed lines hold
    more than ``max_lost`` hundredths of its characters.

    A null text stays null and fails for want of words. Each row is judged alone, so repeated
    rows and null columns change nothing for others. The columns added here replace any of the
    same name; an empty table gives an empty result.
    """
    added = ("clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    docs = docs.drop(*(c for c in added if c != text_col))
    good = F.filter(F.split(text_col, "\n"), lambda x: ~bad_line(x))
    d = text_statistics(docs.withColumn("clean_text", F.array_join(good, "\n")), text_col)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    lost = 100 * F.length("clean_text") < (100 - max_lost) * F.length(text_col)
    # Always true. Without it a filter on the verdict would repeat the statistics' expressions for every word.
    once = F.monotonically_increasing_id() >= 0
    return d.withColumns({"base_failed": failed & once, "kept": ~failed & ~F.coalesce(lost, F.lit(True)) & once})


def keep_clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with the columns of ``docs`` and their bad lines removed."""
    own = F.struct(*docs.columns).alias("__row")
    judged = apply_quality_rules(docs.select(own, F.col(text_col).alias("__text")), "__text").filter("kept")
    return judged.select(*(F.col("clean_text" if c == text_col else f"__row.`{c}`").alias(c) for c in docs.columns))
