"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

A line fails as
* navigation: separators between short items, such as ``Home | News | Contact``;
* boilerplate: a short line with one of the stock phrases of web pages;
* unfinished: fewer than eight words, and no mark that ends a sentence;
* noise: as many symbols as words.
Long lines without a closing mark stay, so that texts cut off in mid-sentence survive.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surplus_spark.llm.text import SPACES, free_name, id_and_text

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = tuple(".!?…:;。！？")
CLOSERS = "\"'”’»«)]*_ \t\r"
SEPARATORS = "|»›•·→"
# Stock phrases of web pages, in English, French, German and Spanish.
BOILERPLATE = (
    "all rights reserved", "cookie", "privacy policy", "terms of use", "terms of service", "enable javascript",
    "javascript is disabled", "subscribe to our newsletter", "sign up for", "log in", "click here", "read more",
    "share this", "follow us", "back to top", "skip to content", "lorem ipsum",
    "tous droits réservés", "politique de confidentialité", "conditions d'utilisation", "mentions légales", "activer javascript",
    "abonnez-vous à notre", "se connecter", "cliquez ici", "lire la suite", "partager cet article", "suivez-nous", "haut de page",
    "alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "impressum", "javascript aktivieren",
    "newsletter abonnieren", "jetzt anmelden", "hier klicken", "weiterlesen", "artikel teilen", "folgen sie uns", "nach oben",
    "todos los derechos reservados", "política de privacidad", "condiciones de uso", "aviso legal", "activar javascript",
    "suscríbete a nuestro", "iniciar sesión", "haz clic aquí", "leer más", "compartir este artículo", "síguenos", "volver arriba",
)
SHORT_LINE = 8
BOILERPLATE_LINE = 25
WINDOW = 5

RESULT = ("text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "lines_dropped long, share_kept double, base_failed boolean, kept boolean")


def count_of(text: str, characters: Iterable[str]) -> int:
    return sum(text.count(c) for c in characters)


def repeated_words(found: list[bytes]) -> int:
    """Words covered by five-word windows that occur twice or more, first occurrences included."""
    if len(found) <= WINDOW:
        return 0
    # Windows are compared by 64-bit hashes, eight bytes for each, so that very long texts fit into memory.
    word = np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)
    windows = np.zeros(len(found) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + word[i:i + len(windows)]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.sort(order[np.r_[same, False] | np.r_[False, same]])
    return int(np.minimum(np.diff(starts, append=len(found)), WINDOW).sum())


def repeated_lines(lines: list[str]) -> int:
    """Lines with a word that equal an earlier line."""
    worded = [line for line in lines if line.strip(SPACES)]
    return len(worded) - len(set(worded))


def line_fails(line: str) -> bool:
    """True for a line with words that breaks one of the rules above."""
    n = len(line.encode("utf-8", "surrogatepass").split())
    if n == 0:
        return False
    if (marks := count_of(line, SEPARATORS)) >= 2 and n < 6 * marks:
        return True
    if count_of(line, SYMBOLS) >= n:
        return True
    if n < BOILERPLATE_LINE and any(phrase in line.lower() for phrase in BOILERPLATE):
        return True
    return n < SHORT_LINE and not line.rstrip(CLOSERS).endswith(SENTENCE_ENDS)


def assess_text(text: str, least_kept: float) -> tuple:
    found = text.encode("utf-8", "surrogatepass").split()
    lines = text.split("\n")
    n, repeated = len(found), repeated_words(found)
    word_chars = len(text) - count_of(text, SPACES)
    good = [line for line in lines if not line_fails(line)]
    cleaned = "\n".join(good)
    share = (len(cleaned) - count_of(cleaned, SPACES)) / word_chars if word_chars else 0.0
    failed = n < 10 or 100 * repeated > 20 * n
    return (cleaned, n, word_chars, count_of(text, SYMBOLS), repeated_lines(lines), repeated, len(lines) - len(good),
            share, failed, not failed and share >= least_kept)


def assess(text: Column, least_kept: float = 0.5) -> Column:
    """A struct for each text: the cleaned text, its counts and whether to keep it.

    A document is kept if it has ten words or more, at most a fifth of its words
    lie in repeated five-word windows, and at least ``least_kept`` of its letters
    are left after the line rules.  Null texts count as empty and are not kept.
    """
    names = [field.split()[0] for field in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([assess_text(t, least_kept) for t in texts], columns=names)

    # Else a filter on the verdict is pushed below the columns, and every text is assessed again for each.
    return run.asNondeterministic()(F.coalesce(text, F.lit("")))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and all fields of :func:`assess`, one row per row of ``docs``."""
    judged = id_and_text(docs, id_col, text_col).select("doc_id", assess(F.col("text")).alias("found"))
    return judged.select("doc_id", "found.*")


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their text cleaned; all other columns are unchanged."""
    found = free_name(docs, "quality")
    judged = docs.withColumn(found, assess(F.col(text_col))).where(F.col(found)["kept"])
    return judged.withColumn(text_col, F.col(found)["text"]).drop(found)
