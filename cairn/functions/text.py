"""Text column expressions: normalisation for sequence models, words, redaction.

Everything here is a built-in expression (``translate``, ``regexp_*``,
higher-order array functions), so it runs inside whole-stage code generation
with no Python per row.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """``translate`` arguments that strip accents the way NFD-then-drop-marks does.

    Built by rule from the Unicode database: every character whose canonical
    decomposition minus non-spacing marks (category Mn) is a single other
    character maps to it; every character that decomposes to marks only (the
    marks themselves) is deleted.  Characters decomposing to several base
    characters (Hangul syllables) are left alone: none of them contains an
    ASCII character, so later steps treat both forms alike.
    """
    src, dst, drop = [], [], []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        stripped = "".join(c for c in unicodedata.normalize("NFD", ch)
                           if unicodedata.category(c) != "Mn")
        if stripped == ch:
            continue
        if stripped == "":
            drop.append(ch)
        elif len(stripped) == 1:
            src.append(ch)
            dst.append(stripped)
    # translate deletes the characters of ``from`` that have no counterpart in ``to``.
    return "".join(src) + "".join(drop), "".join(dst)


def strip_accents(col: Column) -> Column:
    src, dst = accent_table()
    return F.translate(col, src, dst)


# Marks that the sequence-model normaliser keeps as separate tokens.
SENTENCE_MARKS = "?.!,¿"


def normalize_text(col: Column, start: str = "<start>", end: str = "<end>") -> Column:
    """Lower case, no accents, spaced ``? . ! , ¿``, other characters to single spaces,
    with start and end tokens.  Null stays null.

    Spacing the marks and then turning every other run of characters into one
    space leaves exactly the runs of ASCII letters and the single marks,
    separated by single spaces; so the text is built by extracting those
    tokens in one regular-expression pass and joining them with spaces.
    """
    lowered = strip_accents(F.lower(col))
    tokens = F.regexp_extract_all(lowered, F.lit(r"[a-zA-Z]+|[?.!,¿]"), 0)
    core = F.array_join(tokens, " ")
    return F.when(col.isNotNull(), F.concat(F.lit(start + " "), core, F.lit(" " + end)))


# A word: a maximal run of Unicode word characters and ASCII apostrophes.
WORD_PATTERN = r"(?U)[\w']+"


def words(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)


# E-mail addresses as found by the redactor.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Digits in groups with one space or hyphen between them, 13 digits or more in all.
DIGITS_PATTERN = r"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?:[ -][0-9]++)*+"


def _mask_cards(run: Column) -> Column:
    """The digit groups of ``run`` with the cards among them masked, and how many there are.

    A card is one or more whole groups, 13 to 19 digits in all, that pass the
    Luhn check.  Of overlapping ones the first counts, of those the longest.
    """
    # As fields of a one-row array both are computed once, not for each group.
    parts = F.struct(F.regexp_extract_all(run, F.lit("[0-9]+"), 0).alias("groups"),
                     F.split(run, "[0-9]+", -1).alias("marks"))
    return F.get(F.transform(F.array(parts), lambda p: _mask_groups(p["groups"], p["marks"])), F.lit(0))


def _mask_groups(groups: Column, marks: Column) -> Column:
    def card_end(i: Column) -> Column:
        ends = F.transform(F.sequence(F.least(i + 19, F.size(groups)), i + 1, F.lit(-1)), lambda j: F.struct(
            j.alias("end"), F.array_join(F.slice(groups, i + 1, j - i), "").alias("digits")))
        fits = F.filter(ends, lambda e: F.length(e["digits"]).between(13, 19) & F.call_function("luhn_check", e["digits"]))
        return F.get(fits, F.lit(0))["end"]

    found = F.transform(groups, lambda g, i: F.struct(
        i.alias("at"), F.concat(F.get(marks, i), g).alias("plain"),
        F.concat(F.get(marks, i), F.lit("[CARD]")).alias("masked"), card_end(i).alias("end")))
    start = F.struct(F.lit(0).alias("free"), F.lit("").alias("text"), F.lit(0).alias("n"))
    return F.aggregate(found, start, lambda a, g: F.when(g["at"] < a["free"], a).when(g["end"].isNull(), F.struct(
        a["free"].alias("free"), F.concat(a["text"], g["plain"]).alias("text"), a["n"].alias("n"))).otherwise(F.struct(
            g["end"].alias("free"), F.concat(a["text"], g["masked"]).alias("text"), (a["n"] + 1).alias("n"))))


def redact(col: Column) -> tuple[Column, Column, Column]:
    """(redacted text, e-mail count, card count).

    E-mails are replaced first.  A card number may stand beside other numbers,
    such as a date or a security code, and is found all the same.  The text is
    rebuilt from the pieces between runs of digits, so replacement and counting
    see exactly the same matches.
    """
    n_email = F.regexp_count(col, F.lit(EMAIL_PATTERN))
    no_email = F.regexp_replace(col, EMAIL_PATTERN, "[EMAIL]")
    runs = F.transform(F.regexp_extract_all(no_email, F.lit(DIGITS_PATTERN), 0), _mask_cards)
    body = F.array_join(F.zip_with(F.split(no_email, DIGITS_PATTERN, -1), runs,
                                   lambda piece, run: F.concat(piece, F.coalesce(run["text"], F.lit("")))), "")
    any_run = no_email.rlike(DIGITS_PATTERN)
    n_card = F.aggregate(runs, F.lit(0), lambda n, run: n + run["n"])
    return (F.when(any_run, body).otherwise(no_email), F.coalesce(n_email, F.lit(0)).cast("int"),
            F.when(any_run, n_card).otherwise(0).cast("int"))
