"""Id extraction and text helpers as Spark column expressions.

Java regular expressions differ from Python's in a few defaults, so the
patterns spell out what they mean: ``[0-9]`` for ASCII digits, ``WS`` for the
full Unicode white-space set, and ``BEFORE`` and ``AFTER`` for a word's edges, where a letter or
digit of any script, or underscore, is part of a word. Java's own ``\\b`` means
that only in some versions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: Java's \s plus every Unicode
# separator, NEL and the four ASCII information separators.
WS = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"
NON_WS = r"[^\s\p{Z}\x{85}\x{1C}-\x{1F}]"

WORD = r"[\p{L}\p{Nd}_]"
# Before the first, or after the last, character of a word. The id patterns below look back only after
# they have found their first word, which is much faster than looking back at every character.
BEFORE, AFTER = rf"(?<!{WORD})", rf"(?!{WORD})"


def invoice_id_pattern(digits: int = 8) -> str:
    """Primary invoice spelling: INV, optional hyphen, exactly ``digits`` digits."""
    return rf"(?i)INV(?<!{WORD}INV)-?([0-9]{{{digits}}}){AFTER}"


def invoice_word_pattern(digits: int = 8) -> str:
    """Fallback spelling: the word invoice, white space, ``digits`` digits."""
    return rf"(?i)invoice(?<!{WORD}invoice){WS}+([0-9]{{{digits}}}){AFTER}"


def po_pattern(digits: int = 8) -> str:
    """Purchase-order number: upper-case PO, hyphen, ``digits`` digits, unanchored."""
    return rf"PO-[0-9]{{{digits}}}"


def _extract(text: Column, pattern: str, group: int) -> Column:
    # regexp_extract yields '' on a miss; a null input stays null.
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def invoice_ref(text: Column, digits: int = 8) -> Column:
    """Normalised invoice id named by ``text`` (``INV-`` + digits) or null.

    The INV spelling wins wherever it occurs; the ``invoice <digits>`` spelling
    is used only when the text has no INV spelling at all.
    """
    digits_found = F.coalesce(
        _extract(text, invoice_id_pattern(digits), 1),
        _extract(text, invoice_word_pattern(digits), 1),
    )
    return F.concat(F.lit("INV-"), digits_found)


def invoice_ref_form(text: Column, digits: int = 8) -> Column:
    """Which spelling :func:`invoice_ref` used: dashed, undashed, word, or null."""
    primary = rf"(?i){BEFORE}INV(-?)[0-9]{{{digits}}}{AFTER}"
    found_primary = F.regexp_extract(text, primary, 0) != ""
    hyphen = F.regexp_extract(text, primary, 1) == "-"
    found_word = F.regexp_extract(text, invoice_word_pattern(digits), 0) != ""
    return (
        F.when(found_primary & hyphen, "dashed")
        .when(found_primary, "undashed")
        .when(found_word, "word")
    )


def po_ref(text: Column, digits: int = 8) -> Column:
    """First purchase-order number in ``text`` or null. Case matters."""
    return _extract(text, po_pattern(digits), 0)


def first_token(text: Column) -> Column:
    """Lower-cased first run of non-white-space characters, null when there is none."""
    return F.lower(_extract(text, NON_WS + "+", 0))


def is_different(a: Column, b: Column) -> Column:
    """True unless both values are non-null and equal (two nulls differ)."""
    return ~F.coalesce(a == b, F.lit(False))


def null_safe_true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def spread_null_key(key: Column, salt: Column) -> Column:
    """Join key that turns nulls into distinct never-matching values.

    Outer joins keep null-keyed rows, and all of them hash to one partition.
    Replacing a null with a value no real key can take (it starts with a NUL
    character) spreads those rows over all partitions without changing the
    join result.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt.cast("string")))


def plain_name(name: Column) -> Column:
    """``name`` in lower case without leading, trailing or repeated spaces; empty if blank."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))
