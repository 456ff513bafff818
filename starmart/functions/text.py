"""Expressions for text."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.tables import NOT_PROVIDED

# The empty string and every case variant of "nan". Listing them avoids lowercasing long messages.
_MISSING_TEXTS = ("", *("".join(letters) for letters in product("nN", "aA", "nN")))

# Portuguese accented letters and their unaccented equivalents.
_ACCENTED = "áàâãçéêíóôõúü"
_PLAIN = "aaaaceeiooouu"


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_missing_text(column: str) -> Column:
    """Return true if the text is null, or is empty or ``nan`` (case-insensitive) after trimming.

    Only U+0020 is trimmed: tabs and non-breaking spaces are treated as customer input.
    """
    return F.expr(
        f"{column} IS NULL OR trim({column}) IN ({', '.join(map(sql_text, _MISSING_TEXTS))})"
    )


def is_provided(column: str) -> Column:
    """Return whether cleaned review text is customer input rather than the placeholder. Nulls propagate."""
    return F.expr(f"{column} != {sql_text(NOT_PROVIDED)}")


def extract_terms(column: str) -> Column:
    """Tokenize the text into lowercase sequences of letters and combining marks, preserving order."""
    return F.expr(rf"regexp_extract_all(lower({column}), r'[\p{{L}}\p{{M}}]+', 0)")


def extract_unaccented_terms(column: str) -> Column:
    """Strip Portuguese accents, both precomposed and combining, then tokenize with ``extract_terms``."""
    return extract_terms(
        rf"translate(regexp_replace(lower({column}), r'\p{{M}}', ''), '{_ACCENTED}', '{_PLAIN}')"
    )
