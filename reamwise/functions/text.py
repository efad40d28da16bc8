"""Text normalisation.

Unicode NFC is the one step Spark has no built-in for, so it runs in an
Arrow-batched pandas UDF; everything else (case, white space, punctuation,
word splitting) stays in JVM regular expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java regex: (?U) makes \s and \w Unicode-aware, so tabs, no-break spaces
# and other separators all count as white space.
WHITESPACE_RUN = r"(?U)\s+"
# Any character outside ASCII.
NOT_ASCII = r"[^\x00-\x7F]"
# Unicode punctuation (general category P*).
PUNCTUATION = r"\p{P}"
# A word: a maximal run of Unicode letters, digits and apostrophes.
WORD = r"[\p{L}\p{N}']+"


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


nfc_udf = F.pandas_udf(_nfc_series, StringType())


def nfc(col: Column | str) -> Column:
    """Unicode NFC form of a string column (NULL stays NULL).

    ASCII texts are in that form already, so only the others go through Python.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.coalesce(nfc_udf(F.when(text.rlike(NOT_ASCII), text)), text)


def collapse_whitespace(col: Column) -> Column:
    """Trim and replace every run of white space (tabs included) by one space."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def clean_name(col: Column | str) -> Column:
    """Display form of a name: NFC, trimmed, inner white space collapsed; case kept."""
    return collapse_whitespace(nfc(col))


def name_key(clean: Column) -> Column:
    """Matching key of a cleaned name: lower case, punctuation removed, spaces collapsed.

    Two names with the same key differ only in case, spacing, punctuation or
    accent composition.
    """
    return collapse_whitespace(F.regexp_replace(F.lower(clean), PUNCTUATION, ""))


def normalised_words(col: Column | str) -> Column:
    """Array of the words of a text after NFC and lower-casing."""
    text = F.lower(nfc(col))
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), 1)


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
