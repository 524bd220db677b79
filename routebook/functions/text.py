"""Missing-value handling and normalization of manually entered text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from routebook.functions.columns import ColumnOrName, column

# Strings that represent missing values in exports. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def known_text(text: ColumnOrName) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return F.when(~column(text).isin(*MISSING_MARKERS), column(text))


def clean_reason(reason: ColumnOrName) -> Column:
    """Lowercase a reason and normalize its whitespace, or return null if it is missing or blank."""
    normalized = F.lower(F.trim(F.regexp_replace(reason, r"[ \t\r\n]+", " ")))
    return F.when(known_text(reason).rlike(r"[^ \t\r\n]"), normalized)


def loose_code(code: ColumnOrName) -> Column:
    """Normalize a code by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(code), string.ascii_uppercase, string.ascii_lowercase)
