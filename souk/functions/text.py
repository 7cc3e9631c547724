"""Text normalization helpers.

Unicode normalization (NFC/NFKC) has no built-in Spark expression, so it runs
as an Arrow-batched pandas UDF; everything else is built-in.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from souk.functions.columns import col, norm_space


@pandas_udf(StringType())
def _compose(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


def nfc(c: str | Column) -> Column:
    """Unicode form NFC. Characters before U+0300 keep their form, so texts of these alone do not go through Python."""
    c = col(c)
    other = c.rlike(r"[^\x{0}-\x{2FF}]")
    return F.when(other, _compose(F.when(other, c))).otherwise(c)


@pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFKC")


def norm_text(c: str | Column) -> Column:
    """NFC, lower-cased, white-space runs collapsed to one space, trimmed."""
    return norm_space(F.lower(nfc(col(c))))


# A word is a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(c: str | Column) -> Column:
    """Array of the words of a normalized text, in order."""
    return F.regexp_extract_all(col(c), F.lit(WORD_PATTERN), 0)


# Personal data patterns: an email address and a '+'-prefixed phone number.
EMAIL_PATTERN = r"[\p{L}\p{M}\p{Nd}._%+\-]+@(?:[\p{L}\p{M}\p{Nd}\-]+\.)+\p{L}{2,}"
PHONE_PATTERN = r"\+(?:[ \-]*[0-9]){8,15}(?![ \-]*[0-9])"
