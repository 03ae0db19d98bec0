"""Text normalisation that Spark has no built-in for.

Unicode NFC normalisation runs in an Arrow-batched pandas UDF.  Callers apply
it to distinct values (for example one row per raw city name after a
pre-aggregation), never on the hot path of every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def digits_only(col: Column) -> Column:
    return F.regexp_replace(col, r"[^0-9]", "")


def clean_ssn(col: Column) -> Column:
    """National id with spaces and dashes removed."""
    return F.regexp_replace(col, r"[ \-]", "")


def clean_phone(col: Column) -> Column:
    """Digits only, a leading country code 84 replaced by 0; NULL when fewer
    than nine digits remain."""
    d = digits_only(col)
    d = F.regexp_replace(d, "^84", "0")
    return F.when(F.length(d) >= 9, d)


def clean_email(col: Column) -> Column:
    return F.lower(F.trim(col))
