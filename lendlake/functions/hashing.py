"""Row digests used to detect changed dimension rows.

The default digest is unambiguous: each field is written as ``N`` when NULL,
otherwise as its character count, ``:`` and its text, and the pieces are
joined with no separator before SHA-256.  ``("ab", "c")`` and ``("a", "bc")``
therefore differ, and so do ``("x", NULL)`` and ``(NULL, "x")``.

The legacy digest joins the non-null texts with no separator; it is kept to
compare against history written by the older loader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def field_text(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """Text of a field as hashed: dates as yyyy-MM-dd, decimals in plain form."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def row_hash(cols: Sequence[Column | str], types: Sequence[T.DataType | None] | None = None) -> Column:
    """Length-prefixed SHA-256 hex digest of ``cols`` in order."""
    types = types or [None] * len(cols)
    pieces = []
    for c, t in zip(cols, types):
        text = field_text(c, t)
        pieces.append(F.when(text.isNull(), F.lit("N"))
                      .otherwise(F.concat(F.char_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*pieces), 256)


def legacy_row_hash(cols: Sequence[Column | str], types: Sequence[T.DataType | None] | None = None) -> Column:
    """SHA-256 hex of the non-null field texts joined with no separator."""
    types = types or [None] * len(cols)
    return F.sha2(F.concat_ws("", *[field_text(c, t) for c, t in zip(cols, types)]), 256)
