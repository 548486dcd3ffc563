"""Change-detection hashes for slowly changing dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "|"


def record_hash(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the tracked values joined with ``|``.

    Integers hash as their decimal digits and text as stored. A null value is left out
    together with its separator; an empty string stays an empty field.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(col.cast(T.StringType()))
    return F.md5(F.concat_ws(SEPARATOR, *parts))
