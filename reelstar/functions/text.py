"""String aggregation, re-casing and term extraction built from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "

# A term is a maximal run of Unicode letters or decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"

# Words left out of the film term index.
STOP_WORDS: tuple[str, ...] = (
    "a", "an", "and", "at", "by", "for", "in", "is", "must", "of", "on", "the", "to", "who",
    "with",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_concat(col: str | Column, distinct: bool = False) -> Column:
    """Aggregate: the group's non-null values sorted in byte order and joined by ``", "``.

    A group whose values are all null gives null, never an empty string. Repeated values
    are kept unless ``distinct`` is set.
    """
    c = _col(col)
    values = F.collect_set(c) if distinct else F.collect_list(c)
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), LIST_SEPARATOR))


def capitalize_first(col: str | Column) -> Column:
    """First character upper-cased, every later character lower-cased.

    Only the very first character is raised, so ``MARY ANN`` becomes ``Mary ann``.
    """
    c = _col(col)
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))), F.lower(c.substr(F.lit(2), F.length(c))))


def terms(text: str | Column) -> Column:
    """Array of the lower-cased terms of a text, in order."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(f"({TERM_PATTERN})"), 1), F.lower)
