"""Text expressions: keyword flags, list joins and delimited-number parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a review comment as negative; matched as plain substrings of
# the lower-cased comment ("nothing" matches "not", "disappointed" matches none).
NEGATIVE_WORDS = ("not", "bad", "poor", "terrible", "awful", "worst", "disappointing", "waste", "useless")


def keyword_flag(text: Column, words: Sequence[str] = NEGATIVE_WORDS) -> Column:
    """True when lower-cased ``text`` contains any of ``words``; NULL text gives False."""
    lowered = F.lower(text)
    hit = None
    for w in words:
        cond = lowered.contains(w)
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(hit, F.lit(False))


def join_list(items: Column, sep: str = ", ") -> Column:
    """List elements joined by ``sep``; an empty or missing list gives ''."""
    return F.coalesce(F.array_join(items, sep), F.lit(""))


def number_list_stats(text: Column, sep: str = ",") -> tuple[Column, Column]:
    """Count and mean of the parts of ``text`` that parse as numbers after trimming.

    Empty or NULL text, or text without a number, gives (0, 0).
    """
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), sep), lambda p: F.trim(p).try_cast("double"))
    numbers = F.filter(parts, lambda x: x.isNotNull() & ~F.isnan(x))
    count = F.size(numbers)
    total = F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
    mean = F.when(count > 0, total / count).otherwise(F.lit(0.0))
    return count.cast("int"), mean


def token_count(text: Column, sep: str = ",") -> Column:
    """Number of ``sep``-separated parts; NULL or '' counts as one part."""
    return F.size(F.split(F.coalesce(text, F.lit("")), sep)).cast("int")


def text_length(text: Column) -> Column:
    """Characters in ``text``; NULL gives 0."""
    return F.length(F.coalesce(text, F.lit(""))).cast("int")
