"""Names that one typing error turns into each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """A name in lower case, with single spaces inside and none around it."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\x20\x09-\x0D]+", " "))


def one_error_apart(names: DataFrame, name: str) -> DataFrame:
    """Pairs ``name_a`` < ``name_b`` of distinct names, one character added, left out, replaced or swapped with its neighbour.

    Two such names become equal when each loses at most one character.  So every
    name is filed under itself and under all it becomes without one character,
    and only names that meet there are compared.  There are far more spellings
    than the size of the names suggests, so no side of these joins is broadcast.
    """
    without_one = F.expr(f"transform(sequence(1, char_length({name})), i -> xxhash64(concat(substr({name}, 1, i - 1), substr({name}, i + 1))))")
    filed = names.select(name, F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(name)), without_one))).alias("spelling"))
    side = lambda x: filed.select("spelling", F.col(name).alias(x))
    met = side("name_a").join(side("name_b").hint("merge"), "spelling").where("name_a < name_b").select("name_a", "name_b").distinct()
    swapped = """
    char_length(name_a) = char_length(name_b) AND exists(sequence(1, char_length(name_a)), i ->
      concat(substr(name_a, 1, i - 1), substr(name_a, i + 1, 1), substr(name_a, i, 1), substr(name_a, i + 2)) = name_b)"""
    return met.where(F.expr(f"levenshtein(name_a, name_b, 1) = 1 OR ({swapped})"))
