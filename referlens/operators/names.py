"""Referrer names that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(name: Column) -> Column:
    """Hashes of the name and of all that is left when one of its characters is removed."""
    def without(i: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))

    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name) + 1), without))


def _swapped(a: Column, b: Column) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""
    def swap(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                        F.substring(a, i + 2, F.length(a))) == b

    return (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swap)


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of different ``names`` (``key``, ``name``, ``count``) whose keys are one edit apart.

    One edit inserts, removes or replaces a character, or swaps two neighbours.
    Names one edit apart share what is left after one character is removed from
    each (or from the longer), so they are joined on these remainders and then
    compared exactly. The name with the higher count is likely the right one;
    ties go to the lower name.
    """
    keyed = names.select("key", F.struct("name", "count").alias("who"), F.explode(_shortened(F.col("key"))).alias("part"))
    a, b = keyed.alias("a"), keyed.alias("b")
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.key") < F.col("b.key"))).select(
        *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("key", "who"))).distinct()
    near = (F.levenshtein("a_key", "b_key", 1) >= 0) | _swapped(F.col("a_key"), F.col("b_key"))
    best_first = F.array_sort(F.array(*(
        F.struct((-F.col(f"{side}_who.count")).alias("order"), F.col(f"{side}_who.name").alias("name")) for side in "ab")))
    return pairs.where(near).withColumn("pair", best_first).select(
        F.col("pair")[1]["name"].alias("misspelt_name"), F.col("pair")[0]["name"].alias("likely_name"),
        (-F.col("pair")[1]["order"]).alias("misspelt_count"), (-F.col("pair")[0]["order"]).alias("likely_count"))
