"""Groups of employer keys that spelling slips keep apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.operators.components import connected_components


def slip_links(keys: DataFrame, min_length: int = 8) -> DataFrame:
    """Links ``u``, ``v`` that connect the keys one character apart.

    Every key is listed once for each of its characters, without that one.
    Keys that share such a rest at the same place differ in one replaced
    character and all hang on the smallest of them; a rest that is a key itself
    is one deletion away.  So no two keys are compared, and a family of
    spellings adds as many links as it has members.
    """
    long = keys.where(F.length("employer") >= min_length)
    at = long.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("employer"))))
    rests = at.selectExpr("employer", "at", "concat(substring(employer, 1, at - 1), substring(employer, at + 1)) as rest")
    family = rests.groupBy("at", "rest").agg(F.min("employer").alias("u"), F.collect_set("employer").alias("all"))
    replaced = family.where(F.size("all") > 1).select("u", F.explode("all").alias("v"))
    deleted = rests.select("rest", F.col("employer").alias("v")).join(long.select(F.col("employer").alias("rest")), "rest")
    return replaced.where("u != v").union(deleted.select(F.col("rest").alias("u"), "v"))


def employer_groups(keys: DataFrame) -> DataFrame:
    """Every distinct ``employer`` key with the smallest key of its group and the group's size.

    Two keys are in one group if a chain of links leads from one to the other.
    """
    keys = keys.where(F.col("employer").isNotNull()).distinct()
    linked = connected_components(slip_links(keys)).select(F.col("node").alias("employer"), F.col("component").alias("group_key"))
    grouped = keys.join(linked, "employer", "left").withColumn("group_key", F.coalesce("group_key", "employer"))
    sizes = grouped.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_key").select("employer", "group_key", "group_size")
