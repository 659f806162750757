"""Closed groups of physicians who bill with each other: the connected components of attending-operating links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions import not_blank_or_unknown
from claimscope.operators.components import connected_components
from claimscope.operators.stats import lookup_join
from claimscope.sources.tables import materialize


def physician_groups(claims: DataFrame, folder: str, at: str = "AT_PHYSN_NPI", op: str = "OP_PHYSN_NPI") -> DataFrame:
    """One row per physician linked to another: physician, group_id, group_physicians, group_claims.

    A claim links its two physicians if they differ and neither is NULL, '' or
    'Unknown'. ``group_id`` is the group's smallest physician; ``group_claims``
    counts its linking claims. Claims are counted per pair first, so later steps
    grow with the pairs. Steps are written under ``folder``.
    """
    linking = claims.where(not_blank_or_unknown(at) & not_blank_or_unknown(op) & (F.col(at) != F.col(op)))
    pairs = linking.groupBy(F.greatest(at, op).alias("physician"), F.least(at, op).alias("other"))
    pairs = materialize(pairs.agg(F.count(F.lit(1)).alias("claims")), f"{folder}/pairs")
    roots = connected_components(pairs.select("physician", "other"), f"{folder}/components")
    # Each pair's claims are counted at its larger physician, so once in their group.
    each = F.explode(F.array(F.struct("physician", "claims"), F.struct(F.col("other").alias("physician"), F.lit(0).cast("long").alias("claims"))))
    volumes = pairs.select(each.alias("p")).groupBy("p.physician").agg(F.sum("p.claims").alias("claims"))
    members = materialize(
        volumes.join(roots.withColumnRenamed("node", "physician"), "physician", "left").select(
            "physician", F.coalesce("root", "physician").alias("group_id"), "claims"
        ),
        f"{folder}/members",
    )
    groups = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_physicians"), F.sum("claims").alias("group_claims"))
    named = lookup_join(members.drop("claims"), groups, ["group_id"], "group_physicians", members.count())
    return named.select("physician", "group_id", "group_physicians", "group_claims")


def add_group_density(claims: DataFrame, groups: DataFrame, out_col: str = "physician_group_density", at: str = "AT_PHYSN_NPI",
                      op: str = "OP_PHYSN_NPI") -> DataFrame:
    """Adds how many claims the physicians' group has per possible pair of its members; 0 for claims without a group.

    Physicians who bill only among themselves stand out: a closed pair has all its claims in one pair, while in the large group that most
    physicians belong to, claims are spread over very many. ``groups`` comes from ``physician_groups``. A claim counts for its
    attending physician's group, or for the operating one's if no attending physician is known.
    """
    known = F.when(not_blank_or_unknown(at), F.col(at)).when(not_blank_or_unknown(op), F.col(op))
    rows = claims.withColumn("_physician", known)
    pairs = F.col("group_physicians") * (F.col("group_physicians") - 1) / 2
    density = groups.select(F.col("physician").alias("_physician"), (F.col("group_claims") / pairs).alias(out_col))
    weights = rows.where(F.col("_physician").isNotNull()).groupBy("_physician").agg(F.count("*").alias("_rows"))
    table = density.join(weights, "_physician")
    return lookup_join(rows, table, ["_physician"], "_rows", rows.count()).drop("_physician", "_rows").na.fill(0.0, subset=[out_col])
