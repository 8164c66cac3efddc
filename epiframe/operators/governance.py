"""Row filters and column masks for the governed table.

A policy is evaluated for one caller: the caller's group memberships are
resolved once from the memberships table (a small lookup of one user's
rows), and the policy then becomes an ordinary filter or projection that
Catalyst pushes down like any other. Region visibility is a semi join to the
regions granted to the caller's groups, so no membership data reaches the
driver for it. These operators shape query results; they do not stop someone
who can read the files directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.defaults import GROUP_A, GROUP_B, POLICY_FEMALE, POLICY_MALE
from epiframe.operators.joins import bounded_broadcast


def user_groups(memberships: DataFrame, user_id: str) -> set[str]:
    """Groups the user belongs to (exact, case-sensitive; NULL groups grant nothing)."""
    rows = (memberships.where((F.col("user_id") == F.lit(user_id)) & F.col("group_name").isNotNull())
            .select("group_name").distinct().collect())
    return {r.group_name for r in rows}


def is_member(memberships: DataFrame, user_id: str, group: str) -> bool:
    return group in user_groups(memberships, user_id)


def policy_filter(df: DataFrame, branches, default: Column) -> DataFrame:
    """Keep the rows a caller may see: the predicate of the first branch whose
    condition holds for the caller, else `default`.

    `branches` is a list of (caller_condition: bool, row_predicate: Column).
    """
    for cond, pred in branches:
        if cond:
            return df.where(pred)
    return df.where(default)


def row_filter_by_group(governed: DataFrame, memberships: DataFrame, user_id: str,
                        group: str = GROUP_A, member_indicator: str = POLICY_FEMALE,
                        other_indicator: str = POLICY_MALE) -> DataFrame:
    """Members of `group` see `member_indicator` rows; everyone else `other_indicator` rows."""
    member = is_member(memberships, user_id, group)
    ind = F.col("indicator")
    return policy_filter(governed, [(member, ind == member_indicator)], ind == other_indicator)


def row_filter_privileged(governed: DataFrame, memberships: DataFrame, user_id: str,
                          group: str = GROUP_B, other_indicator: str = POLICY_MALE) -> DataFrame:
    """Members of `group` see every row; everyone else only `other_indicator` rows."""
    member = is_member(memberships, user_id, group)
    return policy_filter(governed, [(member, F.lit(True))], F.col("indicator") == other_indicator)


def visible_regions(memberships: DataFrame, grants: DataFrame, user_id: str) -> DataFrame:
    """Distinct regions granted to any of the user's groups."""
    mine = memberships.where((F.col("user_id") == F.lit(user_id)) & F.col("group_name").isNotNull())
    return (mine.select("group_name").join(grants.select("group_name", "region"), "group_name")
            .where(F.col("region").isNotNull()).select("region").distinct())


def row_filter_by_region(governed: DataFrame, memberships: DataFrame, grants: DataFrame,
                         user_id: str) -> DataFrame:
    """Rows whose region (exact text) is granted to one of the user's groups."""
    regions = bounded_broadcast(visible_regions(memberships, grants, user_id))
    return governed.join(regions, "region", "left_semi").select(*governed.columns)


def mask_column(df: DataFrame, column: str, branches, default: str = "clear") -> DataFrame:
    """Mask one column by the first matching caller rule.

    `branches` is a list of (caller_condition: bool, action) with action
    `clear` (unchanged) or `null` (hidden); `default` applies when no rule
    matches. The general builder requires the default to be stated.
    """
    action = default
    for cond, act in branches:
        if cond:
            action = act
            break
    if action == "clear":
        return df
    if action == "null":
        t = dict(df.dtypes)[column]
        return df.withColumn(column, F.lit(None).cast(t))
    raise ValueError(f"unknown mask action {action!r}")


def column_mask(governed: DataFrame, memberships: DataFrame, user_id: str,
                column: str = "value") -> DataFrame:
    """value clear for group A, NULL for group B, clear for everyone else;
    the first matching rule wins."""
    groups = user_groups(memberships, user_id)
    return mask_column(governed, column, [(GROUP_A in groups, "clear"), (GROUP_B in groups, "null")],
                       default="clear")


def governed_query(governed: DataFrame, memberships: DataFrame, grants: DataFrame,
                   user_id: str) -> DataFrame:
    """Region filter, then value mask, then per (region, indicator) count and sum."""
    rows = column_mask(row_filter_by_region(governed, memberships, grants, user_id),
                       memberships, user_id)
    return (rows.groupBy("region", "indicator")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum(F.col("value").cast("long")).alias("value_sum")))


def region_access_matrix(memberships: DataFrame, grants: DataFrame) -> DataFrame:
    """Distinct (user, region) pairs reachable through a shared group."""
    return (memberships.where(F.col("group_name").isNotNull()).select("user_id", "group_name")
            .join(grants.select("group_name", "region"), "group_name")
            .select("user_id", "region").distinct())
