"""Identity resolution: find accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import folded
from tillroll.operators.components import connected_components
from tillroll.operators.near_matches import find_near_matches
from tillroll.operators.rows import drop_null_ids
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize


def identity_groups(customers: DataFrame) -> DataFrame:
    """Assign each id to a group of ids linked transitively by a shared email, or a shared name and address.

    The group id is the smallest member id. Each id is linked only to the smallest id with the same match key, so the
    edge count stays linear rather than quadratic when millions of ids share a placeholder value.
    """
    email, name, address = map(folded, ("email_adress", "full_name", "address"))
    email_key = F.when(email.contains("@"), F.array(email))
    name_address_key = F.when(
        name.isNotNull() & address.isNotNull(), F.array(name, address)
    )
    match_keys = (
        drop_null_ids(customers)
        .select("id", F.explode(F.array(email_key, name_address_key)).alias("clue"))
        .dropna()
    )
    id_ranges = match_keys.groupBy("clue").agg(
        F.min("id").alias("other"), F.max("id").alias("largest")
    )
    shared_keys = id_ranges.where(F.col("other") < F.col("largest")).select(
        "clue", "other"
    )
    edges = salted_join(match_keys, shared_keys, "clue").select(
        F.col("id").alias("node"), "other"
    )

    members = connected_components(edges).select(F.col("node").alias("id"), "leader")
    groups = members.groupBy("leader").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    ids = (
        drop_null_ids(customers)
        .select("id")
        .distinct()
        .join(salted_join(members, groups, "leader"), "id", "left")
    )
    return ids.select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def similar_pairs(customers: DataFrame) -> DataFrame:
    """Return id pairs with the same address and names within edit distance 2, with each pair's minimum distance.

    Fuzzy matching runs once per distinct address and name, however many accounts share them. Ids are then joined
    back to the matches only.
    """
    accounts = drop_null_ids(customers).select(
        folded("address").alias("block"), folded("full_name").alias("text"), "id"
    )
    accounts = materialize(accounts.dropna().distinct())
    match_cols = ["block", "text"]
    exact_matches = accounts.groupBy(*match_cols).count().where(F.col("count") > 1)
    matches = materialize(
        find_near_matches(accounts).union(
            exact_matches.select(*match_cols, "text", F.lit(0))
        )
    )

    matched_accounts = salted_join(accounts, matches, match_cols)
    other_accounts = accounts.toDF("block", "other_text", "other_id")
    account_pairs = salted_join(
        matched_accounts, other_accounts, ["block", "other_text"], many_to_many=True
    )
    ordered_ids = (
        F.least("id", "other_id").alias("id"),
        F.greatest("id", "other_id").alias("other_id"),
    )
    grouped_pairs = account_pairs.where(F.col("id") != F.col("other_id")).groupBy(
        *ordered_ids
    )
    return grouped_pairs.agg(F.min("edits").alias("name_edits"))
