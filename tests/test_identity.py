"""Tests for customer identity resolution against a pure-Python reference implementation."""

from itertools import combinations, pairwise

from tests import by_hand
from tests.support import assert_rows_equal, read_rows
from tillroll.plans.customers.queries import (
    customer_identity_groups,
    similar_customer_pairs,
)


def read_normalized_accounts(data_dir):
    """Return customer rows that have an ID, with name, address and email trimmed and lowercased."""
    match_columns = ("full_name", "address", "email_adress")
    return [
        {
            "id": row["id"],
            **{
                column: (row[column] or "").strip(" ").lower()
                for column in match_columns
            },
        }
        for row in read_rows(data_dir, "customer_rows")
        if row["id"]
    ]


def test_identity_groups_include_transitive_matches(spark, data_dir):
    rows = read_normalized_accounts(data_dir)
    by_email = by_hand.group_rows(
        (row for row in rows if "@" in row["email_adress"]), "email_adress"
    )
    with_name_and_address = (row for row in rows if row["full_name"] and row["address"])
    by_name_and_address = by_hand.group_rows(
        with_name_and_address, lambda row: (row["full_name"], row["address"])
    )
    edges = [
        edge
        for group in (by_email | by_name_and_address).values()
        for edge in pairwise(row["id"] for row in group)
    ]
    components = by_hand.components({row["id"] for row in rows}, edges)
    expected = [
        (member, min(component), len(component))
        for component in components
        for member in component
    ]
    assert_rows_equal(customer_identity_groups(spark, data_dir), expected)


def test_fuzzy_matching_finds_all_similar_pairs(spark, data_dir):
    min_distances = {}
    with_name_and_address = (
        row
        for row in read_normalized_accounts(data_dir)
        if row["full_name"] and row["address"]
    )
    for address_block in by_hand.group_rows(with_name_and_address, "address").values():
        for left, right in combinations(
            sorted(address_block, key=lambda row: row["id"]), 2
        ):
            ids, distance = (left["id"], right["id"]), by_hand.edit_distance(
                left["full_name"], right["full_name"]
            )
            if ids[0] != ids[1] and distance <= min_distances.get(ids, 2):
                min_distances[ids] = distance
    assert_rows_equal(
        similar_customer_pairs(spark, data_dir),
        [(*ids, distance) for ids, distance in min_distances.items()],
    )
