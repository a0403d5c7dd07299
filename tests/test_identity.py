"""Validate duplicate account detection against brute-force matching. All names are synthetic."""

import random
import re
import unicodedata
from collections import defaultdict
from itertools import combinations

from tests.compare import assert_rows_equal, connect_duckdb
from tests.tables import january, order, write_tables
from tillbook.analytics.jobs import customer_duplicate_clusters, dim_people


def within_one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(shorter))
    return longer[prefix_len + 1 :] == shorter[prefix_len + (len(a) == len(b)) :]


def brute_force_clusters(folder) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        customers = connection.sql("FROM raw_customers WHERE id IS NOT NULL").fetchall()
        customer_store_pairs = connection.sql(
            "SELECT customer, store_id FROM raw_orders"
        ).fetchall()
    stores_by_customer = defaultdict(set)
    for customer, store in customer_store_pairs:
        stores_by_customer[customer] |= {store} - {None}
    names = [
        (
            customer,
            re.sub(r"(?a)\s+", " ", unicodedata.normalize("NFC", name).lower()).strip(
                " "
            ),
        )
        for customer, name in customers
        if name is not None
    ]
    clusters = {customer: {customer} for customer, _ in customers}
    for (a, a_name), (b, b_name) in combinations(
        [n for n in names if len(n[1]) >= 8], 2
    ):
        if stores_by_customer[a] & stores_by_customer[b] and within_one_edit(
            a_name, b_name
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (customer, min(members), len(members)) for customer, members in clusters.items()
    ]


def test_account_matching_rules(spark, tmp_path):
    long_name = "ab" * 700
    names = {
        "accent1": "Tomé Vandor",
        "accent2": " TOME\u0301\n vandors",
        "emoji1": "Gil \U0001f96a Fomabor",
        "emoji2": "Gil x Fomabor",
        "long1": long_name + "x",
        "long2": long_name + "y",
        "long_two_off": long_name[:-1] + "zz",
        "swap1": "Mara Quillon",
        "swap2": "Mara Qiullon",
        "short1": "Al Brant",
        "short2": "Al Bran",
        "elsewhere": "Mara Quillon",
    }
    orders = [
        order("o", customer, store="s2" if customer == "elsewhere" else "s1")
        for customer in names
    ]
    source_dir = write_tables(tmp_path, customers=list(names.items()), orders=orders)
    clusters_df = customer_duplicate_clusters(spark, source_dir)
    expected = [
        (f"{case}{n}", f"{case}1", 2)
        for case in ("accent", "emoji", "long")
        for n in (1, 2)
    ]
    assert_rows_equal(clusters_df.filter("cluster_size > 1"), expected)
    assert clusters_df.count() == len(names)


def test_clusters_similar_random_names_transitively(spark, tmp_path, as_if_large):
    rng = random.Random(5)

    def make_name():
        return "".join(rng.choices("ab", k=rng.randint(7, 10)))

    customers = [(f"c{rng.randrange(220)}", make_name()) for _ in range(200)]
    customers += [(f"w{n}", "walk-in customer") for n in range(80)] + [
        (None, make_name()),
        ("x", None),
    ]
    orders = [
        order("o", c, store=rng.choice(["s1", "s2", "s3", None]))
        for c, _ in customers * 2
    ]
    source_dir = write_tables(tmp_path, customers=customers, orders=orders)
    assert_rows_equal(
        customer_duplicate_clusters(spark, source_dir), brute_force_clusters(source_dir)
    )


def test_merges_two_new_accounts_into_one_returning_person(spark, tmp_path):
    customers = [
        ("a", "Mara Quillon"),
        ("b", "Mara Quilon"),
        ("b", None),
        ("idle", "Mara Quillon"),
    ]
    orders = [
        order("o1", "b"),
        order("o1", "a"),
        order("o2", "b", january(9)),
        order("o3", "x"),
    ]
    people_df = dim_people(
        spark, write_tables(tmp_path, customers=customers, orders=orders)
    )
    returning_row = ("a", 2, 2, january(1), january(9), 300, "returning")
    assert_rows_equal(
        people_df, [returning_row, ("idle", 1, 0, None, None, None, "new")]
    )


def test_matches_brute_force_on_sample_data(spark, sample_data):
    folder = sample_data / "sf0.01"
    assert_rows_equal(
        customer_duplicate_clusters(spark, folder), brute_force_clusters(folder)
    )


def test_empty_input_returns_no_clusters(spark, empty_shop):
    assert customer_duplicate_clusters(spark, empty_shop).isEmpty()
