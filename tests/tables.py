"""Small source tables for the tests. All names, texts and amounts are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import SOURCES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Wholesale tables are listed separately because they are not sources until they are declared.
_WHOLESALE_TABLES = {
    "wholesale_customers": ("customer", "c_custkey bigint, c_name string"),
    "wholesale_orders": (
        "orders",
        "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double",
    ),
    "wholesale_lines": ("lineitem", "l_orderkey bigint, l_partkey bigint"),
    "wholesale_parts": ("part", "p_partkey bigint, p_retailprice double"),
}
_TABLES = {
    name: (source.table, source.ddl) for name, source in SOURCES.items()
} | _WHOLESALE_TABLES


def create_arrow_table(rows, ddl: str) -> pa.Table:
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows, ddl: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)


def append_source_file(folder, source: str, rows) -> Path:
    """Append the rows to a source table as a new Parquet file and return its path."""
    table_name, ddl = _TABLES[source]
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(rows, ddl), file_path)
    return file_path


def write_tables(folder, **rows_by_source) -> str:
    """Write all source tables to the folder. Omitted sources are written as empty tables."""
    for source in _TABLES:
        append_source_file(folder, source, rows_by_source.get(source, []))
    return str(folder)


def january(day: int) -> datetime:
    return datetime(2024, 1, day)


def order(order_id, customer="c1", at=january(1), store="s1", total=100) -> tuple:
    """Build a raw order row with zero tax."""
    return (order_id, customer, at, store, total, 0, total)


TINY_SHOP = {
    "customers": [
        ("c1", "Ada"),
        ("c2", "Bo"),
        ("c3", "Cy"),
        ("c4", "Di"),
        ("c5", "Eli"),
    ],
    "orders": [
        ("o1", "c1", january(1), "s1", 1500, 150, 1650),
        ("o2", "c1", january(5), "s2", 1000, 50, 1050),
        ("o3", "c2", january(3), "s1", 800, 80, 880),
        ("o4", "c4", january(4), "s1", 200, 20, 220),
        ("o5", "c5", january(6), "s1", 500, 50, 550),
        ("o6", "c5", january(7), "s1", 500, 50, 550),
        ("o7", "c9", january(8), "s1", 2000, 200, 2200),
    ],
    "items": [
        ("i1", "o1", "p1"),
        ("i2", "o1", "p2"),
        ("i3", "o2", "p1"),
        ("i4", "o3", "p2"),
        ("i5", "o3", "p3"),
        ("i6", "o3", "p9"),
        ("i7", "o5", "p2"),
        ("i8", "o6", "p2"),
        ("i9", "o7", "p1"),
        ("i10", "o7", "p1"),
        ("i11", "o9", "p1"),
        ("i12", None, None),
    ],
    "products": [
        ("p1", "toastie", "food", 1000, "cheese"),
        ("p2", "coffee", "drink", 500, "black"),
        ("p3", "water", "drink", 250, None),
    ],
    "stores": [
        ("s1", "North", datetime(2020, 1, 1), 0.1),
        ("s2", "South", january(1), 0.05),
    ],
    "supplies": [
        ("p1", "bread", 100, True, "p1"),
        ("p1", "cup", 50, False, "p2"),
        ("u1", "butter", 30, True, "p1"),
        ("u2", "lid", None, False, "p2"),
        (None, "stray", 7, False, None),
    ],
}


def messy_shop(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate random tables with nulls in every column, duplicates, skew and boundary times."""
    rng = random.Random(seed)

    def make_ids(prefix: str, count: int) -> list[str]:
        # The last two sort differently by code point than by UTF-16 code unit.
        edge_case_ids = [
            "",
            f"{prefix}1 ",
            f"{prefix.upper()}1",
            "\uff5a",
            "\U0001f96a",
        ]
        return [f"{prefix}{number}" for number in range(count)] + edge_case_ids

    def pick_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def pick_skewed(values):
        return values[0] if rng.random() < 0.3 else pick_or_null(values)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = (
            rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 10)
        )
        return rng.sample(rows, len(rows))

    def make_table(count: int, make_row) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return add_duplicates([*rows, (None,) * len(rows[0])])

    def make_log(count: int, make_row, existing_records=()) -> list[tuple]:
        rows = []
        for load_seq in rng.sample(range(-50, 10_000), count):
            records = [*existing_records, *(row[3:] for row in rows)]
            record = (
                rng.choice(records) if records and rng.random() < 0.4 else make_row()
            )
            batch_no = rng.choice([0, 2, 3, 7])
            day = datetime(2025, 1, 1) + timedelta(days=3 * batch_no + rng.randrange(4))
            rows.append((load_seq, batch_no, day + rng.choice(offsets[:3]), *record))
        return add_duplicates(rows)

    customer_ids = make_ids("c", 25)
    order_ids = make_ids("o", 150)
    item_ids = make_ids("i", 350)
    skus = make_ids("p", 6)
    store_ids = make_ids("s", 3)
    amounts = [500, 500, 500, 0, -300, 1250, 70_000, 2**33]
    # DST transitions in New York: 02:00 on 10 March 2024 is skipped, 01:00 on 3 November repeats.
    days = [datetime(2024, 3, 10, 2), datetime(2024, 11, 3, 1), datetime(2024, 12, 29)]
    days += [
        datetime(2024, 12, 22),
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 2, 29, 12),
    ]
    days += [
        datetime(2023, 6, 1, 9) + timedelta(days=rng.randrange(570)) for _ in range(12)
    ]
    seconds = [0, 0, 1e-6, 60, 60.000001, 1800, 3600, 5400.000001]
    offsets = [timedelta(seconds=offset) for offset in seconds]
    names = [
        "Mara Quillon",
        "mara  quillon ",
        "Mara Quilon",
        "Tomé Vandor",
        "Tome\u0301 Vandor",
    ]
    texts = ["", " ", 'say "hi"\nagain', "Ελένη", "long " * 3000]

    def make_order() -> tuple:
        day = pick_skewed(days)
        subtotal = pick_or_null(amounts)
        tax = pick_or_null([0, 25, 26, 27])
        total = pick_or_null([(subtotal or 0) + (tax or 0), 500])
        ordered_at = day and day + rng.choice(offsets)
        order_id = order_ids[0] if rng.random() < 0.1 else pick_or_null(order_ids)
        return (
            order_id,
            pick_skewed(customer_ids),
            ordered_at,
            pick_skewed(store_ids),
            subtotal,
            tax,
            total,
        )

    def make_item() -> tuple:
        order_id = (
            order_ids[1] if rng.random() < 0.1 else pick_skewed([*order_ids, "lost"])
        )
        return (pick_or_null(item_ids), order_id, pick_skewed([*skus, "delisted"]))

    def make_product() -> tuple:
        product_type = pick_or_null(["food", "drink", "Drink "])
        return (
            pick_or_null(skus),
            pick_or_null(texts),
            product_type,
            pick_or_null([0, 250, 500]),
            pick_or_null(texts),
        )

    def make_store() -> tuple:
        tax_rate = pick_or_null([0.05, 0.05, 0.0, 1.5, -0.1, float("nan")])
        return (
            pick_skewed([*store_ids, "unopened"]),
            pick_or_null(names),
            pick_or_null(days),
            tax_rate,
        )

    def make_supply() -> tuple:
        cost = pick_or_null([0, 7, 30])
        perishable = pick_or_null([True, False])
        return (
            pick_or_null([*skus, "m1", "m2"]),
            pick_or_null(names),
            cost,
            perishable,
            pick_or_null(skus),
        )

    raw_orders = make_table(260, make_order)
    raw_items = make_table(400, make_item)
    tables = {
        "customers": make_table(
            35, lambda: (pick_or_null([*customer_ids, "idle"]), pick_skewed(names))
        ),
        "orders": raw_orders,
        "items": raw_items,
        "products": make_table(14, make_product),
        "stores": make_table(10, make_store),
        "supplies": make_table(22, make_supply),
        "order_loads": make_log(160, make_order, raw_orders[:100]),
        "item_loads": make_log(160, make_item, raw_items[:50]),
        "text_loads": make_log(
            80, lambda: (pick_skewed(range(2**40, 2**40 + 30)), pick_or_null(texts))
        ),
    }

    def make_tombstone() -> tuple:
        source = pick_or_null(["customers", "orders", "items", "Orders", "stores"])
        return (
            source,
            pick_or_null(
                {"customers": customer_ids, "items": item_ids}.get(source, order_ids)
            ),
        )

    def make_wholesale_order() -> tuple:
        return (
            pick_or_null(range(30)),
            pick_skewed(range(12)),
            pick_or_null(days),
            pick_or_null(prices),
        )

    refund_ids = [row[0] for row in raw_orders if (row[-1] or 0) < 0]
    refund_slips = [
        (number, pick_or_null(refund_ids), pick_or_null(order_ids), None)
        for number in range(30)
    ]
    prices = [0.125, -0.125, 2.675, 1.005, 19.99, 1e17, float("inf"), float("nan")]
    return tables | {
        "customer_loads": make_log(
            20, lambda: (pick_or_null([*customer_ids, "joined"]), pick_or_null(names))
        ),
        "product_loads": make_log(14, make_product, tables["products"]),
        "supply_loads": make_log(14, make_supply, tables["supplies"]),
        "delete_loads": make_log(70, make_tombstone),
        "refund_slips": add_duplicates(refund_slips),
        "wholesale_customers": [(key, pick_or_null(names)) for key in range(1, 15)],
        "wholesale_orders": make_table(30, make_wholesale_order),
        "wholesale_lines": make_table(
            60, lambda: (pick_or_null(range(33)), pick_or_null(range(11)))
        ),
        "wholesale_parts": list(enumerate(prices)),
    }
