"""Source bindings for the wholesale business, which uses integer keys and decimal amounts."""

from collections.abc import Callable

from tillbook.sources.bindings import CatalogTable, Files
from tillbook.sources.declared import Declared, shop_types


def wholesale_sources(
    resolve_table: Callable[[str], Files | CatalogTable],
) -> dict[str, Declared]:
    """Bind the wholesale tables, looking each one up by name with ``resolve_table``.

    Each order line maps to one item; stores and supplies are empty.
    """
    types = shop_types(keys="bigint", money="decimal(18,2)")

    def bind_table(name: str | None, /, **columns: str) -> Declared:
        return Declared(name and resolve_table(name), columns, types)

    return {
        "customers": bind_table("customer", id="c_custkey", name="c_name"),
        "orders": bind_table(
            "orders",
            id="o_orderkey",
            customer="o_custkey",
            ordered_at="o_orderdate",
            order_total="o_totalprice",
        ),
        "items": bind_table("lineitem", order_id="l_orderkey", sku="l_partkey"),
        "products": bind_table("part", sku="p_partkey", price="p_retailprice"),
        "stores": bind_table(None),
        "supplies": bind_table(None),
    }
