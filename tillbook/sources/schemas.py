"""The logical sources and their required schemas.

Amounts are in cents and timestamps are local, without a time zone. The six replica tables have no
constraints: any column may be null, any key duplicated and any foreign key orphaned. In the
delivery logs the load columns are never null, and rows with the same ``load_seq`` are duplicates.
"""

from dataclasses import dataclass, field

from tillbook.functions.tags import PII


@dataclass(frozen=True)
class Source:
    table: str
    columns: dict[str, str]
    tags: dict[str, list[str]] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


_CUSTOMER_SCHEMA = {"id": "string", "name": "string"}
_ORDER_SCHEMA = {
    "id": "string",
    "customer": "string",
    "ordered_at": "timestamp_ntz",
    "store_id": "string",
    "subtotal": "bigint",
    "tax_paid": "bigint",
    "order_total": "bigint",
}
_ITEM_SCHEMA = {"id": "string", "order_id": "string", "sku": "string"}
_PRODUCT_SCHEMA = {
    "sku": "string",
    "name": "string",
    "type": "string",
    "price": "bigint",
    "description": "string",
}
_STORE_SCHEMA = {
    "id": "string",
    "name": "string",
    "opened_at": "timestamp_ntz",
    "tax_rate": "double",
}
_SUPPLY_SCHEMA = {
    "id": "string",
    "name": "string",
    "cost": "bigint",
    "perishable": "boolean",
    "sku": "string",
}
_LOAD_SCHEMA = {"load_seq": "bigint", "batch_no": "int", "loaded_at": "timestamp_ntz"}

LOAD_COLUMNS = tuple(_LOAD_SCHEMA)

# Sort key for the versions of a record; the latest version sorts highest.
LOG_ORDER_COLUMNS = ("batch_no", "load_seq")

REPLICA = {
    "customers": Source("raw_customers", _CUSTOMER_SCHEMA, {"name": [PII]}),
    "orders": Source("raw_orders", _ORDER_SCHEMA),
    "items": Source("raw_items", _ITEM_SCHEMA),
    "products": Source("raw_products", _PRODUCT_SCHEMA),
    "stores": Source("raw_stores", _STORE_SCHEMA),
    "supplies": Source("raw_supplies", _SUPPLY_SCHEMA),
}

DELIVERY_LOGS = {
    "order_loads": Source("order_loads", _LOAD_SCHEMA | _ORDER_SCHEMA),
    "item_loads": Source("item_loads", _LOAD_SCHEMA | _ITEM_SCHEMA),
    "text_loads": Source(
        "text_loads", _LOAD_SCHEMA | {"id": "bigint", "text": "string"}
    ),
}

# These logs receive rows only when something changes, so inactivity does not imply staleness.
CHANGE_LOGS = {
    "customer_loads": Source(
        "customer_loads", _LOAD_SCHEMA | _CUSTOMER_SCHEMA, {"name": [PII]}
    ),
    "product_loads": Source("product_loads", _LOAD_SCHEMA | _PRODUCT_SCHEMA),
    "supply_loads": Source("supply_loads", _LOAD_SCHEMA | _SUPPLY_SCHEMA),
    "delete_loads": Source(
        "delete_loads", _LOAD_SCHEMA | {"source_name": "string", "id": "string"}
    ),
}

_SLIP_SCHEMA = {
    "slip_no": "bigint",
    "order_id": "string",
    "receipt_id": "string",
    "reason": "string",
}

SOURCES = (
    REPLICA
    | DELIVERY_LOGS
    | CHANGE_LOGS
    | {"refund_slips": Source("refund_slips", _SLIP_SCHEMA)}
)
