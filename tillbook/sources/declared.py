"""Schema mappings for another shop's tables, whose column names and types differ."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from tillbook.sources.bindings import CatalogTable, Files
from tillbook.sources.schemas import Source

_KEY_COLUMNS = ("id", "customer", "store_id", "order_id", "sku")
_MONEY_COLUMNS = ("subtotal", "tax_paid", "order_total", "price", "cost")


@dataclass(frozen=True)
class Declared:
    """Binds a source to a ``table`` with a different schema. Without a table, the source is empty.

    ``columns`` maps source columns to table columns; unmapped columns are null. ``types``
    overrides the source's column types, which downstream models then preserve.
    """

    table: Files | CatalogTable | None
    columns: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def table_name(self) -> str | None:
        return self.table and self.table.table_name

    def retyped(self, source: Source) -> dict[str, str]:
        return {
            name: self.types.get(name, dtype) for name, dtype in source.columns.items()
        }

    def as_stored(self, source: Source) -> Source:
        """Return ``source`` with the schema expected of the physical table."""
        types = self.retyped(source)
        return replace(
            source,
            columns={
                stored_name: types[name] for name, stored_name in self.columns.items()
            },
        )

    def expressions(self, source: Source) -> list[str]:
        """Return SQL expressions that project the table's columns onto the source schema."""
        return [
            (f"`{self.columns[name]}`" if name in self.columns else f"NULL::{dtype}")
            + f" AS {name}"
            for name, dtype in self.retyped(source).items()
        ]


def shop_types(keys: str, money: str) -> dict[str, str]:
    """Build the ``types`` overrides for a shop with one key type and one monetary type."""
    return dict.fromkeys(_KEY_COLUMNS, keys) | dict.fromkeys(_MONEY_COLUMNS, money)
