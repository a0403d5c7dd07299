"""Source tables: their expected schemas and physical locations."""

from tillbook.sources.bindings import (
    CatalogTable,
    Files,
    Location,
    Place,
    in_catalog,
    in_folder,
)
from tillbook.sources.declared import Declared, shop_types
from tillbook.sources.reader import SourceError, Sources
from tillbook.sources.schemas import DELIVERY_LOGS, REPLICA, SOURCES

__all__ = [
    "DELIVERY_LOGS",
    "REPLICA",
    "SOURCES",
    "CatalogTable",
    "Declared",
    "Files",
    "Location",
    "Place",
    "SourceError",
    "Sources",
    "in_catalog",
    "in_folder",
    "shop_types",
]
