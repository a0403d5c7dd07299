"""Deploy the nine view models to a catalog so that they persist across sessions.

A catalog stores views as SQL text, which a DataFrame function can't provide. The three marts are
therefore duplicated as SQL in ``views/``, and staging views are generated from their column lists.
"""

from importlib.resources import files

from tillbook.models.staging import SupplyKey, staged_columns
from tillbook.plans.shop import MART_KEYS
from tillbook.sources import REPLICA, Sources


def deploy_views(
    sources: Sources, namespace: str, supply_key: SupplyKey = "id"
) -> list[str]:
    """Create or replace the views in ``namespace`` and return their unqualified names.

    Each view references its inputs by name and stores no data, so queries always see the current
    rows. Nothing is changed unless all sources are readable.
    """
    definitions = {}
    for name in REPLICA:
        columns = [
            f"{raw} AS {staged}"
            for staged, raw in staged_columns(name, supply_key).items()
        ]
        if name == "orders":
            columns.append("localtimestamp() AS updated_at")
        definitions[f"stg_{name}"] = (
            f"SELECT {', '.join(columns)} FROM ({sources.as_sql(name)})"
        )
    for name in MART_KEYS:
        template = (files(__package__) / "views" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        definitions[name] = template.format(namespace=namespace)

    sources.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, query in definitions.items():
        sources.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS\n{query}")
    return list(definitions)
