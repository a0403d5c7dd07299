"""Execute a single run of an incremental model."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillbook.quality.checks import require_unique_key
from tillbook.storage import materialize, scratch_scope
from tillbook.storage.table import Table


def run_incremental(
    table: Table,
    select_batch: Callable[[DataFrame | None], DataFrame],
    full_refresh: bool = False,
) -> None:
    """Create the table from the model's batch, or upsert the batch if the table exists.

    ``select_batch`` receives the existing rows so that it can filter for new ones, or None on the
    first run or a ``full_refresh``. A batch with null or duplicate keys is rejected, as is an
    incremental batch whose columns differ from the table's; the table is then left unchanged.
    """
    validate_keys = partial(require_unique_key, keys=table.keys)
    if table.exists() and not full_refresh:
        with scratch_scope():
            batch = materialize(select_batch(table.read()))
            validate_keys(batch)
            table.upsert(batch)
    else:
        table.replace(select_batch(None), audit=validate_keys)
