"""Maintain SCD Type 2 order history: every version of an order with its validity period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillbook.functions.measures import all_not_null
from tillbook.incremental.backlog import Backlog, steps
from tillbook.models.staging import ORDER_FIELDS
from tillbook.operators.joins import matching
from tillbook.operators.sequences import with_sequence_columns
from tillbook.operators.skew import materialize_if_large
from tillbook.sources.schemas import LOG_ORDER_COLUMNS
from tillbook.storage import materialize, scratch_scope
from tillbook.storage.table import Table

_SCHEMA = """
    order_id string, version_no int, customer_id string, ordered_at timestamp_ntz, store_id string,
    subtotal bigint, tax_paid bigint, order_total bigint,
    valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean
"""


@scratch_scope()
def keep_history(log: DataFrame, path: str, at_once: bool = False) -> DataFrame:
    """Apply the staged order loads to the history table at ``path`` and return the table.

    A late-arriving record can fall between two identical records and turn the second into a new
    version. The ingested records are therefore stored too, and each batch recomputes the versions
    of its orders from all of their records.
    """
    history = Table(
        log.sparkSession, path, ["order_id"], _SCHEMA, by_month="valid_from"
    )
    ingested = Table(log.sparkSession, f"{path}_deliveries", schema=log.schema.toDDL())
    backlog = Backlog(log, ingested.progress)
    for batches in steps(backlog, at_once=at_once):
        with scratch_scope():
            incoming = materialize(
                backlog.take(batches).filter(all_not_null("order_id")).distinct()
            )
            existing = matching(ingested.read(), incoming.select("order_id"))
            history.upsert(materialize(order_versions(existing.unionByName(incoming))))
            ingested.append(incoming, backlog.progress)
    history.discard_superseded()
    return history.read()


def order_versions(records: DataFrame) -> DataFrame:
    """Return one version for each record that differs from the same order's previous record."""
    is_unchanged = struct(*ORDER_FIELDS).eqNullSafe(col("previous"))
    sequenced = with_sequence_columns(
        materialize_if_large(records.distinct()),
        ["order_id"],
        LOG_ORDER_COLUMNS,
        ORDER_FIELDS,
    )
    changes = materialize_if_large(
        sequenced.filter(~is_unchanged).select(records.columns)
    )
    return with_sequence_columns(
        changes, ["order_id"], LOG_ORDER_COLUMNS, ["loaded_at"]
    ).select(
        "order_id",
        col("position").cast("int").alias("version_no"),
        *ORDER_FIELDS,
        col("loaded_at").alias("valid_from"),
        col("following.loaded_at").alias("valid_to"),
        col("following").isNull().alias("is_current"),
    )
