"""Helpers for keying documents and joining operator results back to the input rows."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null composite key that identifies documents and defines their sort order.
DOC_KEY_COLUMNS = ["id", "digest"]

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is much faster."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def _doc_key_exprs() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text_or_empty()).alias("digest"),
    ]


def as_doc_id(key_id: Column) -> Column:
    return nullif(key_id, lit(_NULL_ID_SENTINEL))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, replacing null text with an empty string."""
    return docs.select(*_doc_key_exprs(), text_or_empty().alias("text"))


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid clashes with intermediate columns."""
    return docs.select(F.struct("*").alias("row"), *columns)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack the input rows and left-join them to ``results`` on the document key.

    ``results`` should be materialized: with only a shuffle on each side of the join, adaptive query
    execution can split the skewed partition of a heavily duplicated document across tasks. Results
    are never broadcast, as they grow with the corpus and take many times their stored size in
    memory.
    """
    return pack_rows(docs, *_doc_key_exprs()).join(
        results.hint("merge"), DOC_KEY_COLUMNS, "left"
    )


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and add the result columns, replacing any of the same name."""
    input_columns = [
        results.get(name.lower(), col("row").getField(name)).alias(name)
        for name in packed_df.schema["row"].dataType.names
    ]
    input_names = {name.lower() for name in packed_df.schema["row"].dataType.names}
    new_columns = [
        column.alias(name)
        for name, column in results.items()
        if name not in input_names
    ]
    return packed_df.select(*input_columns, *new_columns)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``docs`` as columns, evaluating it once per row."""
    packed_df = pack_rows(docs, struct.alias("result"))
    field_names = packed_df.schema["result"].dataType.names
    return unpack_rows(
        packed_df, **{name: col("result").getField(name) for name in field_names}
    )
