"""Remove boilerplate lines that appear in many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
)

from tillbook.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITE_SPACE,
    ascii_lower,
    join_results,
    select_keyed_text,
    text_or_empty,
    unpack_rows,
)
from tillbook.llm.steps import materialize, materialize_with_cleanup
from tillbook.operators.joins import lookup


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines whose normalised form appears in at least ``min_documents`` documents.

    Texts are split on line feeds. Lines are normalised by trimming ASCII whitespace and lowercasing
    ASCII letters; those then shorter than ``min_length`` are always kept. Retained lines keep their
    original order and content. Adds ``n_lines`` (the count before removal) and ``n_dropped``.

    Null or empty text counts as one empty line and is returned as an empty string, as is text with
    every line removed. Repeats within a document and duplicate rows are counted only once.
    """
    frequent_positions = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_frequent_line_positions(docs, min_documents, min_length),
    )
    joined_df = join_results(docs, frequent_positions).select(
        "row",
        split(text_or_empty("row.text"), "\n").alias("lines"),
        coalesce("positions", array()).alias("positions"),
    )

    def rebuild_text(lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(lines) - 1), "positions"
        )
        return array_join(
            transform(retained_positions, lambda position: get(lines, position)), "\n"
        )

    # Pass the lines as a lambda argument so the split is evaluated once. With a column reference,
    # a downstream filter on the text would make Spark re-evaluate it for every position.
    return unpack_rows(
        joined_df,
        text=transform(array("lines"), rebuild_text)[0],
        n_lines=size("lines").cast("long"),
        n_dropped=size("positions").cast("long"),
    )


def _find_frequent_line_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``positions`` of each document's frequent lines, shuffling hashes, not text."""
    line_hashes = materialize(
        select_keyed_text(docs)
        .select(
            *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .select(
            *DOC_KEY_COLUMNS,
            "position",
            unhex(md5(ascii_lower(col("line")))).alias("hash")
        )
    )
    doc_counts = line_hashes.groupBy("hash").agg(
        count_distinct(*DOC_KEY_COLUMNS).alias("documents")
    )
    frequent_hashes = materialize(
        doc_counts.filter(col("documents") >= min_documents).select("hash")
    )
    return (
        lookup(line_hashes, frequent_hashes, "hash", "semi")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set("position").alias("positions"))
    )
