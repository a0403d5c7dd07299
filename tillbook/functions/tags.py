"""Column tags, such as ``pii``, stored in the schema's field metadata.

Tags propagate through renames, joins, views and stored tables. Derived columns, such as
``upper(name)``, do not inherit tags and must be tagged again.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

PII = "pii"

_TAGS_METADATA_KEY = "tags"


def tag_columns(df: DataFrame, tags: Mapping[str, Iterable[str]]) -> DataFrame:
    """Add tags to the given columns, preserving their existing tags and other metadata."""
    for column, new_tags in tags.items():
        metadata = df.schema[column].metadata
        merged_tags = sorted({*metadata.get(_TAGS_METADATA_KEY, ()), *new_tags})
        df = df.withMetadata(column, {**metadata, _TAGS_METADATA_KEY: merged_tags})
    return df


def get_tagged_columns(df: DataFrame, tag: str) -> list[str]:
    return [
        field.name
        for field in df.schema
        if tag in field.metadata.get(_TAGS_METADATA_KEY, ())
    ]


def drop_tagged_columns(df: DataFrame, tag: str) -> DataFrame:
    return df.drop(*get_tagged_columns(df, tag))
