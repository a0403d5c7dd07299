"""Read sources by logical name and validate them against their declared schemas."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.tags import tag_columns
from tillbook.session import run_concurrently
from tillbook.sources.bindings import CatalogTable, Files, Location, in_folder
from tillbook.sources.declared import Declared
from tillbook.sources.schemas import SOURCES, Source

# Stored types that are cast to each declared type. A zoned timestamp becomes local time in the
# session time zone. A decimal is rounded half away from zero, and becomes null on overflow.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "decimal": {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal"},
    "timestamp_ntz": {"timestamp"},
}


class SourceError(ValueError):
    """Raised when a source is missing or does not match its declared schema."""


class Sources:
    """Reads the sources at one location. Extra columns pass through; tags are attached on read."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.bindings = (
            dict(location) if isinstance(location, Mapping) else in_folder(location)
        )

    def table_name(self, name: str) -> str:
        return self._binding(name).table_name

    def read(self, name: str) -> DataFrame:
        return self._open(name, streaming=False)

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several sources concurrently, since file listing is slow for large tables."""
        readers = {name: partial(self.read, name) for name in names}
        return dict(zip(readers, run_concurrently(self.spark, *readers.values())))

    def stream(self, name: str) -> DataFrame:
        return self._open(name, streaming=True)

    def as_sql(self, name: str) -> str:
        """Return a SQL query equivalent to ``read``, for defining a catalog view."""
        _, projections = self._stored(name, streaming=False)
        table = self._table(name)
        query = f"SELECT * FROM {table.as_sql() if table else 'range(0)'}"
        for exprs in projections:
            query = f"SELECT {', '.join(exprs)} FROM ({query})"
        return query

    def _binding(self, name: str) -> Files | CatalogTable | Declared:
        if name not in SOURCES or name not in self.bindings:
            raise SourceError(f"Source '{name}' is not declared and bound")
        return self.bindings[name]

    def _table(self, name: str) -> Files | CatalogTable | None:
        binding = self._binding(name)
        return binding.table if isinstance(binding, Declared) else binding

    def _open(self, name: str, streaming: bool) -> DataFrame:
        df, projections = self._stored(name, streaming)
        for exprs in projections:
            df = df.selectExpr(*exprs)
        return tag_columns(df, SOURCES[name].tags)

    def _stored(self, name: str, streaming: bool) -> tuple[DataFrame, list[list[str]]]:
        """Return the validated physical table and the projections that map it to the source schema."""
        binding, table, source = self._binding(name), self._table(name), SOURCES[name]
        rename_exprs = []
        if isinstance(binding, Declared):
            if unknown_columns := sorted(set(binding.columns) - set(source.columns)):
                raise SourceError(f"Source '{name}' has no columns {unknown_columns}")
            rename_exprs, source = binding.expressions(source), binding.as_stored(
                source
            )
        if table is None:
            return self.spark.range(0).limit(0), [rename_exprs]
        try:
            df = (table.stream if streaming else table.read)(self.spark, source)
        except AnalysisException as error:
            raise SourceError(
                f"Source '{name}' cannot be read: {error.getMessage()}"
            ) from error
        return df, [
            exprs
            for exprs in (_build_cast_exprs(df, name, source), rename_exprs)
            if exprs
        ]


def _build_cast_exprs(df: DataFrame, name: str, source: Source) -> list[str]:
    """Return SQL selecting all columns with their declared types, or ``[]`` if no cast is needed."""
    stored_types = dict(df.dtypes)
    errors, casts = [], {}
    for column, declared_type in source.columns.items():
        if column not in stored_types:
            errors.append(f"column '{column}' is missing")
        elif stored_types[column] == declared_type:
            continue
        elif _base_type_name(stored_types[column]) in _COMPATIBLE_TYPES.get(
            _base_type_name(declared_type), ()
        ):
            casts[column] = f"try_cast(`{column}` AS {declared_type}) AS `{column}`"
        else:
            errors.append(
                f"column '{column}' is {stored_types[column]}, not {declared_type}"
            )
    if errors:
        raise SourceError(f"Source '{name}': {'; '.join(errors)}")
    return (
        [casts.get(column, f"`{column}`") for column in stored_types] if casts else []
    )


def _base_type_name(type_name: str) -> str:
    return type_name.partition("(")[0]
