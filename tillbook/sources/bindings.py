"""Bindings from logical sources to physical storage: files or catalog tables."""

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.settings import MICRO_BATCH_BYTES
from tillbook.sources.schemas import SOURCES, Source
from tillbook.storage.files import Folder

# A malformed record fails the job instead of becoming a row of nulls. CSV values may contain line
# breaks, so each file is read by one task; ``multiLine="false"`` lets Spark split large files.
_TEXT_FORMAT_OPTIONS = {
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
    },
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Files:
    """One file, or a folder of files, in Parquet, ORC, CSV or JSON."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def table_name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2].removesuffix(f".{self.format}")

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        return self._typed(self._as_stored(spark, source), source)

    def stream(self, spark: SparkSession, source: Source) -> DataFrame:
        reader = spark.readStream.schema(self._as_stored(spark, source).schema)
        # By default a file stream ignores files over a week older than the latest one it has seen.
        reader = reader.option("maxFileAge", f"{2**63 - 1}ms")
        if "maxFilesPerTrigger" not in self.options:
            reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES.get(spark))
        path = self.path
        if Folder(spark, path).is_file():
            # A file stream requires a folder or a glob, so turn a single file's path into a glob.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        return self._typed(
            reader.load(path, self.format, **self._all_options()), source
        )

    def as_sql(self) -> str:
        if self.format not in ("parquet", "orc") or self.options:
            raise ValueError(
                f"Make a catalog table of {self.path} to let views read it"
            )
        return f"{self.format}.`{self.path}`"

    def _all_options(self) -> dict[str, str]:
        return {**_TEXT_FORMAT_OPTIONS.get(self.format, {}), **self.options}

    def _as_stored(self, spark: SparkSession, source: Source) -> DataFrame:
        # Applying the declared schema would fill a missing column with nulls. Apply it only to
        # JSON, which omits null fields anyway.
        schema = source.ddl if self.format == "json" else None
        return spark.read.load(self.path, self.format, schema, **self._all_options())

    def _typed(self, df: DataFrame, source: Source) -> DataFrame:
        if self.format != "csv":
            return df
        declared_columns = [name for name in df.columns if name in source.columns]
        return df.withColumns(
            {name: col(name).cast(source.columns[name]) for name in declared_columns}
        )


@dataclass(frozen=True)
class CatalogTable:
    """A table or view registered in the session's catalog, such as ``lake.shop.raw_orders``."""

    name: str

    @property
    def table_name(self) -> str:
        return self.name.rpartition(".")[2]

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        return spark.read.table(self.name)

    def stream(self, spark: SparkSession, source: Source) -> DataFrame:
        return spark.readStream.table(self.name)

    def as_sql(self) -> str:
        return self.name


Bindings = Mapping[str, Files | CatalogTable]

# The input location of every job: a folder of Parquet tables, or a binding per source it reads.
Location = str | os.PathLike | Bindings


class Place(dict):
    """Bindings of all sources to their default tables. ``table`` resolves any table by name."""

    def __init__(self, table: Callable[[str], Files | CatalogTable]):
        super().__init__(
            {name: table(source.table) for name, source in SOURCES.items()}
        )
        self.table = table


def in_folder(
    folder: str | os.PathLike, format: str = "parquet", **options: str
) -> Place:
    """Bind every source to ``<folder>/<table>.<format>``."""
    root = os.fspath(folder).rstrip("/")
    return Place(lambda table: Files(f"{root}/{table}.{format}", format, options))


def in_catalog(namespace: str) -> Place:
    """Bind every source to the catalog table ``<namespace>.<table>``."""
    return Place(lambda table: CatalogTable(f"{namespace}.{table}"))
