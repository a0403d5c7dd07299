"""Build models in dependency order and publish them by name."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillbook.incremental.model import run_incremental
from tillbook.operators.skew import materialize_if_large, sampling_once
from tillbook.quality.checks import count_key_violations
from tillbook.sources import Location, Sources
from tillbook.storage import materialize, target_or_scratch
from tillbook.storage.table import Table


@dataclass(frozen=True)
class KeyTest:
    """A test on a model's output. A failure with ``error`` severity skips downstream models."""

    column: str
    name: Literal["not_null", "unique"]
    severity: Literal["warn", "error"] = "error"


@dataclass(frozen=True)
class Model:
    """A named DataFrame transformation. ``build`` receives its ``sources``, then its ``inputs``.

    view         a temporary view that stores no data and is recomputed on every read
    table        a table overwritten on every run, partitioned by month of the ``by_month`` column
    incremental  a table upserted on ``unique_key``; ``build`` also receives the existing rows,
                 or None on the first run and on a rebuild
    inline       an unpublished intermediate model, recomputed by each consumer
    scratch      an unpublished intermediate model, materialized once per run
    """

    name: str
    build: Callable[..., DataFrame]
    sources: Sequence[str] = ()
    inputs: Sequence[str] = ()
    materialization: Literal["view", "table", "incremental", "inline", "scratch"] = (
        "view"
    )
    unique_key: Sequence[str] = ()
    by_month: str | None = None
    tests: Sequence[KeyTest] = field(default=(), compare=False)
    shortcut: "Shortcut | None" = None

    @property
    def is_published(self) -> bool:
        return self.materialization not in ("inline", "scratch")


@dataclass(frozen=True)
class Shortcut:
    """An optimized build that bypasses the ``around`` model, used only while that is unchanged."""

    around: Model
    build: Callable[..., DataFrame]
    inputs: Sequence[str]


@dataclass
class RunReport:
    """The result of a run: ``failures`` counted by model and test, and the ``skipped`` models."""

    failures: dict[tuple[str, KeyTest], int] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    @property
    def failed(self) -> list[tuple[str, KeyTest]]:
        return [model_test for model_test, count in self.failures.items() if count]

    @property
    def blocking(self) -> set[str]:
        return {model for model, test in self.failed if test.severity == "error"}


def changed(models: Sequence[Model], name: str, **overrides) -> list[Model]:
    """Return a copy of ``models`` with ``overrides`` applied to the model called ``name``."""
    if name not in {model.name for model in models}:
        raise ValueError(f"There is no model named {name}")
    return [
        replace(model, **overrides) if model.name == name else model for model in models
    ]


class Project:
    """A DAG of ``models``, listed in dependency order, over the sources at ``location``.

    Tables are stored in directories under ``target`` and, like the views, published as temporary
    views that last for the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        models: Sequence[Model],
        target: str | None = None,
    ):
        self.spark = spark
        self.sources = Sources(spark, location)
        self._target = target
        self.models: dict[str, Model] = {}
        self._needs: dict[str, set[str]] = {}
        for model in models:
            if missing := set(model.inputs) - set(self.models):
                raise ValueError(
                    f"{model.name} must be listed after its inputs {sorted(missing)}"
                )
            self.models[model.name] = model
            self._needs[model.name] = {model.name}.union(
                *map(self._needs.get, model.inputs)
            )
        self._built: dict[str, DataFrame] = {}

    @cached_property
    def target(self) -> str:
        return target_or_scratch(self.spark, self._target)

    @property
    def published(self) -> list[Model]:
        return [model for model in self.models.values() if model.is_published]

    def sources_of(self, name: str) -> set[str]:
        """Return the sources that a model depends on, directly or transitively."""
        return {
            source
            for upstream in self._needs[name]
            for source in self.models[upstream].sources
        }

    def table(self, name: str) -> Table:
        model = self.models[name]
        return Table(
            self.spark,
            f"{self.target}/{name}",
            model.unique_key,
            by_month=model.by_month,
        )

    @sampling_once()
    def run(self, *names: str, rebuild: bool = False) -> RunReport:
        """Publish and test the named models and their dependencies, or all models by default.

        Retrying an interrupted run writes only the tables that it didn't finish. ``rebuild``
        rewrites every table and fully refreshes incremental models. The previously published
        output of a skipped model is left unchanged.
        """
        required = set().union(*(self._needs[name] for name in names or self.models))
        models = [model for model in self.models.values() if model.name in required]
        run_record = self._run_record(models, rebuild)
        source_dfs = self._raw(models)
        report = RunReport()
        for model in models:
            if self._needs[model.name] & report.blocking:
                report.skipped.append(model.name)
                continue
            shortcut = model.shortcut
            builder = shortcut if shortcut and shortcut.around in models else model
            input_dfs = [
                *map(source_dfs.get, model.sources),
                *map(self._built.get, builder.inputs),
            ]
            df = self._build(
                model, partial(builder.build, *input_dfs), run_record, rebuild
            )
            self._built[model.name] = (
                self._named(df, model.name) if model.is_published else df
            )
            violations = {
                column: count_key_violations(df, [column]).first()
                for column in {test.column for test in model.tests}
            }
            report.failures |= {
                (model.name, t): violations[t.column][t.name] for t in model.tests
            }
        return report

    @sampling_once()
    def trial(self, name: str, build: Callable[..., DataFrame]) -> dict[str, DataFrame]:
        """Dry-run a model with an alternative ``build``, along with its downstream models.

        Results are registered as ``trial_<model>`` views and read all other models as this project
        last built them. Published views and stored tables are not modified.
        """
        affected_models = [
            model
            for model in changed(list(self.models.values()), name, build=build)
            if name in self._needs[model.name] and model.name in self._built
        ]
        source_dfs = self._raw(affected_models)
        trial_dfs = {}
        for model in affected_models:
            input_dfs = [
                *map(source_dfs.get, model.sources),
                *map((self._built | trial_dfs).get, model.inputs),
            ]
            df = model.build(
                *input_dfs, *[None] * (model.materialization == "incremental")
            )
            trial_dfs[model.name] = self._named(
                materialize_if_large(df), f"trial_{model.name}"
            )
        return trial_dfs

    def refresh(self) -> None:
        """Refresh the published views to pick up new source files, without running any model."""
        for model in self.published:
            if self.spark.catalog.tableExists(model.name):
                self.spark.catalog.refreshTable(model.name)

    def _raw(self, models: Iterable[Model]) -> dict[str, DataFrame]:
        return self.sources.read_all(
            source for model in models for source in model.sources
        )

    def _named(self, df: DataFrame, name: str) -> DataFrame:
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def _build(
        self,
        model: Model,
        build: Callable[..., DataFrame],
        run_record: dict,
        rebuild: bool,
    ) -> DataFrame:
        if model.materialization in ("view", "inline"):
            return build()
        if model.materialization == "scratch":
            return materialize(build())
        table = self.table(model.name)
        if model.materialization == "incremental":
            run_incremental(table, build, rebuild)
        elif table.progress != run_record:
            table.replace(build(), run_record)
        return table.read()

    def _run_record(self, models: Sequence[Model], rebuild: bool) -> dict:
        """Return the metadata saved with each table: the run number and the run's planned tables.

        The latest run is resumed only if it planned the same tables and didn't write them all.
        """
        names = [model.name for model in models if model.materialization == "table"]
        records = [
            self.table(name).progress or {"run": 0, "tables": []} for name in names
        ]
        latest = max(records, key=lambda record: record["run"], default={"run": 0})
        was_interrupted = (
            any(record != latest for record in records) and latest["tables"] == names
        )
        if was_interrupted and not rebuild:
            return latest
        return {"run": latest["run"] + 1, "tables": names}
