"""Mix corpus sources to target weights by upsampling small sources and downsampling large ones.

Each source first contributes as many full epochs as fit in its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, 2006): each document's key is an exponential
variate divided by its quality, and documents are selected in key order until the target is met.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    ln,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.documents import pack_rows, text_or_empty, unpack_rows, word_count
from tillbook.llm.steps import materialize, materialize_with_cleanup
from tillbook.operators.joins import lookup

Weights = Mapping[str | None, float] | Sequence[float]

# Log keys are bucketed into coarse bands, and one coarse band is then split into fine bands. A fine
# band is expected to hold at most 1/10,000 of a source's documents.
_BANDS_PER_UNIT = (16, 4096)

_LEAST_QUALITY, _GREATEST_QUALITY = 1e-300, 1e300


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the mix, adding ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    A total of ``budget`` times the corpus size is allocated to the sources by ``weights``: either a
    mapping, where unlisted sources have weight 0, or a list cycled over the sorted sources, nulls
    last. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight. ``taken`` is ``copies`` times ``size``; its total
    per source is within half a document of ``target``.

    ``size`` defaults to the word count and ``quality`` to 1. Null or negative sizes are treated as
    0, and such documents get no copies. Documents without a positive quality are sampled last. A
    null source is treated as its own source. Rows with the same id, size and quality are sampled
    together. The result is deterministic for given rows and ``seed``.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    quality = lit(1.0) if quality is None else quality.cast("double")
    packed_df = pack_rows(
        docs, col("source"), size.alias("size"), quality.alias("quality")
    )
    packed_df = packed_df.withColumn("key", _log_sampling_key(seed))

    def build_plan() -> DataFrame:
        keys = materialize(packed_df.select("source", "size", "key"))
        targets = materialize(
            _compute_source_targets(keys, weights, budget, max_epochs)
        )
        return lookup(
            targets,
            _compute_sampling_cutoffs(keys, targets),
            "source",
            nulls_match=True,
        )

    packed_df = lookup(
        packed_df,
        materialize_with_cleanup(docs.sparkSession, build_plan),
        "source",
        nulls_match=True,
    )
    sampled_copies = when(col("key") < col("cutoff"), 1).otherwise(0)
    copies = when(col("size") > 0, col("epochs") + sampled_copies).otherwise(0)
    return unpack_rows(
        packed_df,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=copies,
        taken=copies * col("size"),
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode each document into one row per copy, with a 1-based ``epoch`` number."""
    selected_df = mixed_df.filter(col("copies") > 0)
    return selected_df.withColumn("epoch", explode(sequence(lit(1), col("copies"))))


def prose_ratio() -> Column:
    """Return a simple quality score: the fraction of characters that are not digits or markup."""
    text = text_or_empty()
    noise_count = regexp_count(text, lit(r"[0-9#*$%&|<>!=_{}]"))
    return 1 - try_divide(noise_count, length(text))


def _log_sampling_key(seed: int) -> Column:
    """Return log(exponential variate / quality), using a hash so the variate is deterministic."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id", "size"), 12)
    uniform = (bits + 0.5) / 2.0**52
    quality = greatest(nanvl("quality", lit(0.0)), lit(_LEAST_QUALITY))
    return ln(-ln(uniform)) - ln(least(quality, lit(_GREATEST_QUALITY)))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return coalesce(*weight_cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def _compute_source_targets(
    keys: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and a ``remainder``.

    Uses water-filling: sources reach their caps in order of cap / weight. Capping each prefix of
    that order gives a level (size per unit of weight) for the remaining sources, and the highest
    level is where redistribution converges. The unpartitioned windows see only one row per source.
    """
    sources = keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns(
        {
            "weight": _source_weight(weights),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source")
    capped_size = F.sum("cap").over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = Window.orderBy(
        try_divide("cap", "weight").desc_nulls_first(), desc("source")
    )
    uncapped_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = F.sum("source_size").over(global_window) * float(
        budget
    ) - coalesce(capped_size, lit(0.0))
    levels = sources.withColumn("level", try_divide(remaining_budget, uncapped_weight))
    max_level = coalesce(F.max("level").over(global_window), lit(0.0))
    targets = levels.withColumn("target", least("cap", col("weight") * max_level))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return targets.select(
        "source",
        "source_size",
        "target",
        epochs.alias("epochs"),
        (col("target") - epochs * col("source_size")).alias("remainder"),
    )


def _compute_sampling_cutoffs(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the key cutoff for each source such that the documents below it fill the remainder.

    The prefix sum runs over the totals of successively narrower key bands, then over the documents
    in the band containing the cutoff. This avoids sorting an entire source in one task.
    """

    def compute_prefix_sums(
        df: DataFrame, order_col: str, *extra_cols: str
    ) -> DataFrame:
        running_total = F.sum(F.sum("size")).over(
            Window.partitionBy("source").orderBy(order_col)
        )
        return df.groupBy("source", order_col, *extra_cols).agg(
            F.sum("size").alias("own"), (running_total - F.sum("size")).alias("before")
        )

    remaining = col("remainder") - col("before")
    candidates = keys
    remainders = targets.select("source", "remainder")
    for bands_per_unit in _BANDS_PER_UNIT:
        banded = candidates.drop("remainder").withColumn(
            "band", floor(keys.key * bands_per_unit)
        )
        cutoff_bands = materialize(
            lookup(
                compute_prefix_sums(banded, "band"),
                remainders,
                "source",
                nulls_match=True,
            )
            .filter((remaining >= 0) & (remaining < col("own")))
            .select("source", "band", remaining.alias("remainder"))
        )
        candidates = lookup(
            banded, cutoff_bands, ["source", "band"], "inner", nulls_match=True
        )
        remainders = cutoff_bands.drop("band")
    min_excluded_key = F.min(when(remaining < col("own") / 2, col("key")))
    band_upper_bound = (F.max("band") + 1) / bands_per_unit
    return (
        compute_prefix_sums(candidates, "key", "band", "remainder")
        .groupBy("source")
        .agg(coalesce(min_excluded_key, band_upper_bound).alias("cutoff"))
    )
