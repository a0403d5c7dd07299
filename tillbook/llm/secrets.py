"""Incrementally scan text history for credentials, scanning each distinct content only once.

Texts are content-addressed by their SHA-256 hash (``blob``). A ledger records which rule versions
have scanned each blob and what they found. It stores only offsets, never the secrets themselves.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.documents import pack_rows, text_or_empty, unpack_rows
from tillbook.llm.steps import materialize
from tillbook.operators.joins import matching
from tillbook.storage import scratch_scope, target_or_scratch
from tillbook.storage.files import Folder

_LEDGER_SCHEMA = """
    blob string,
    versions array<string>,
    findings array<struct<version: string, start: long, end: long>>
"""


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping matches are reported as secrets of type ``kind``.

    A match is dropped if its capture ``group`` is shorter than ``min_length``. The pattern must not
    match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, so editing a rule triggers a rescan of every blob."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of private keys, JWTs, service tokens and URL credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{20,})*+",
    ),
    # Consume and drop a standalone header, so the regex doesn't retry at each "eyJ" inside it.
    SecretRule("web_token", r"eyJ[\w-]{8,}+(\.eyJ[\w-]{8,}+\.[\w-]{16,}+)?", group=1),
    SecretRule(
        "service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def scan_secrets(
    history: DataFrame, ledger: str | None = None, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan ``history`` for secrets and add ``blob`` and ``findings`` columns to each row.

    ``history`` must have a ``text`` column and may have others, such as path and commit. Each
    finding has a ``kind`` and ``start`` and ``end`` offsets in code points (end exclusive). Findings
    are sorted by start, then by rule. Null or empty texts have no findings, and duplicate rows are
    preserved, each with its findings.

    Only (blob, rule version) pairs missing from the ``ledger`` directory are scanned, and the
    results are appended to it. An interrupted run leaves valid entries. If no directory is given,
    a temporary ledger is used for this call.
    """
    spark = history.sparkSession
    ledger = target_or_scratch(spark, ledger)
    rules = list(dict.fromkeys(rules))
    blob = sha2(text_or_empty(), 256).alias("blob")
    with scratch_scope():
        _update_ledger(
            history.select(blob, text_or_empty().alias("text")), ledger, rules
        )
    # Materialize the findings so AQE can split skewed join partitions when many paths share a blob.
    findings = materialize(_get_current_findings(read_ledger(spark, ledger), rules))
    joined_df = pack_rows(history, blob).join(findings, "blob", "left")
    return unpack_rows(
        joined_df, blob=col("blob"), findings=coalesce("findings", array())
    )


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ledger: one row per ``blob`` scan, with the rule ``versions`` and their ``findings``."""
    folder = Folder(spark, ledger)
    folder.file_system.mkdirs(folder.hadoop_path)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger)


def _update_ledger(texts: DataFrame, ledger: str, rules: Sequence[SecretRule]) -> None:
    ledger_df = read_ledger(texts.sparkSession, ledger)
    versions = lit([rule.version for rule in rules])
    if ledger_df.isEmpty():
        pending_df = texts.dropDuplicates(["blob"]).withColumn("versions", versions)
    else:
        scanned_df = ledger_df.groupBy("blob").agg(
            flatten(collect_set("versions")).alias("seen")
        )
        missing_versions = array_except(versions, coalesce("seen", array())).alias(
            "versions"
        )
        blobs_df = texts.select("blob").distinct().join(scanned_df, "blob", "left")
        unscanned_df = materialize(
            blobs_df.select("blob", missing_versions).filter(size("versions") > 0)
        )
        if unscanned_df.isEmpty():
            return
        texts = matching(texts, unscanned_df.select("blob"), exact=False)
        pending_df = texts.dropDuplicates(["blob"]).join(unscanned_df, "blob")
    _scan_pending_blobs(pending_df, rules).write.mode("append").parquet(ledger)


def _scan_pending_blobs(
    pending_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Scan blobs and return ledger entries. End offsets are running totals of gap and match lengths."""
    matches = pending_df.select(
        "blob",
        "versions",
        posexplode_outer(concat(*map(_extract_matches, rules))).alias(
            "number", "match"
        ),
    ).select("blob", "versions", "number", "match.*")
    running_window = Window.partitionBy("blob", "version").orderBy("number")
    offsets_df = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    finding = struct("version", (col("end") - col("length")).alias("start"), "end")
    return offsets_df.groupBy("blob", "versions").agg(
        collect_list(when(col("is_secret"), finding)).alias("findings")
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Extract matches and their preceding gaps from ``text``, if the rule's version is pending."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("group"),
    )

    def to_match_struct(segment: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (length(segment["group"]) >= rule.min_length).alias("is_secret"),
        )

    should_extract = array_contains("versions", rule.version) & rlike("text", pattern)
    return when(should_extract, transform(segments, to_match_struct)).otherwise(array())


def _get_current_findings(
    ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob's findings for ``rules``, ignoring those from obsolete rule versions."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("version")
    )
    findings_df = (
        ledger_df.select("blob", inline("findings"))
        .withColumn("rule", rule_position.cast("int"))
        .filter(col("rule") > 0)
    )

    def resolve_kind(finding: Column) -> Column:
        kind = element_at(lit([rule.kind for rule in rules]), finding["rule"])
        return struct(
            kind.alias("kind"),
            *(finding[field].alias(field) for field in ("start", "end"))
        )

    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
    return findings_df.groupBy("blob").agg(
        transform(sorted_findings, resolve_kind).alias("findings")
    )
