"""Policy documents: versions, hashes, routing per job and drift.

A policy is a small YAML document. Its text is normalized the way a reader in
text mode sees it (CRLF and lone CR become LF) and identified by the SHA-256
of that text. Version and rules are read by a YAML parser, in one pass over this
small table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import yaml
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runaudit.functions import scoring
from runaudit.functions.text import sha256_hex
from runaudit.operators.quality import MAX_FRESHNESS_DAYS, METRIC_KEYS, MIN_COMPLETENESS

ACTIVE_VERSION = "1.1.0"


def normalize_newlines(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, "\r\n", "\n"), "\r", "\n")


@F.pandas_udf(T.StructType([T.StructField("version", T.StringType()),
                            T.StructField("instructions", T.ArrayType(T.StringType()))]))
def _read_policy(texts: pd.Series) -> pd.DataFrame:
    """Version and semantic instructions of each YAML text; every scalar stays text, so 1.10 is not 1.1."""
    def field(node: yaml.Node | None, name: str) -> yaml.Node | None:
        return dict((k.value, v) for k, v in node.value if isinstance(k, yaml.ScalarNode)).get(name) \
            if isinstance(node, yaml.MappingNode) else None

    def read(text: str | None) -> tuple[str | None, list[str]]:
        text = text or ""
        try:
            data = yaml.compose(text, yaml.BaseLoader)
        except yaml.YAMLError:
            data = None
        version, rules = field(data, "version"), field(field(data, "semantics"), "instructions")
        # a rule with a colon reads as a mapping: what its author wrote is the rule
        return (version.value or None if isinstance(version, yaml.ScalarNode) else None,
                [r.value if isinstance(r, yaml.ScalarNode) else text[r.start_mark.index:r.end_mark.index].strip()
                 for r in rules.value] if isinstance(rules, yaml.SequenceNode) else [])

    return pd.DataFrame([read(t) for t in texts], columns=["version", "instructions"])


def _section(text: Column, key: str) -> Column:
    """Indented lines below a top-level key."""
    return F.regexp_extract(text, rf"(?m)^{key}:[^\n]*\n((?:[ \t]+[^\n]*(?:\n|\z)|\n)*)", 1)


def _number_under(section: Column, key: str) -> Column:
    return F.regexp_extract(section, rf"(?m)^[ \t]+{key}:[ \t]*([0-9.]+)", 1).try_cast("double")


def policy_versions(policy_files: DataFrame, active_version: str = ACTIVE_VERSION) -> DataFrame:
    """Version, normalized text, hash and rule count of every policy document.

    Also carries the semantic instructions, scoring weights and severity
    bounds that the review and the weighted score read.
    """
    snap = normalize_newlines(F.col("policy_text"))
    base = policy_files.select("policy_path", snap.alias("policy_snapshot"), "modified_at") \
        .withColumn("_policy", _read_policy("policy_snapshot"))
    scoring, data_quality = (_section(F.col("policy_snapshot"), key) for key in ("scoring", "data_quality"))
    out = base.select(
        "policy_path",
        F.col("_policy.version").alias("policy_version"),
        sha256_hex(F.col("policy_snapshot")).alias("policy_hash"),
        "policy_snapshot",
        F.col("_policy.instructions").alias("semantic_instructions"),
        _number_under(scoring, "execution").alias("weight_execution"),
        _number_under(scoring, "data_quality").alias("weight_data_quality"),
        _number_under(scoring, "semantics").alias("weight_semantics"),
        _number_under(scoring, "critical").alias("bound_critical"),
        _number_under(scoring, "high").alias("bound_high"),
        _number_under(scoring, "medium").alias("bound_medium"),
        _number_under(data_quality, "minimum_completeness_ratio").alias("min_completeness"),
        _number_under(data_quality, "maximum_freshness_days").alias("max_freshness_days"),
        F.col("modified_at").alias("created_at"),
    )
    return out.select("*", F.size("semantic_instructions").alias("semantic_rules"),
                      F.coalesce(F.col("policy_version") == active_version, F.lit(False)).alias("active"))


def canonical_versions(versions: DataFrame) -> DataFrame:
    """One policy per version: copies with equal hash are one policy, and when
    a version has different texts the latest ``created_at`` wins."""
    w = Window.partitionBy("policy_version").orderBy(F.desc("created_at"), F.desc("policy_hash"))
    return (versions.filter(F.col("policy_version").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn"))


def with_policy(df: DataFrame, versions: DataFrame, version: str = ACTIVE_VERSION,
                columns: tuple[str, ...] = ("policy_hash", "policy_snapshot"),
                label: str | None = "policy_version") -> DataFrame:
    """Attach the columns of one policy version to every row.

    Rows are equi-joined on the version label against the canonical policy of
    that version: at most one row, so broadcasting it is bounded and no row is
    multiplied.
    """
    pol = (canonical_versions(versions).filter(F.col("policy_version") == version)
           .select(F.col("policy_version").alias("_policy_key"), *columns))
    out = df.withColumn("_policy_key", F.lit(version)).join(F.broadcast(pol), "_policy_key", "left")
    if label:
        out = out.withColumnRenamed("_policy_key", label)
    else:
        out = out.drop("_policy_key")
    return out


def route_policies(watched: DataFrame, versions: DataFrame, active_version: str = ACTIVE_VERSION) -> DataFrame:
    """The policy each watched job runs under, falling back to the active one."""
    canon = canonical_versions(versions).select("policy_version", "policy_hash")
    req = canon.select(F.col("policy_version").alias("requested_version"), F.col("policy_hash").alias("req_hash"))
    act = canon.where(F.col("policy_version") == active_version).select(F.col("policy_version").alias("_active"), F.col("policy_hash").alias("act_hash"))
    jobs = watched.select("job_id", F.col("policy_version").alias("requested_version"),
                          F.lit(active_version).alias("_active"))
    joined = jobs.join(req, "requested_version", "left").join(F.broadcast(act), "_active", "left")
    found = F.col("req_hash").isNotNull()
    return joined.select("job_id", "requested_version",
                         F.when(found, F.col("requested_version")).otherwise(F.lit(active_version))
                         .alias("policy_version"),
                         F.when(found, F.col("req_hash")).otherwise(F.col("act_hash")).alias("policy_hash"),
                         (~found).alias("fallback"))


def policy_impact(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Each run's score, severity and verdict under the limits of every policy version, beside its current ones.

    ``facts`` has the wide metrics and ``semantic_failed``. Runs that lie
    between the same limits of all policies get the same scores, so they are one
    class: the sorted limits cut each metric into intervals, the classes are
    scored under every policy, and each run looks its class up. A limit that a
    policy lacks is the current one.
    """
    current = F.struct(F.lit(MIN_COMPLETENESS).alias("completeness"), F.lit(MAX_FRESHNESS_DAYS).alias("freshness"),
                       *[F.lit(b).alias(n) for b, n in zip(scoring.DEFAULT_BOUNDS, ("critical", "high", "medium"), strict=True)])
    named = {"completeness": "min_completeness", "freshness": "max_freshness_days", "critical": "bound_critical",
             "high": "bound_high", "medium": "bound_medium"}
    policies = canonical_versions(versions).select(
        "policy_version", *[F.coalesce(F.col(column), current[name]).alias(name) for name, column in named.items()])
    # one row, as large as the list of versions
    limits = policies.agg(F.collect_list(F.struct(*policies.columns)).alias("policies")).select(
        "policies", F.array_sort(F.array_distinct(F.concat(F.col("policies.completeness"), F.array(current["completeness"])))).alias("low"),
        F.array_sort(F.array_distinct(F.concat(F.col("policies.freshness"), F.array(current["freshness"])))).alias("high"), F.lit(1).alias("all"))
    others = sum((~F.col(f"{k}_passed")).cast("int") for k in METRIC_KEYS if k not in ("completeness", "freshness_days"))
    # how many limits a metric meets: the interval it lies in
    classes = ["complete", "fresh", "others", "semantic_failed", "run_failed"]
    runs = facts.withColumn("all", F.lit(1)).join(F.broadcast(limits), "all").select(
        "source_run_id", F.size(F.filter("low", lambda x: F.col("completeness") >= x)).alias("complete"),
        F.size(F.filter("high", lambda x: F.col("freshness_days") <= x)).alias("fresh"), others.alias("others"), "semantic_failed",
        (F.col("result_state") != "SUCCESS").alias("run_failed"))

    def scored(limit):
        passed = F.col("complete") > F.array_position("low", limit["completeness"]) - 1, \
            F.col("fresh") > F.size("high") - F.array_position("high", limit["freshness"])
        failed = sum((~p).cast("int") for p in passed) + F.col("others") + F.col("semantic_failed").cast("int")
        score = scoring.risk_score(failed, F.col("semantic_failed"), F.col("run_failed"))
        return F.struct(score.alias("score"), scoring.severity(score, (limit["critical"], limit["high"], limit["medium"])).alias("severity"),
                        scoring.verdict(score).alias("verdict"))

    scores = runs.select(*classes).distinct().withColumn("all", F.lit(1)).join(F.broadcast(limits), "all") \
        .select(*classes, "low", "high", F.explode("policies").alias("policy")) \
        .select(*classes, "policy.policy_version", scored(F.col("policy")).alias("new"), scored(current).alias("now"))
    return runs.join(scores, classes).select(
        "source_run_id", "policy_version", "new.*", *[F.col(f"now.{c}").alias(f"current_{c}") for c in ("score", "severity", "verdict")],
        ((F.col("new.severity") != F.col("now.severity")) | (F.col("new.verdict") != F.col("now.verdict"))).alias("changed"))


def policy_drift(reports: DataFrame, routes: DataFrame, versions: DataFrame,
                 active_version: str = ACTIVE_VERSION) -> DataFrame:
    """Where the policy a report used differs from the one now routed to its job.

    Thousands of reports share a few pairs of policies, so each pair's lines are compared once.
    """
    texts = versions.select(F.col("policy_hash").alias("current_policy_hash"),
                            F.col("policy_snapshot").alias("current_snapshot")) \
        .dropDuplicates(["current_policy_hash"])
    rep = reports.select("source_run_id", "source_job_id", F.col("policy_hash").alias("report_policy_hash"))
    old = reports.select(F.col("policy_hash").alias("report_policy_hash"), F.col("policy_snapshot").alias("report_snapshot")) \
        .dropDuplicates(["report_policy_hash"])
    cur = routes.select(F.col("job_id").alias("source_job_id"), F.col("policy_hash").alias("routed_hash"))
    joined = with_policy(rep.join(cur, "source_job_id", "left"), versions, active_version,
                         columns=("policy_hash",), label=None) \
        .select("source_run_id", "report_policy_hash", F.coalesce("routed_hash", "policy_hash").alias("current_policy_hash"))
    pair = ["report_policy_hash", "current_policy_hash"]
    lines = {name: F.split(F.coalesce(name, F.lit("")), "\n") for name in ("current_snapshot", "report_snapshot")}
    changes = joined.select(*pair).distinct().where("report_policy_hash <> current_policy_hash") \
        .join(texts, "current_policy_hash", "left").join(old, "report_policy_hash", "left") \
        .select(*pair, F.array_except(lines["current_snapshot"], lines["report_snapshot"]).alias("added"),
                F.array_except(lines["report_snapshot"], lines["current_snapshot"]).alias("removed"))
    empty = F.array().cast("array<string>")
    return joined.join(changes, pair, "left").select(
        "source_run_id", *pair, (~F.col("report_policy_hash").eqNullSafe(F.col("current_policy_hash"))).alias("drifted"),
        F.coalesce("added", empty).alias("added_lines"), F.coalesce("removed", empty).alias("removed_lines"))


def line_changes(old: list[str], new: list[str]) -> list[tuple[str, int | None, int | None, str]]:
    """The fewest lines to remove from ``old`` and add to it that give ``new``: ``(change, old line, new line, text)``.

    The other lines are a longest common subsequence. A line that moved is
    removed in one place and added in the other; at one place, removals come first.
    """
    numbers: dict[str, int] = {}
    a, b = (np.array([numbers.setdefault(line, len(numbers)) for line in text], np.int64) for text in (old, new))
    common = np.zeros(len(b) + 1, np.int64)  # lines that what is left of both texts has in common, by place in the new one
    remove = []
    for line in a[::-1]:
        below, common = common, common.copy()
        common[:-1] = np.maximum(below[:-1], below[1:] + (b == line))
        common = np.maximum.accumulate(common[::-1])[::-1]
        remove.append(below[:-1] >= common[1:])
    remove.reverse()
    i = j = 0
    changes = []
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and remove[i][j]):
            i += 1
            changes.append(("removed", i, None, old[i - 1]))
        else:
            j += 1
            changes.append(("added", None, j, new[j - 1]))
    return changes


def policy_changes(drift: DataFrame, versions: DataFrame) -> DataFrame:
    """Each changed line between the policies of ``drift``, in order, with the number of reports it concerns.

    Thousands of reports share a few pairs of policies, so each pair is compared once. ``report_line`` numbers the
    lines of the policy that the reports used, ``current_line`` those of the one now in force, both from 1.
    """
    texts = versions.select("policy_hash", F.split("policy_snapshot", "\n").alias("lines")).dropDuplicates(["policy_hash"])
    pair = ["report_policy_hash", "current_policy_hash"]
    compare = F.udf(lambda old, new: line_changes(old, new), "array<struct<change string, report_line int, current_line int, text string>>")
    pairs = drift.where("drifted").groupBy(*pair).agg(F.count("*").alias("n_reports"))
    for name in pair:
        pairs = pairs.join(texts.select(F.col("policy_hash").alias(name), F.col("lines").alias(f"{name}_lines")), name)
    return pairs.select(*pair, "n_reports", F.posexplode(compare(*[f"{name}_lines" for name in pair])).alias("at", "line")) \
        .select(*pair, (F.col("at") + 1).alias("change_no"), "line.*", "n_reports")
