"""The watched-jobs registry and its console commands.

Commands (``register`` and ``patch``) apply in ``seq`` order, each against
the registry left by the earlier accepted ones. That looks sequential, but
only two facts ever depend on earlier commands, and both are running
aggregates over a job's earlier commands:

* whether the job is registered: it was in the registry, or an earlier
  register passed its checks (register checks depend on nothing earlier);
* for a job the caller cannot see, whether it is still enabled: a patch that
  would leave such a job enabled is rejected, so once an accepted patch
  disables it, it stays disabled.

So acceptance is a window per job, and the state after each accepted command
is a ``last(..., ignorenulls)`` window over the accepted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runaudit.functions.text import actor, display_job_name, strip_ws, valid_version
from runaudit.operators.common import global_position, key_ranges
from runaudit.sources.store import write_part
from runaudit.schemas import AUDIT_DETAILS

DEFAULT_VERSION = "1.1.0"
REGISTRY_COLUMNS = ["job_id", "job_name", "enabled", "status", "policy_version", "output_table_overrides",
                    "added_by", "added_at", "updated_at"]


_ALL_EARLIER = (Window.unboundedPreceding, -1)


def _range_offsets(ranged: DataFrame, *aggs: Column) -> DataFrame:
    """``aggs`` per job and range, and the window over a job's earlier ranges."""
    per_range = ranged.groupBy("job_id", "_range").agg(*aggs)
    earlier = Window.partitionBy("job_id").orderBy("_range").rowsBetween(*_ALL_EARLIER)
    return per_range, earlier


def _join_ranges(ranged: DataFrame, offsets: DataFrame) -> DataFrame:
    # a NULL job id is a group of its own, as in a window
    cond = [ranged["job_id"].eqNullSafe(offsets["_o_job"]), ranged["_range"] == offsets["_o_range"]]
    return ranged.join(offsets, cond, "left").drop("_o_job", "_o_range")


def _with_earlier_any(commands: DataFrame, flags: list[str]) -> DataFrame:
    """Add ``<flag>_before``: whether any earlier command of the job set the flag.

    Commands are range-partitioned on ``(job_id, seq)``, so a job with a huge
    share of all commands spreads over many tasks; each range answers for its
    own rows and the job's earlier ranges fill in the rest.
    """
    ranged = key_ranges(commands, "job_id", [F.col("seq")])
    local = Window.partitionBy("_range", "job_id").orderBy("seq").rowsBetween(*_ALL_EARLIER)
    for f in flags:
        ranged = ranged.withColumn(f"_l{f}", F.max(f).over(local))
    ranged = write_part(ranged, "registry-commands")
    per_range, earlier = _range_offsets(ranged, *[F.max(f).alias(f"_r{f}") for f in flags])
    offsets = per_range.select(F.col("job_id").alias("_o_job"), F.col("_range").alias("_o_range"),
                               *[F.max(f"_r{f}").over(earlier).alias(f"_p{f}") for f in flags])
    out = _join_ranges(ranged, offsets)
    for f in flags:
        out = out.withColumn(f"{f}_before", F.coalesce(F.col(f"_l{f}"), F.lit(False))
                             | F.coalesce(F.col(f"_p{f}"), F.lit(False)))
    return out.drop("_range", *[f"_l{f}" for f in flags], *[f"_p{f}" for f in flags])


def command_decisions(commands: DataFrame, watched: DataFrame, jobs: DataFrame,
                      default_version: str = DEFAULT_VERSION) -> DataFrame:
    """Every command with ``reject_reason`` (NULL when accepted) and its inputs."""
    visible = jobs.select("job_id", display_job_name(F.col("job_id"), F.col("job_name")).alias("visible_name"),
                          F.lit(True).alias("_visible"))
    initial = watched.select("job_id", F.lit(True).alias("_registered"),
                             F.coalesce("enabled", F.lit(False)).alias("_init_enabled"))
    c = commands.join(visible, "job_id", "left").join(initial, "job_id", "left")
    is_visible = F.coalesce("_visible", F.lit(False))
    in_registry = F.coalesce("_registered", F.lit(False))
    given = strip_ws(F.col("policy_version"))
    reg_version = strip_ws(F.coalesce(F.col("policy_version"), F.lit(default_version)))
    is_reg, is_patch = F.col("kind") == "register", F.col("kind") == "patch"
    reg_reason = (F.when(F.col("job_id") <= 0, "invalid_job_id")
                  .when(~valid_version(reg_version), "invalid_policy_version")
                  .when(~is_visible, "job_not_visible"))
    empty = F.col("enabled").isNull() & F.col("policy_version").isNull()
    bad_version = F.col("policy_version").isNotNull() & ~valid_version(given)
    c = c.withColumn("_reg_ok", is_reg & reg_reason.isNull())
    c = c.withColumn("_disables", is_patch & ~empty & ~bad_version & in_registry
                     & F.coalesce(F.col("enabled") == F.lit(False), F.lit(False)))
    c = _with_earlier_any(c, ["_reg_ok", "_disables"])
    registered_before = in_registry | F.col("_reg_ok_before")
    disabled_before = F.col("_disables_before")
    current_if_hidden = F.coalesce("_init_enabled", F.lit(False)) & ~disabled_before
    resulting = F.coalesce(F.col("enabled"), current_if_hidden)
    patch_reason = (F.when(empty, "empty_patch").when(~registered_before, "not_registered")
                    .when(bad_version, "invalid_policy_version")
                    .when(resulting & ~is_visible, "job_not_visible"))
    reason = F.when(is_reg, reg_reason).when(is_patch, patch_reason).otherwise(F.lit("unknown_command"))
    return c.select("seq", "kind", "job_id", "enabled", "event_time", "visible_name",
                    reason.alias("reject_reason"), reg_version.alias("register_version"),
                    given.alias("patch_version"), actor(F.col("email"), F.col("user_name")).alias("actor"))


def validate_registry_commands(decisions: DataFrame) -> DataFrame:
    return decisions.select("seq", "job_id", "kind", F.col("reject_reason").isNull().alias("accepted"),
                            "reject_reason")


def applied_commands(decisions: DataFrame, watched: DataFrame) -> DataFrame:
    """Accepted commands with the job's state before and after each one."""
    init = watched.select("job_id", F.col("job_name").alias("_i_name"), F.col("enabled").alias("_i_enabled"),
                          F.col("policy_version").alias("_i_version"), F.lit(True).alias("_known"))
    is_reg = F.col("kind") == "register"
    acc = (decisions.filter(F.col("reject_reason").isNull()).join(init, "job_id", "left")
           .withColumn("_set_enabled", F.when(is_reg, F.lit(True)).otherwise(F.col("enabled")))
           .withColumn("_set_version", F.when(is_reg, F.col("register_version")).otherwise(F.col("patch_version")))
           .withColumn("_set_name", F.when(is_reg, F.col("visible_name"))))
    # a job's commands are spread over ranges of (job_id, seq); each range
    # folds its own rows, the job's earlier ranges supply the state before it
    ranged = key_ranges(acc, "job_id", [F.col("seq")])
    upto = Window.partitionBy("_range", "job_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    ordered = Window.partitionBy("_range", "job_id").orderBy("seq")
    reg = F.when(is_reg, F.struct(F.col("actor").alias("by"), F.col("event_time").alias("at")))
    ranged = ranged.select(
        "*",
        F.last("_set_enabled", ignorenulls=True).over(upto).alias("_le"),
        F.last("_set_version", ignorenulls=True).over(upto).alias("_lv"),
        F.last("_set_name", ignorenulls=True).over(upto).alias("_ln"),
        F.first(reg, ignorenulls=True).over(upto).alias("_lf"),
        F.row_number().over(ordered).alias("_lrn"))
    ranged = ranged.withColumn("_lprev", F.lag("_le").over(ordered))
    ranged = write_part(ranged, "registry-applied")

    def last_set(c: str) -> Column:
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq")))

    per_range, earlier = _range_offsets(
        ranged, last_set("_set_enabled").alias("_re"), last_set("_set_version").alias("_rv"),
        last_set("_set_name").alias("_rn"), F.min_by(reg, F.when(is_reg, F.col("seq"))).alias("_rf"),
        F.count("*").alias("_rc"))
    whole = Window.partitionBy("job_id")
    offsets = per_range.select(
        F.col("job_id").alias("_o_job"), F.col("_range").alias("_o_range"),
        F.last("_re", ignorenulls=True).over(earlier).alias("_pe"),
        F.last("_rv", ignorenulls=True).over(earlier).alias("_pv"),
        F.last("_rn", ignorenulls=True).over(earlier).alias("_pn"),
        F.first("_rf", ignorenulls=True).over(earlier).alias("_pf"),
        F.coalesce(F.sum("_rc").over(earlier), F.lit(0)).alias("_pc"),
        F.sum("_rc").over(whole).alias("_tc"))
    acc = _join_ranges(ranged, offsets)
    position = F.col("_pc") + F.col("_lrn")
    prev_set = F.when(F.col("_lrn") > 1, F.coalesce("_lprev", "_pe")).otherwise(F.col("_pe"))
    acc = acc.select(
        "*",
        F.coalesce("_le", "_pe", "_i_enabled", F.lit(False)).alias("enabled_after"),
        F.coalesce("_lv", "_pv", "_i_version").alias("version_after"),
        F.coalesce("_ln", "_pn", "_i_name").alias("name_after"),
        F.coalesce("_pf", "_lf").alias("first_register"),
        (F.col("_tc") - position + 1).cast("int").alias("_from_last"),
        F.when(position > 1, F.coalesce(prev_set, "_i_enabled", F.lit(False)))
        .otherwise(F.col("_i_enabled")).alias("enabled_before"))
    return acc.drop("_range", "_le", "_lv", "_ln", "_lf", "_lrn", "_lprev",
                    "_pe", "_pv", "_pn", "_pf", "_pc", "_tc")


def apply_registry_commands(watched: DataFrame, applied: DataFrame) -> DataFrame:
    """The registry after all accepted commands, one row per job."""
    last = applied.filter(F.col("_from_last") == 1)
    changed = last.join(watched.select("job_id", "output_table_overrides", "added_by", "added_at"), "job_id",
                        "left")
    known = F.coalesce("_known", F.lit(False))
    updated = changed.select(
        "job_id", F.col("name_after").alias("job_name"), F.col("enabled_after").alias("enabled"),
        F.when(F.col("enabled_after"), "ACTIVE").otherwise("PAUSED").alias("status"),
        F.col("version_after").alias("policy_version"),
        F.when(known, F.col("output_table_overrides")).alias("output_table_overrides"),
        F.when(known, F.col("added_by")).otherwise(F.col("first_register.by")).alias("added_by"),
        F.when(known, F.col("added_at")).otherwise(F.col("first_register.at")).alias("added_at"),
        F.col("event_time").alias("updated_at"))
    untouched = watched.join(last.select("job_id"), "job_id", "left_anti")
    return untouched.select(*REGISTRY_COLUMNS).unionByName(updated.select(*REGISTRY_COLUMNS))


def registry_audit_events(applied: DataFrame) -> DataFrame:
    """One audit event per accepted command."""
    is_reg = F.col("kind") == "register"
    before = F.coalesce(F.col("enabled_before"), F.lit(False))
    after = F.col("enabled_after")
    action = (F.when(is_reg, "REGISTERED").when(~before & after, "ACTIVATED")
              .when(before & ~after, "PAUSED").otherwise("POLICY_UPDATED"))
    details = F.when(is_reg, F.struct(F.col("name_after").alias("job_name"),
                                      F.col("version_after").alias("policy_version"),
                                      F.lit(None).cast("boolean").alias("enabled"))) \
        .otherwise(F.struct(F.lit(None).cast("string").alias("job_name"),
                            F.col("version_after").alias("policy_version"), after.alias("enabled")))
    return applied.select(
        F.sha2(F.concat(F.lit("registry-command:"), F.col("seq").cast("string")), 256).alias("event_id"),
        "seq", "job_id", action.alias("action"), "actor", details.alias("details"), "event_time")


def parse_details(details_json: Column) -> Column:
    """Audit details; missing or malformed JSON gives an empty object."""
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in AUDIT_DETAILS.fields])
    return F.coalesce(F.from_json(details_json, AUDIT_DETAILS), empty)


def latest_audit(events: DataFrame, limit: int = 30) -> DataFrame:
    """Newest audit events with parsed details (events carry ``details_json``)."""
    limit = max(1, min(100, int(limit)))
    return (events.orderBy(F.desc("event_time"), F.desc("seq")).limit(limit)
            .select("event_id", "seq", "job_id", "action", "actor",
                    parse_details(F.col("details_json")).alias("details"), "event_time"))


def search_jobs(jobs: DataFrame, watched: DataFrame, term: str = "ltv", limit: int = 40) -> DataFrame:
    """Visible jobs whose name or id contains the term, marking watched ones."""
    needle = term.strip().lower()
    limit = max(1, min(100, int(limit)))
    name = display_job_name(F.col("job_id"), F.col("job_name"), empty_as_missing=True)
    hit = (F.lit(needle == "") | F.lower(name).contains(F.lit(needle))
           | F.col("job_id").cast("string").contains(F.lit(needle)))
    marks = watched.select("job_id", F.lit(True).alias("_w")).distinct()
    return (jobs.filter(hit).orderBy("job_id").limit(limit)
            .join(marks, "job_id", "left")
            .select("job_id", name.alias("job_name"), F.lit(True).alias("permission_ready"),
                    F.coalesce("_w", F.lit(False)).alias("registered")))


def registry_status(watched: DataFrame, jobs: DataFrame, cursors: DataFrame) -> DataFrame:
    """Each watched job with its cursor, access readiness and refreshed name, in display order."""
    visible = jobs.select("job_id", display_job_name(F.col("job_id"), F.col("job_name"), empty_as_missing=True).alias("_vname"),
                          F.lit(True).alias("_visible"))
    cur = cursors.select("job_id", "last_run_id", "last_checked_at", F.col("status").alias("watcher_status"))
    joined = watched.join(visible, "job_id", "left").join(cur, "job_id", "left")
    out = joined.select("job_id", F.coalesce("_vname", "job_name").alias("job_name"), "enabled", "status",
                        "policy_version", "added_by", "added_at", "updated_at", "last_run_id", "last_checked_at",
                        "watcher_status", F.coalesce("_visible", F.lit(False)).alias("permission_ready"))
    return global_position(out, [F.col("enabled").desc_nulls_last(), F.col("updated_at").desc(),
                                 F.col("job_id").asc()])


def registry_kpis(watched: DataFrame, jobs: DataFrame) -> DataFrame:
    visible = jobs.select("job_id", F.lit(True).alias("_visible")).distinct()
    return watched.join(visible, "job_id", "left").agg(
        F.count("*").alias("watched_jobs"),
        F.count_if(F.coalesce("enabled", F.lit(False))).alias("active_jobs"),
        F.count_if(~F.coalesce("enabled", F.lit(False))).alias("paused_jobs"),
        F.count_if(F.col("_visible").isNull()).alias("inaccessible_jobs"))


def access_gaps(watched: DataFrame, jobs: DataFrame, run_tasks: DataFrame, source_files: DataFrame) -> DataFrame:
    """Missing access to watched jobs and to the notebooks of their current definitions, one row each.

    Paused jobs count, since access is needed before they are switched on. A
    notebook is readable if any of its exports has content, even empty content.
    """
    ids = watched.select("job_id").distinct()
    none = F.lit(None).cast("string")
    unseen = ids.join(jobs.select("job_id"), "job_id", "left_anti").select(
        "job_id", F.lit("CAN_VIEW").alias("permission"), none.alias("source_path"), none.alias("error"))
    notebooks = (run_tasks.filter(F.col("run_id").isNull() & F.col("source_path").isNotNull())
                 .select("job_id", "source_path").join(ids, "job_id", "left_semi").distinct())
    exports = source_files.select("source_path", F.col("content").isNotNull().alias("readable"), "error")
    unread = (notebooks.join(exports, "source_path", "left").groupBy("job_id", "source_path")
              .agg(F.coalesce(F.bool_or("readable"), F.lit(False)).alias("readable"), F.max("error").alias("error"))
              .filter(~F.col("readable"))
              .select("job_id", F.lit("CAN_READ").alias("permission"), "source_path", "error"))
    return unseen.unionByName(unread)
