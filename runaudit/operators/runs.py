"""Run listings: one typed row per run, run pages, trends and duration baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runaudit.operators.common import running_sum
from runaudit.sources.store import write_part

EPOCH = "1970-01-01 00:00:00"


def scenario_parameter(parameters: Column, name: str = "scenario", default: str = "unknown") -> Column:
    """Value of the last parameter called ``name``; ``default`` when there is none.

    Job parameters are a name/value list in which a later duplicate wins, so
    this is not a map lookup. A matching entry with a NULL value gives NULL.
    """
    hits = F.filter(parameters, lambda p: p["name"] == F.lit(name))
    return F.when(F.size(hits) > 0, F.element_at(hits, -1)["value"]).otherwise(F.lit(default))


def end_time_of(end_ms: Column) -> Column:
    """End instant; a run without an end time sorts at the epoch."""
    return F.timestamp_millis(F.coalesce(end_ms, F.lit(0)))


def latest_known(col: str, order: str = "listed_at") -> Column:
    """The value of ``col`` in the latest listing where it is not NULL."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))


def normalize_runs(raw_runs: DataFrame, extended: bool = False) -> DataFrame:
    """One typed row per run from repeated listings.

    Each field takes its value from the latest listing in which it is known
    (listings of a run normally agree; when a poll missed a field, a later
    or earlier poll fills it). Times, duration, result and scenario are
    derived after that choice; ``first_listed_at`` is the earliest listing.
    """
    fields = ["job_id", "start_ms", "end_ms", "life_cycle_state", "result_state", "parameters"]
    extra = ["setup_ms", "queue_ms", "execution_ms", "state_message"] if extended else []
    per_run = raw_runs.groupBy("run_id").agg(
        *[latest_known(c).alias(c) for c in fields + extra],
        F.min("listed_at").alias("first_listed_at"))
    return per_run.select(
        "run_id", "job_id",
        F.when(F.col("start_ms").isNotNull(), F.timestamp_millis("start_ms")).alias("start_time"),
        end_time_of(F.col("end_ms")).alias("end_time"),
        F.greatest(F.lit(0).cast("long"),
                   F.coalesce("end_ms", F.lit(0)) - F.coalesce("start_ms", F.lit(0))).alias("duration_ms"),
        "life_cycle_state",
        F.coalesce("result_state", F.lit("UNKNOWN")).alias("result_state"),
        scenario_parameter(F.col("parameters")).alias("scenario"),
        "first_listed_at", *extra)


def recent_runs(runs: DataFrame, n: int = 25) -> DataFrame:
    """Latest ``n`` runs of every job, newest first.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so a job with a huge history ships only ``n`` rows per task.
    """
    w = Window.partitionBy("job_id").orderBy(F.desc("end_time"), F.desc("run_id"))
    return (runs.select("job_id", "run_id", "end_time", "result_state")
            .withColumn("rn", F.row_number().over(w))
            .filter(F.col("rn") <= n))


def job_failure_trend(runs: DataFrame) -> DataFrame:
    """Daily run count, failures and mean duration per job."""
    failed = F.col("result_state") != "SUCCESS"
    return (runs.groupBy("job_id", F.to_date("end_time").alias("day"))
            .agg(F.count("*").alias("runs"), F.count_if(failed).alias("failed_runs"),
                 F.avg("duration_ms").alias("mean_duration_ms"))
            .withColumn("failure_rate", F.col("failed_runs") / F.col("runs"))
            .select("job_id", "day", "runs", "failed_runs", "failure_rate", "mean_duration_ms"))


def listing_lag_by_job(raw_runs: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """How long runs take to appear in the listing, per job."""
    per_run = (raw_runs.groupBy("run_id")
               .agg(latest_known("job_id").alias("job_id"), latest_known("end_ms").alias("end_ms"),
                    F.min("listed_at").alias("first_listed_at"),
                    F.count_distinct("listed_at").alias("listings"))
               .filter(F.col("end_ms").isNotNull()))
    lag_us = F.unix_micros("first_listed_at") - F.col("end_ms") * 1000
    per_run = per_run.withColumn("lag_s", F.floor(lag_us / F.lit(1_000_000)).cast("long"))
    return (per_run.groupBy("job_id")
            .agg(F.count("*").alias("runs"), F.max("lag_s").alias("max_lag_s"),
                 F.count_if(F.col("lag_s") > late_after_s).alias("late_runs"),
                 F.count_if(F.col("listings") > 1).alias("relisted_runs")))


def approx_job_durations(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Duration percentiles per job from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per job and merges partial
    sketches across tasks, so a job with a huge run count needs no sort of its
    runs; with this accuracy the rank error is 1/10,000 of the job's runs.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (runs.groupBy("job_id")
            .agg(F.count("*").alias("runs"), q.alias("q"))
            .select("job_id", "runs", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                    F.col("q")[2].alias("p99_ms")))


# --- duration baselines -------------------------------------------------------

DIMENSIONS = [("setup", "setup_ms"), ("queue", "queue_ms"), ("execution", "execution_ms"),
              ("total", "duration_ms")]


def _sorted_median(arr: Column) -> Column:
    """Median of an ascending array of doubles (mean of the middle two when even)."""
    n = F.size(arr)
    mid = F.floor(n / 2).cast("int")
    odd = F.element_at(arr, mid + 1)
    even = (F.element_at(arr, F.greatest(mid, F.lit(1))) + F.element_at(arr, mid + 1)) / 2
    return F.when(n == 0, None).when(n % 2 == 1, odd).otherwise(even)


def success_positions(runs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number each job's successful runs and count the successes before every run.

    A job's runs are put in ``(end_time, run_id)`` order by range partitioning,
    so a job with a huge history is spread over many tasks instead of one.
    Each range counts locally; the counts of a job's earlier ranges (one small
    row per job and range) give the offset. Adds ``success_rank`` (successes
    only) and ``prior_successes`` (all runs).
    """
    n = partitions or runs.sparkSession.sparkContext.defaultParallelism
    order = [F.col("job_id"), F.col("end_time"), F.col("run_id")]
    ok = (F.col("result_state") == "SUCCESS").cast("long")
    ranged = runs.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).withColumn("_ok", ok)
    local = Window.partitionBy("_range", "job_id").orderBy("end_time", "run_id")
    ranged = ranged.withColumn("_upto", F.sum("_ok").over(local.rowsBetween(Window.unboundedPreceding, 0)))
    # range ids come from the partitioning at run time; both uses below must
    # see the same assignment, so it is written once
    ranged = write_part(ranged, "ranked-runs")
    sizes = ranged.groupBy("job_id", "_range").agg(F.sum("_ok").alias("_n"))
    earlier = Window.partitionBy("job_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("job_id", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    out = ranged.join(offsets, ["job_id", "_range"])
    return (out.withColumn("success_rank", F.when(F.col("_ok") == 1, F.col("_offset") + F.col("_upto")))
            .withColumn("prior_successes", F.col("_offset") + F.col("_upto") - F.col("_ok"))
            .drop("_range", "_ok", "_upto", "_offset"))


def duration_baselines(runs: DataFrame, n: int = 20, min_history: int = 5, chunk: int = 50_000) -> DataFrame:
    """Median and MAD of each run's previous ``n`` successful runs of its job.

    The last ``n`` successes are not a row frame over all runs, because
    failures sit between them. Successes are numbered per job; each success
    collects the values of itself and the ``n - 1`` successes before it; every
    run is equi-joined on the number of successes that precede it. The
    sliding frame runs over chunks of ``chunk`` consecutive successes of a
    job, each chunk also holding the ``n - 1`` successes before it, so no task
    holds more than ``chunk + n - 1`` rows of one job. NULL values drop out of
    ``collect_list``.
    """
    chunk = max(chunk, n)  # a halo must fit in the chunk before it
    positioned = success_positions(runs)
    successes = positioned.filter(F.col("success_rank").isNotNull())
    own_chunk = F.floor((F.col("success_rank") - 1) / chunk).cast("long")
    in_halo = ((F.col("success_rank") - 1) % chunk) >= (chunk - (n - 1))
    copies = F.when(in_halo, F.array(own_chunk, own_chunk + 1)).otherwise(F.array(own_chunk))
    spread = successes.select("job_id", "success_rank", *[src for _, src in DIMENSIONS],
                              own_chunk.alias("_home"), F.explode(copies).alias("_chunk"))
    frame = Window.partitionBy("job_id", "_chunk").orderBy("success_rank").rowsBetween(-(n - 1), 0)
    history = (spread.select(
        F.col("job_id").alias("h_job_id"), F.col("success_rank").alias("h_rank"), "_home", "_chunk",
        *[F.array_sort(F.collect_list(F.col(src).cast("double")).over(frame)).alias(f"h_{dim}")
          for dim, src in DIMENSIONS])
        .filter(F.col("_home") == F.col("_chunk")).drop("_home", "_chunk"))
    joined = positioned.join(history, (F.col("job_id") == F.col("h_job_id"))
                             & (F.col("prior_successes") == F.col("h_rank")), "left")
    items = [F.struct(F.lit(dim).alias("dimension"), F.col(src).cast("long").alias("value"),
                      F.coalesce(F.col(f"h_{dim}"), F.array().cast("array<double>")).alias("hist"))
             for dim, src in DIMENSIONS]
    # One row per run and dimension, then one column per step: each array is
    # sorted once and each median computed once (higher-order functions are
    # interpreted, so repeating them for every use is costly).
    long = joined.select("run_id", "job_id", F.inline(F.array(*items)))
    long = long.withColumn("history", F.size("hist")).withColumn("median", _sorted_median(F.col("hist")))
    long = long.withColumn("devs", F.array_sort(F.transform("hist", lambda x: F.abs(x - F.col("median")))))
    long = long.withColumn("mad", _sorted_median(F.col("devs")))
    enough = F.col("history") >= min_history
    return long.select("run_id", "job_id", "dimension", "value", "history",
                       F.when(enough, F.col("median")).alias("median"), F.when(enough, F.col("mad")).alias("mad"))


def duration_anomalies(baselines: DataFrame, z: float = 3.5) -> DataFrame:
    """Runs slower than their job's recent successes (robust z-score above ``z``).

    ``0.6745 * (value - median) / MAD`` is the modified z-score of Iglewicz
    and Hoaglin; NULL when history is short, MAD is 0 or the value is missing.
    """
    robust_z = F.when((F.col("mad") > 0) & F.col("value").isNotNull(),
                      F.lit(0.6745) * (F.col("value") - F.col("median")) / F.col("mad"))
    return (baselines.withColumn("robust_z", robust_z)
            .filter(F.col("robust_z") > z)
            .select("run_id", "job_id", "dimension", "value", "median", "mad", "robust_z"))


def duration_shifts(runs: DataFrame, min_values: int = 5, significance: float = 0.05) -> DataFrame:
    """The run from which each job's durations stay at a higher level, per dimension.

    Pettitt's change-point test on successful runs in order of time. A value's
    weight is the number of greater values less that of smaller ones; up to a
    split, the weights add up to the pairs across it that rise less those that
    fall, so one running sum finds the split with the greatest excess.
    """
    keys, by_time = ["job_id", "dimension"], ["end_time", "run_id"]
    values = runs.where("result_state = 'SUCCESS'").select("job_id", "end_time", "run_id", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).cast("long").alias("value")) for d, c in DIMENSIONS]))).where("value IS NOT NULL")
    sizes = values.groupBy(*keys).agg(F.count("*").alias("runs")).where(F.col("runs") >= min_values)
    equal = values.groupBy(*keys, "value").agg(F.count("*").alias("equal"))
    upto = running_sum(equal.withColumn("upto", F.col("equal")), keys, ["value"], "upto")
    weighted = values.join(upto, [*keys, "value"]).join(sizes, keys) \
        .withColumn("excess", F.col("runs") - 2 * F.col("upto") + F.col("equal")).withColumn("place", F.lit(1).cast("long"))
    placed = running_sum(running_sum(weighted, keys, by_time, "excess"), keys, by_time, "place")
    # the first of the greatest, where anything rises at all
    splits = placed.groupBy(*keys).agg(F.max(F.struct("excess", (-F.col("place")).alias("place"))).alias("s")) \
        .where("s.excess > 0").select(*keys, F.col("s.excess").alias("excess"), (-F.col("s.place")).alias("split"))
    sided = placed.select(*keys, *by_time, "value", "runs", "place").join(splits, keys).withColumn("after", F.col("place") > F.col("split"))
    since = sided.where(F.col("place") == F.col("split") + 1).select(
        *keys, "runs", "excess", "split", F.col("run_id").alias("since_run_id"), F.col("end_time").alias("since_time"))
    # medians by rank: the middle values of each side, however long it is
    ranked = running_sum(sided.withColumn("rank", F.lit(1).cast("long")), [*keys, "after"], ["value", "run_id"], "rank")
    size = F.when(F.col("after"), F.col("runs") - F.col("split")).otherwise(F.col("split"))
    middle = ranked.where((2 * F.col("rank")).between(size, size + 2)).groupBy(*keys).agg(
        *[F.avg(F.when(F.col("after") == side, F.col("value"))).alias(name) for side, name in ((False, "median_before"), (True, "median_since"))])
    n, u = F.col("runs").cast("double"), F.col("excess").cast("double")
    return since.join(middle, keys).withColumn("p_value", F.exp(-6 * u * u / (n * n * n + n * n))).select(
        "job_id", "dimension", "runs", "since_run_id", "since_time", "median_before", "median_since", "p_value",
        (F.col("p_value") < significance).alias("slower"))


def rollup_run_timeline(run_periods: DataFrame, raw_runs: DataFrame) -> DataFrame:
    """One row per job and run from its hourly periods; listings fill what the timeline lags behind on.

    A result in the timeline closes a run: its periods then give start and end.
    Otherwise a listing, which only holds finished runs, gives the end and the
    result (``UNKNOWN`` when no poll knows one). A run with neither is still
    going on: its end and result are NULL. ``filled`` marks runs that needed a
    listing. Copied periods count once, and both tables share one shuffle.
    """
    none = F.lit(None)
    timeline = run_periods.select(
        "job_id", "run_id", "period_start", "period_end", "result_state", none.cast("timestamp").alias("listed_at"),
        none.cast("long").alias("start_ms"), none.cast("long").alias("end_ms"), none.cast("string").alias("listed_state"))
    listed = raw_runs.select(
        "job_id", "run_id", none.cast("timestamp").alias("period_start"), none.cast("timestamp").alias("period_end"),
        none.cast("string").alias("result_state"), "listed_at", "start_ms", "end_ms",
        F.col("result_state").alias("listed_state"))
    per_run = timeline.unionByName(listed).groupBy("job_id", "run_id").agg(
        F.min("period_start").alias("first_start"), F.max("period_end").alias("last_end"),
        F.count_distinct("period_start").alias("periods"), latest_known("result_state", "period_end").alias("closed"),
        F.max("listed_at").alias("last_listed_at"), *[latest_known(c).alias(c) for c in ("start_ms", "end_ms", "listed_state")])
    closed, is_listed = F.col("closed").isNotNull(), F.col("last_listed_at").isNotNull()
    return per_run.select(
        "job_id", "run_id", F.coalesce("first_start", F.timestamp_millis("start_ms")).alias("start_time"),
        F.when(closed, F.col("last_end")).when(is_listed, F.coalesce(F.timestamp_millis("end_ms"), F.col("last_end")))
        .alias("end_time"),
        F.coalesce("closed", F.when(is_listed, F.coalesce("listed_state", F.lit("UNKNOWN")))).alias("result_state"),
        "periods", (~closed & is_listed).alias("filled"))
