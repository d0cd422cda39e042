"""Properties: table changes are idempotent, cursors never move back, and
results do not depend on how the input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from runaudit.operators import quality
from runaudit.sources.store import TableStore

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
ROWS = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", "c"])), min_size=0, max_size=8)


def _store(spark, tmp_path_factory):
    return TableStore(spark, str(tmp_path_factory.mktemp("props")), {"t": "k long, v string"})


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(base=ROWS, change=ROWS)
def test_upsert_and_insert_are_idempotent(spark, tmp_path_factory, base, change):
    store = _store(spark, tmp_path_factory)
    base = list({k: (k, v) for k, v in base}.values())
    change = list({k: (k, v) for k, v in change}.values())
    store.overwrite("t", spark.createDataFrame(base, "k long, v string"))
    rows = spark.createDataFrame(change, "k long, v string")
    once = _rows(store.upsert("t", rows, ["k"]))
    assert _rows(store.upsert("t", rows, ["k"])) == once
    assert {k for k, _ in once} == {k for k, _ in base} | {k for k, _ in change}
    ins = _rows(store.insert_if_absent("t", rows, ["k"]))
    assert ins == once


@SETTINGS
@given(base=ROWS, change=ROWS)
def test_replace_by_key_is_idempotent(spark, tmp_path_factory, base, change):
    store = _store(spark, tmp_path_factory)
    store.overwrite("t", spark.createDataFrame(base, "k long, v string"))
    rows = spark.createDataFrame(change, "k long, v string")
    keys = spark.createDataFrame([(k,) for k in {1, 2} | {k for k, _ in change}], "k long")
    once = _rows(store.replace_by_key("t", rows, keys, ["k"]))
    assert _rows(store.replace_by_key("t", rows, keys, ["k"])) == once
    assert not any(k in (1, 2) and (k, v) not in change for k, v in once)


def test_profile_does_not_depend_on_partitioning(spark, sf001):
    from runaudit.sources.tables import InputTables
    t = InputTables(spark, sf001)
    audited = t.analysis_requests.select("source_run_id")
    base = _rows(quality.output_profile(audited, t.customer_ltv, t.customer_events))
    shuffled = _rows(quality.output_profile(audited.repartition(3), t.customer_ltv.repartition(7, "customer_id"),
                                            t.customer_events.repartition(5)))
    assert base == shuffled


def test_repeated_ticks_add_nothing(spark, sf0001, tmp_path):
    from runaudit.plans import jobs
    spark.conf.set("runaudit.store.dir", str(tmp_path))
    try:
        first = _rows(jobs.watcher_tick(spark, sf0001, carry_state=True))
        second = _rows(jobs.watcher_tick(spark, sf0001, carry_state=True))
        assert first == second
        assert len({r[0] for r in first}) == len(first)
    finally:
        spark.conf.unset("runaudit.store.dir")
