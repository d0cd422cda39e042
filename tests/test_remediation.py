"""Verified fixes against a plain scan of all sources, and hunks placed by hand; diffs and sources are made up for the tests."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from runaudit.operators import remediation
from runaudit.plans.analysis import Analysis
from runaudit.plans.jobs import patch_sources, remediation_queue
from runaudit.sources.tables import InputTables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_queue_matches_a_plain_scan(spark, folder, request):
    folder = request.getfixturevalue(folder)
    a = Analysis(InputTables(spark, folder))
    accepted = {r.source_run_id: r.suggested_diff for r in a.validated.where("accepted").collect()}
    parts = {r.source_run_id: r for r in a.diffs.collect()}
    runs = {r.source_run_id: r for r in a.audited.collect()}
    violating = {r.source_run_id for r in a.gate.where("semantic_failed").collect()}
    fixes = defaultdict(set)
    for snap in a.snapshots.collect():
        run = snap.source_run_id
        if run in accepted:
            header, removed = parts[run].header, parts[run].removed_lines
            if snap.source_path.split("/")[-1] in header and all(line in snap.source_text for line in removed):
                fixes[snap.source_path].add(run)
    want = {}
    for path, ids in fixes.items():
        newest = max(ids, key=lambda i: (runs[i].end_time, i))
        want[path] = (path, len(ids), len({runs[i].job_id for i in ids}), len(ids & violating), newest, accepted[newest])
    got = {r.source_path: tuple(r) for r in remediation_queue(spark, folder).collect()}
    assert want and got == want
    patched = patch_sources(spark, folder)
    assert {(r.source_run_id, r.source_path) for r in patched.collect()} == {
        (i, path) for path, ids in fixes.items() for i in ids
        if a.t.source_files.where((F.col("source_path") == path) & F.col("content").isNotNull()).count()}


def test_fingerprints_lose_no_line(spark):
    texts = ["amount = abs(x)\nreturn é漢🎉", "ab", "", None, "x" * 60_000 + "needle"]
    rows = [(t, [line]) for t in texts for line in ("abs(x)", "é漢🎉", "ab", "", "b", "xxneedle", "none of these")]
    found = spark.createDataFrame(rows, "t string, lines array<string>") \
        .select("t", "lines", remediation.may_contain(remediation.fingerprint("t"), "lines").alias("may")).collect()
    assert all(r.may for r in found if r.t is not None and r.lines[0] in r.t)
    assert not any(r.may for r in found if r.t is None or r.lines[0] == "none of these")


SOURCE = "a\nb\nc\nb\nc\nd"


@pytest.mark.parametrize(("diff", "source", "want"), [
    ("--- x\n+++ x\n@@ -2,2 +2,2 @@\n b\n-c\n+C", SOURCE, (1, None, "a\nb\nC\nb\nc\nd")),
    ("@@ -5,2 +5,2 @@\n b\n-c\n+C", SOURCE, (1, None, "a\nb\nc\nb\nC\nd")),
    ("@@ -3 @@\n b\n-c\n+C", SOURCE, (1, None, "a\nb\nC\nb\nc\nd")),  # both places are one line away: the earlier
    ("@@\n b\n-c\n+C", SOURCE, (1, None, "a\nb\nC\nb\nc\nd")),
    ("@@ -1 @@\n-a\n@@ -6 @@\n d\n+e", SOURCE, (2, None, "b\nc\nb\nc\nd\ne")),
    ("@@ -1 @@\n a\n-b\n@@ -2 @@\n-b\n c\n-b", SOURCE, (2, 2, None)),  # the second hunk overlaps the first
    ("@@ -1 @@\n-a\n@@ -1 @@\n-z", SOURCE, (2, 2, None)),
    ("@@ -1 @@\n+new", SOURCE, (1, 1, None)),
    ("@@ -1 @@\n-a\nstray", SOURCE, (1, 1, None)),
    ("@@ -1 @@\n a\n\n-b\n\\ No newline at end of file", "a\r\n\r\nb", (1, None, "a\n")),
])
def test_hunks_are_placed(diff, source, want):
    assert remediation.apply_diff(diff, source) == want
