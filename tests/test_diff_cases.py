"""Proposed diffs, worked out by hand. All replies and sources are made up for the tests."""

import datetime as dt

import pytest

SOURCE = "import x\na = 1\nb = abs(v)\nc = 3\nreturn b\n"
GOOD = "--- /jobs/ltv\n+++ /jobs/ltv\n@@ -1,4 +1,4 @@\n import x\n a = 1\n-b = abs(v)\n+b = v\n c = 3"
# name: body of the reply's DIFF tag, its removed lines, unchanged lines, hunk found, matching sources, accepted
CASES = {
    "good": (GOOD, ["b = abs(v)"], 3, True, 1, True),
    "fenced": (f"```diff\n{GOOD}\n```", ["b = abs(v)"], 3, True, 1, True),
    "empty": ("", [], 0, False, 0, False),
    "other_file": (GOOD.replace("/jobs/ltv", "/jobs/other"), ["b = abs(v)"], 3, True, 0, False),
    "file_name_only": (GOOD.replace("/jobs/ltv", "ltv.py"), ["b = abs(v)"], 3, True, 1, True),
    "invented_line": (GOOD.replace("-b = abs(v)", "-b = max(v)"), ["b = max(v)"], 3, True, 1, False),
    "little_context": (GOOD.replace("\n c = 3", ""), ["b = abs(v)"], 2, True, 1, False),
    "no_hunk": (GOOD.replace("\n@@ -1,4 +1,4 @@", ""), ["b = abs(v)"], 3, False, 1, False),
    "only_added": (GOOD.replace("-b = abs(v)\n", ""), [], 3, True, 1, False),
}


def test_score_labels(spark):
    from pyspark.sql import functions as F

    from runaudit.functions import scoring

    scores = spark.createDataFrame([(0.0,), (15.0,), (30.0,), (55.0,), (60.0,), (80.0,), (100.0,)], "score double")
    found = scores.select("score", scoring.severity(F.col("score")), scoring.verdict(F.col("score"))).collect()
    assert [tuple(r) for r in found] == [
        (0.0, "NONE", "PASS"), (15.0, "LOW", "WARN"), (30.0, "MEDIUM", "FAIL"), (55.0, "MEDIUM", "FAIL"),
        (60.0, "HIGH", "FAIL"), (80.0, "CRITICAL", "FAIL"), (100.0, "CRITICAL", "FAIL")]
