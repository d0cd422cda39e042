"""Policies read whole, and runs scored under other limits; worked out by hand from made-up policies and runs."""

import itertools

import pytest

from runaudit.operators import policy


def versions(spark, *texts):
    rows = spark.createDataFrame([(f"/p{k}", t) for k, t in enumerate(texts)], "policy_path string, policy_text string")
    return policy.policy_versions(rows.selectExpr("*", "timestamp_seconds(1000) AS modified_at"))


def test_rules_with_colons_stay_whole(spark):
    text = ('version: 2.10\nsemantics:\n  instructions:\n    - Refunds: subtract them\n    - "Quoted: text"\n    - plain # note\n'
            "    - Fees:\n        count: once\nother: 1\n")
    row = versions(spark, text).first()
    assert (row.policy_version, row.semantic_rules) == ("2.10", 4)
    assert row.semantic_instructions == ["Refunds: subtract them", "Quoted: text", "plain", "Fees:\n        count: once"]
    assert [r.semantic_rules for r in versions(spark, "a: [", "", "- x", "semantics: 3").collect()] == [0, 0, 0, 0]


@pytest.mark.parametrize(("old", "new", "changes"), [
    ("abc", "abc", []),
    ("", "ab", [("added", None, 1, "a"), ("added", None, 2, "b")]),
    ("ab", "", [("removed", 1, None, "a"), ("removed", 2, None, "b")]),
    ("abc", "axc", [("removed", 2, None, "b"), ("added", None, 2, "x")]),              # changed
    ("abcd", "bcda", [("removed", 1, None, "a"), ("added", None, 4, "a")]),            # moved
    ("aba", "abaa", [("added", None, 4, "a")]),                                        # repeated once more
    ("xaxbx", "ab", [("removed", 1, None, "x"), ("removed", 3, None, "x"), ("removed", 5, None, "x")]),
])
def test_changed_lines_in_order(old, new, changes):
    assert policy.line_changes(list(old), list(new)) == changes


def test_no_text_needs_more_changes_than_necessary():
    """All texts of up to four lines of two kinds, against the longest subsequence found by trying all."""
    texts = ["".join(t) for n in range(5) for t in itertools.product("ab", repeat=n)]
    parts = {t: {"".join(p) for n in range(len(t) + 1) for p in itertools.combinations(t, n)} for t in texts}
    for old, new in itertools.product(texts, texts):
        changes = policy.line_changes(list(old), list(new))
        gone, come = ({c[k] for c in changes if c[k]} for k in (1, 2))
        kept = [c for k, c in enumerate(old, 1) if k not in gone]
        assert kept == [c for k, c in enumerate(new, 1) if k not in come]
        assert len(kept) == max(map(len, parts[old] & parts[new]))


def test_each_pair_of_policies_is_compared_once(spark):
    found = versions(spark, "version: 1\na: 1\nb: 2", "version: 2\nb: 2\na: 1")
    hashes = {r.policy_version: r.policy_hash for r in found.collect()}
    one, two = hashes["1"], hashes["2"]
    drift = spark.createDataFrame([(one, two, True), (one, two, True), (one, one, False)],
                                  "report_policy_hash string, current_policy_hash string, drifted boolean")
    assert [tuple(r) for r in policy.policy_changes(drift, found).orderBy("change_no").collect()] == [
        (one, two, 1, "removed", 1, None, "version: 1", 2), (one, two, 2, "removed", 2, None, "a: 1", 2),
        (one, two, 3, "added", None, 1, "version: 2", 2), (one, two, 4, "added", None, 3, "a: 1", 2)]


def test_impact_of_other_limits(spark):
    strict = "version: strict\ndata_quality:\n  minimum_completeness_ratio: 1\n  maximum_freshness_days: 0\n"
    lax = "version: lax\ndata_quality:\n  minimum_completeness_ratio: 0.5\n  maximum_freshness_days: 999\n"
    harsh = "version: harsh\nscoring:\n  severity_boundaries:\n    critical: 50\n    high: 15\n    medium: 10\n"
    columns = ("source_run_id long, result_state string, completeness double, freshness_days double, customer_id_nulls_passed boolean, "
               "customer_id_duplicates_passed boolean, negative_ltv_passed boolean, semantic_failed boolean")
    runs = spark.createDataFrame([
        (1, "SUCCESS", 0.99, 1.0, True, True, True, False),   # at both current limits
        (2, "SUCCESS", 0.7, 5.0, True, True, True, False),    # 30 now
        (3, "SUCCESS", 1.0, -1.0, True, False, True, True),   # 15 + 15 + 35
        (4, "FAILED", 0.0, 999.0, True, True, True, False),   # 15 + 15 + 25
    ], columns)
    found = {(r.source_run_id, r.policy_version): tuple(r)[2:] for r in
             policy.policy_impact(runs, versions(spark, strict, lax, harsh, "no: version")).collect()}
    none, medium, high = (0.0, "NONE", "PASS"), (30.0, "MEDIUM", "FAIL"), (65.0, "HIGH", "FAIL")
    failed = (55.0, "MEDIUM", "FAIL")
    assert found == {
        (1, "strict"): (30.0, "MEDIUM", "FAIL", *none, True), (1, "lax"): (*none, *none, False), (1, "harsh"): (*none, *none, False),
        (2, "strict"): (*medium, *medium, False), (2, "lax"): (*none, *medium, True), (2, "harsh"): (30.0, "HIGH", "FAIL", *medium, True),
        (3, "strict"): (*high, *high, False), (3, "lax"): (*high, *high, False), (3, "harsh"): (65.0, "CRITICAL", "FAIL", *high, True),
        (4, "strict"): (*failed, *failed, False), (4, "lax"): (40.0, "MEDIUM", "FAIL", *failed, False),
        (4, "harsh"): (55.0, "CRITICAL", "FAIL", *failed, True)}
