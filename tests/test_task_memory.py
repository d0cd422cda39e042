"""Steps that sort or hash many rows deal them to all shuffle partitions, and give the same rows however they are joined."""

import pytest
from runaudit.sources import tables
from runaudit.sources.tables import InputTables
from tests.compare import _spark_rows


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["customer_ltv", "customer_events", "model_replies", "raw_runs"])
def test_many_wanted_runs_give_the_same_rows_without_a_sort(spark, sf0001, capsys, monkeypatch, name):
    requests = InputTables(spark, sf0001).analysis_requests.where("source_run_id % 2 = 0")
    few = InputTables(spark, sf0001).of_requests(requests)[name]
    monkeypatch.setattr(tables, "FEW_RUNS", 0)
    many = InputTables(spark, sf0001).of_requests(requests)[name]
    found = plan(many, capsys)
    assert "ShuffledHashJoin" in found and "Sort " not in found
    got, want = (sorted(_spark_rows(df)[0], key=repr) for df in (many, few))
    assert got == want and got
