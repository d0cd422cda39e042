"""Stages of the corpus pipeline on tables with NULL and repeated ids; all texts are made up."""

import os
import random

import pytest

import corpus_pipeline
from runaudit.sources.store import write_part


def test_near_duplicates_are_dropped_by_text_not_by_id(spark):
    rng = random.Random(6)
    a, b, c, d, e, f = (" ".join(str(rng.randrange(10**6)) for _ in range(60)) for _ in range(6))
    docs = [(None, a), (None, b), (None, b), (None, f"{c} more"), (3, c), (4, c), (5, d), (5, e), (5, f"{e} more"), (6, f), (6, f),
            (None, None), (None, ""), (None, " \n"), (7, None), (7, None)]
    table = spark.createDataFrame([(text, k, "x") for k, text in docs], "text string, doc_id long, source string")
    found = corpus_pipeline.one_of_each(spark, table, "")
    assert found.columns == table.columns
    kept = [(r.doc_id, r.text) for r in found.collect()]
    one_of_e = [row for row in kept if row in ((5, e), (5, f"{e} more"))]
    assert len(one_of_e) == 1
    want = [(None, a), (None, b), (3, c), (5, d), *one_of_e, (6, f), (None, None), (None, ""), (None, " \n"), (7, None), (7, None)]
    assert sorted(kept, key=str) == sorted(want, key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_every_stage_keeps_clashing_columns_and_clean_documents(spark, sf001):
    """The columns are named like helpers of the operators."""
    names = ["found", "pred", "score", "row", "text_key", "hit_words", "item_names", "node", "doc", "_doc", "_hit", "_found"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL").selectExpr("*", *[f"'{n}' AS `{n}`" for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = write_part(stage(spark, docs, sf001), "test")
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
        assert kept.where(" AND ".join(f"`{n}` = '{n}'" for n in names)).count() == kept.count()
        docs = kept
    tokens = corpus_pipeline.tokens(spark, docs, sf001)
    assert tokens.count() == docs.count() == tokens.where("decodes_to_text AND n_tokens > 0").count()


def test_language_stage_drops_only_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "", "en"), (3, None, None), (4, "123 456", "en"), (5, "der Hund und die Katze", "de")],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 5]


def test_benchmark_stage_drops_only_documents_with_a_passage(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"Before, {passage.upper()}! After."), (2, passage[4:]), (3, None), (4, "")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()) == [2, 3, 4]
