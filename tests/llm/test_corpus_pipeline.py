"""Each stage of the corpus pipeline on small rows whose columns have the names that the operators add."""

import os

import corpus_pipeline as P
import pytest

SCHEMA = "doc_id long, text string, source string, n_chars long, size long, `row` int, secrets string, rejected_by string"
PROSE = "the quick brown fox jumps over one lazy dog and then it runs all the way home to sleep until noon"


def rows_of(spark, texts):
    """(doc_id, text) pairs as documents."""
    return spark.createDataFrame([(i, t, "web", len(t or ""), 7, 8, "own", "mine") for i, t in texts], SCHEMA)


def run(spark, stage, texts):
    found = stage(spark, rows_of(spark, texts), "")
    assert found.columns == rows_of(spark, []).columns
    rows = found.collect()
    assert {(r["size"], r["row"], r["secrets"], r["rejected_by"]) for r in rows} <= {(7, 8, "own", "mine")}
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


@pytest.mark.parametrize("stage", [stage for name, stage in P.STAGES if name != "tokenize"])
def test_stages_of_an_empty_table(spark, stage):
    assert run(spark, stage, []) == []


def test_good_documents_stay(spark):
    texts = [(1, PROSE), (2, None), (3, ""), (4, "too short"), (5, "again and again we say " * 40), (1, PROSE)]
    assert run(spark, P.keep_good_documents, texts) == [(1, PROSE), (1, PROSE)]


def test_only_copies_are_dropped(spark):
    near, other = PROSE.replace("noon", "ten"), "an entirely different text that was given the same number by another collection"
    texts = [(5, near), (3, PROSE), (3, PROSE), (3, other), (9, None), (10, None), (None, PROSE), (11, other)]
    expected = [(3, PROSE), (3, other), (9, None), (10, None), (None, PROSE)]
    assert run(spark, P.drop_near_duplicates, texts) == sorted(expected, key=str)


def test_secrets_are_masked(spark):
    # A made-up credential.
    texts = [(1, "login with password = hunter2hunter2 today"), (2, PROSE), (3, None)]
    found = dict(run(spark, P.mask_secrets, texts))
    assert found == {1: "login with <secret> today", 2: PROSE, 3: None}


def test_mixture_repeats_whole_documents(spark):
    found = run(spark, P.mix_sources, [(i, f"{i} {PROSE}") for i in range(400)])
    counts = [found.count((i, f"{i} {PROSE}")) for i in range(400)]
    assert set(counts) == {1, 2} and sum(counts) == len(found) == pytest.approx(600, abs=50)


def test_texts_become_ids(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    rows = P.tokenize(spark, rows_of(spark, [(1, PROSE), (2, "")]), "").collect()
    assert {r["doc_id"]: len(r["ids"]) == 4 * r["n_tokens"] for r in rows} == {1: True, 2: True}
    assert {r["doc_id"]: r["n_tokens"] > 0 for r in rows} == {1: True, 2: False}
