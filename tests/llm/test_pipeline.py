"""The corpus pipeline from documents to token ids, on small tables written by the test."""

import os
import random

import pytest
import sentencepiece

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
HEADER = "Share this page with your friends"


def prose(seed, n=120):
    """Invented words."""
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randrange(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Fifteen good documents under one common line, and one for each reason to go."""
    texts = {i: f"{HEADER}\n{' '.join(prose(i))}" for i in range(15)}
    texts |= {20: texts[3], 21: " ".join(prose(3) + ["more"]),            # copies of document 3
              22: " ".join(prose(22) + prose(99, 30)[5:20] + prose(23)),  # holds a benchmark passage
              23: "too short", 24: "", 25: None, 26: "the same eight words come back again and again " * 9}
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"host{i}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    bench = [(1, " ".join(prose(99, 30))), (2, None), (3, "")]
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_pipeline_keeps_good_documents_and_encodes_what_is_left_of_them(spark, folder):
    sp = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == set(range(15))
    for i, r in found.items():
        assert r.ids == sp.encode(" ".join(prose(i))) and r.n_tokens == len(r.ids)


def test_benchmark_stage_drops_passages_alone(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.benchmark_passages(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()} == {22}


def test_encoding_stage_takes_odd_rows(spark, folder):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0)], SCHEMA)
    rows = corpus_pipeline.token_ids(spark, docs, folder).collect()
    assert [(r.ids, r.n_tokens) for r in rows] == [([], 0)] * 3
    assert corpus_pipeline.token_ids(spark, docs.limit(0), folder).count() == 0
