"""Corpus operators on empty tables, odd characters, very long texts and many equal rows."""

import random
import time
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import language_id, nearest, quality, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture
def empty_tables(spark, out_dir):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{out_dir}/labels.parquet")
    return out_dir


def test_empty_tables_give_no_rows(spark, empty_tables):
    for query in (quality.predicted_quality, toxicity.predicted_toxicity, language_id.predicted_languages, corpus_pipeline.run):
        assert query(spark, empty_tables).count() == 0


def test_the_whole_pipeline_keeps_good_different_texts(spark, out_dir):
    rng = random.Random(1)
    words = "the river runs past an old mill where seven grey geese sleep until morning brings cold light over wet fields".split()
    texts = [" ".join(rng.choices(words, k=120)) + "." for _ in range(60)]
    texts += [texts[0], texts[1] + " end", "½ ²", None, ""]
    rows = [(i, t, "en", None, 0, 0.1) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[5]], DOCUMENTS).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(i, None, None) for i in range(60)], LABELS).write.parquet(f"{out_dir}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, out_dir).select("doc_id").collect()}
    # of the copy pair 0 and 60 the larger id stays, of the near copies 1 and 61 one document
    assert kept - {1, 61} == {*range(2, 61)} and len(kept & {1, 61}) == 1


def test_without_good_labels_every_text_scores_the_same(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    model = quality.learn_from_labels(docs, spark.createDataFrame([(1, 0), (2, None)], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality.quality_of(docs["text"], model)).collect()] == [0.5, 0.5]


def test_number_signs_are_no_letters():
    assert not language_id.text_vectors(["½ ²", "Ⅷ", "①", "", "12_3"]).any()
    assert language_id.text_vectors(["a½"]).any()


def test_slices_of_ngrams_add_up(monkeypatch):
    texts = ["the cat sat", "", "der Hund und die Katze", "the cat sat on the mat"]
    whole = language_id.text_vectors(texts)
    monkeypatch.setattr(language_id, "SLICE", 5)
    assert (language_id.text_vectors(texts) == whole).all()


def peak(run):
    """Seconds and megabytes that a call takes."""
    tracemalloc.start()
    try:
        began = time.time()
        run()
        return time.time() - began, tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_a_text_of_very_many_ngrams_needs_bounded_memory():
    text = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x9FA5, 100_000)))
    assert peak(lambda: language_id.text_vectors([text]))[1] < 500


def test_exceptions_cancel_hits_in_linear_time():
    model = toxicity.ToxicityModel({" tras": 4.0, " can ": 1.0, " idio": 2.0})
    automaton = model.automaton()
    rng = random.Random(2)
    text = " ".join(rng.choices(["trash", "can", "idiot", "plain"], k=400))
    phrases = [toxicity.fold(p) for p in model.exceptions]
    folded, expected = toxicity.fold(text), 0.0
    for at in range(len(folded)):
        own = [w for term, w in model.lexicon.items() if folded.startswith(term, at)]
        inside = any(folded.startswith(p, a) for p in phrases for a in range(max(0, at - len(p) + 2), at + 1))
        expected += 0 if inside else max(own, default=0.0)
    assert np.isclose(toxicity.measure(text, automaton)[0], np.log1p(expected))
    seconds, _ = peak(lambda: toxicity.measure("trash can " * 50_000, automaton))
    assert seconds < 20


def test_many_equal_vectors_need_little_memory():
    vectors, ids = np.ones((20_000, 16)), np.arange(20_000)[::-1].copy()
    found = []
    megabytes = peak(lambda: found.append(nearest.best_matches(ids[:256], vectors[:256], np.full(256, -np.inf), ids, vectors, 20)))[1]
    assert megabytes < 200
    assert found[0].groupby("query_id")["vec_id"].apply(list).iloc[0] == list(range(20))
