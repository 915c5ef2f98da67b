"""Selection of made-up documents with known quality."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ratewise.llm import quality
from ratewise.llm.quality import GRAM, PASSAGE, best_cut, coded, document_selection, gram_buckets, passage_weights, top_k_bound

WORDS = "river mill stone bridge water field morning harvest winter road".split()


def _document(i):
    draw = random.Random(i)
    words = draw.choices(WORDS, k=draw.randint(20, 80))
    if i % 4 == 0:
        words[draw.randrange(len(words))] = "zzkrqx" + draw.choice("abc")
    return " ".join(words)


def _write(spark, folder, documents, labels):
    spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as good", "2 as key").write.parquet(
        str(folder / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))


def test_unlabelled_documents_are_told_apart(spark, tmp_path):
    documents = [(i, _document(i)) for i in range(2000)] + [(5001, None), (5002, ""), (5003, "a"), (1, _document(1))]
    labels = [(i, int(i % 8 != 0), int(i % 8 == 4)) for i in range(0, 1000)] + [(1001, None, None), (None, 1, 0)]
    _write(spark, tmp_path, documents, labels)
    rows = document_selection(spark, str(tmp_path)).collect()
    assert len(rows) == len(documents)
    kept = {r.doc_id: r.kept for r in rows}
    fresh = range(1000, 2000)
    assert np.mean([kept[i] for i in fresh if i % 4]) > 0.98
    assert np.mean([kept[i] for i in fresh if i % 4 == 0]) < 0.02
    assert {r.log_weight for r in rows if r.doc_id in (5001, 5002)} == {0.0}


@pytest.mark.parametrize("documents", [[], [(1, "text"), (2, None)]])
def test_without_labels_all_stay(spark, tmp_path, documents):
    _write(spark, tmp_path, documents, [])
    assert [r.kept for r in document_selection(spark, str(tmp_path)).collect()] == [True] * len(documents)


def test_grams_do_not_cross_texts():
    texts = ["abcdefg", "", None, "a", "xyzxyz"]
    buckets, sizes = gram_buckets([coded(t) for t in texts])
    assert sizes.tolist() == [len(f" {t} ") - GRAM + 1 if t and len(t) + 2 >= GRAM else 0 for t in texts]
    alone = [gram_buckets([coded(t)])[0] for t in texts]
    assert buckets.tolist() == np.concatenate(alone).tolist()


def test_bound_of_top_k(spark):
    values = [float(v) for v in np.random.default_rng(1).normal(size=30_000)] + [0.5] * 12_000
    keys = spark.createDataFrame([(v,) for v in values], "key double").cache()
    ordered = sorted(values, reverse=True)
    assert [top_k_bound(keys, k) for k in (1, 9_000, 15_000, 42_000)] == [ordered[k - 1] for k in (1, 9_000, 15_000, 42_000)]


def test_cut():
    assert best_cut(np.array([3.0, 4.0]), np.array([1.0, 2.0])) > 2.0
    assert best_cut(np.array([]), np.array([1.0])) == -np.inf


def test_long_texts_in_pieces_weigh_the_same(monkeypatch):
    draw = np.random.default_rng(0)
    texts = pa.array(["".join(draw.choice(list("abcdé "), n)) for n in (0, 3, 11, 12, 13, 40, 5000, 30_000)] + [None])
    ratio = draw.normal(size=1 << quality.BUCKET_BITS).astype(np.float32)
    whole = passage_weights(texts, ratio)
    buckets, sizes = gram_buckets([coded(texts[6].as_py())])
    assert whole[6] == pytest.approx(min(ratio[buckets[i : i + PASSAGE]].sum() for i in range(sizes[0] - PASSAGE + 1)), abs=1e-4)
    monkeypatch.setattr(quality, "BYTES_AT_ONCE", 100)
    assert passage_weights(texts, ratio) == pytest.approx(whole, abs=1e-5)
    # Each n-gram of a text is in exactly one piece.
    cut = np.concatenate([gram_buckets(p)[0] for p, _ in quality.in_pieces(texts, GRAM - 1)])
    assert np.array_equal(cut, gram_buckets([coded(t.as_py()) for t in texts])[0])
