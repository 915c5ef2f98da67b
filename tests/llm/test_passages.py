"""Removed bytes against a count of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from ratewise.llm import passages
from ratewise.llm.passages import find_repeats, passage_removal, remove_spans
from ratewise.session import JobTables


def _expected(rows, width):
    texts = {i: (t or "").encode() for i, t in rows}
    count = Counter(d[p : p + width] for d in texts.values() for p in range(len(d) - width + 1))
    out = []
    for i, d in texts.items():
        gone = bytearray(len(d))
        for p in range(len(d) - width + 1):
            if count[d[p : p + width]] > 1:
                gone[p : p + width] = b"\x01" * width
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(1 for p in range(len(d)) if gone[p] and (p == 0 or not gone[p - 1]))
        out.append((i, len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def _rows():
    """Made-up documents: shared passages in other surroundings, copies, periodic and odd texts."""
    draw = random.Random(11)

    def prose(k):
        return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 8))) for _ in range(k))

    shared = [prose(k) for k in (45, 70, 90, 200)]
    rows = []
    for i in range(160):
        parts = [prose(draw.randint(0, 120)) for _ in range(3)]
        if i % 3 == 0:
            parts.insert(1, draw.choice(shared))
        if i % 10 == 0:
            parts.append(shared[2][: draw.randint(300, 500)])
        rows.append((i * 3, " ".join(parts)))
    rows += [(1000, rows[5][1]), (1001, rows[5][1]), (1002, rows[7][1] + "x"), (1003, "ab" * 500), (1004, "a" * 401)]
    return [*rows, (1005, "a" * 400), (1006, None), (1007, ""), (1008, shared[3]), (1009, "-" * 3000 + shared[0])]


@pytest.mark.parametrize("per_key", [200, 3])
def test_against_all_windows(spark, tmp_path, monkeypatch, per_key):
    monkeypatch.setattr(passages, "SEGMENTS_PER_KEY", per_key)
    rows = _rows()
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as low", "3 as n").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(tuple(r) for r in passage_removal(spark, str(tmp_path)).collect()) == _expected(rows, 400)


def test_texts_without_repeats(spark):
    rows = [(1, "x" + "0123456789" * 3 + "é"), (2, "0123456789" * 3 + "ézz"), (3, None), (4, "short")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "7 as start", "text")
    with JobTables(spark, "test-passages") as tables:
        got = {r.doc_id: (r.start, r.text) for r in remove_spans(documents, find_repeats(documents, tables, width=31)).collect()}
    assert got == {1: (7, "x"), 2: (7, "zz"), 3: (7, None), 4: (7, "short")}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert passage_removal(spark, str(tmp_path)).count() == 0
