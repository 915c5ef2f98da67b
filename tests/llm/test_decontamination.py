"""Hits against a brute-force search over all windows."""

import hashlib
import re

from ratewise.llm.decontamination import benchmark_overlap, benchmark_windows, find_windows, remove_hits
from ratewise.session import JobTables

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

LONG = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [
    (1, LONG),
    (2, "Short É item"),
    (10, "short É ITEM"),
    (3, None),
    (4, "..."),
    (5, "one two three four five six seven eight nine ten"),
    (None, "free words"),
    (11, "ΑΣ Β"),
]
DOCUMENTS = [
    (1, f"Before, {LONG.upper()}! after"),
    (2, "one two three four five six seven eight nine, TEN; two"),
    (3, "two three four five six seven eight nine"),
    (4, "a short É item and short É item again"),
    (5, "a short é item"),
    (6, None),
    (7, ""),
    (8, f"{LONG} {LONG}"),
    (8, f"{LONG} {LONG}"),
    (12, "Β ΑΣ.Β ας β"),
    (9, "free words, three\x00four K short-É-item"),
]


def _words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def _expected():
    out = []
    for doc_id, text in DOCUMENTS:
        words, hit, items = _words(text), set(), set()
        for item_id, item in ITEMS:
            w = _words(item)
            size = min(len(w), 10)
            for j in range(len(w) - size + 1) if w and item_id is not None else ():
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == w[j : j + size]:
                        hit.update(range(i, i + size))
                        items.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(items), digest, bool(hit)))
    return sorted(out)


def _write(spark, folder, items):
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string").selectExpr("*", "7 as size", "1 as item_id").write.parquet(
        str(folder / "documents.parquet")
    )
    spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as doc_id").write.parquet(
        str(folder / "benchmark.parquet")
    )


def test_overlap_against_brute_force(spark, tmp_path):
    _write(spark, tmp_path, ITEMS)
    assert sorted(tuple(r) for r in benchmark_overlap(spark, str(tmp_path)).collect()) == _expected()


def test_no_benchmark(spark, tmp_path):
    _write(spark, tmp_path, [])
    rows = benchmark_overlap(spark, str(tmp_path)).collect()
    assert len(rows) == len(DOCUMENTS) and not any(r.contaminated for r in rows)


def test_removal(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string").selectExpr("doc_id", "text", "1 as size")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    with JobTables(spark, "test-removal") as tables:
        hits = find_windows(documents, benchmark_windows(benchmark), tables)
        assert sorted(r.doc_id for r in remove_hits(documents, hits).collect()) == [3, 5, 6, 7]
        cut = {r.doc_id: r.text for r in remove_hits(documents, hits, whole_documents=False).collect()}
    assert cut[1] == "Before, after" and cut[4] == "a and again" and cut[8] == "" and cut[6] is None
    assert cut[2] == "two" and cut[5] == "a short é item"
