"""Runs against a brute-force search over all periods."""

import random

import pytest

from ratewise.llm.periodic_runs import collapse_runs, find_runs, run_digests


def brute_force_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def _text(draw):
    words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(draw.choice([0, 1, 23, 24, 80, 250]))]
    for _ in range(draw.randint(0, 4)):
        if len(words) > 10:
            start = draw.randrange(len(words))
            period = draw.randint(1, max(1, (len(words) - start) // 3))
            for i in range(start + period, start + draw.randint(period, max(period, len(words) - start))):
                words[i] = words[i - period]
    return words


def test_runs_against_brute_force():
    draw = random.Random(1)
    for _ in range(120):
        texts = [_text(draw) for _ in range(draw.randint(1, 6))]
        texts.append(list(texts[0]))
        runs, offsets = find_runs(texts)
        for words, start, end in zip(texts, offsets[:-1], offsets[1:]):
            assert [tuple(r[1:].tolist()) for r in runs[start:end]] == brute_force_runs(words)


def test_documents(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [
        (1, " a\t" * 24),
        (2, None),
        (3, ""),
        (4, "x " + " ".join(words * 3) + " y"),
        (4, "x " + " ".join(words * 3) + " y"),
        (5, "a b c d é"),
        (None, "b " * 23),
        (6, "long tail " * 100_000 + "end"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as start")
    found = {r.doc_id: r for r in collapse_runs(documents).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 24, 1)] and found[1].collapsed_text == "a"
    assert [tuple(r) for r in found[4].runs] == [(1, 30, 10)]
    assert found[4].collapsed_text == " ".join(["x", *words, "y"])
    assert found[5].collapsed_text == rows[5][1] and found[None].runs == []
    assert [tuple(r) for r in found[6].runs] == [(0, 200_000, 2)] and found[6].collapsed_text == "long tail end"
    digests = {r.doc_id: r for r in run_digests(collapse_runs(documents)).collect()}
    assert (digests[4].start, digests[4].length, digests[4].period, digests[4].exponent_milli) == (1, 30, 10, 3000)
    assert digests[2].n_runs == digests[3].n_runs == 0 and digests[2].start is None
    assert digests[2].runs_sha256 == digests[2].collapsed_sha256 == digests[3].runs_sha256


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_find(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.runs for r in collapse_runs(documents).collect()] == [[] for _ in rows]
