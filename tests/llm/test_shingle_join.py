"""Components against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm import shingle_join
from ratewise.llm.components import fewer_links
from ratewise.llm.shingle_join import document_components, link_documents, shingle_sets, slice_keys
from ratewise.session import JobTables

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)}


def _linked(a, b):
    return bool(a and b) and 100 * len(a & b) >= 85 * len(a | b)


def _expected(rows):
    sets = {i: plain_set(t) for i, t in rows}
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if label[a] != label[b] and _linked(sets[a], sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if g == old else g for i, g in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


def _rows():
    """Made-up documents: copies with edits, a line many share, and odd texts."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(3000)]
    line = "licensed under the same terms as all the others here"
    rows, bases = [], [draw.choices(vocabulary, k=k) for k in (5, 8, 12, 30, 60, 150, 400)]
    for i in range(700):
        words = list(draw.choice(bases)) if i % 3 else draw.choices(vocabulary, k=draw.randint(1, 200))
        for _ in range(draw.randint(0, max(1, len(words) // 40))):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        rows.append((7 * i % 701, " ".join(words) + (f"\n{line}" if i % 4 == 0 else "")))
    odd = ["", None, " \t", "One", "one ", "One two three", "É un deux trois quatre", "é un deux trois quatre"]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


def test_components_against_all_pairs(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as block", "2 as node", "3 as a").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_components(spark, str(tmp_path)).collect()}
    assert got == _expected(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_components(spark, str(tmp_path)).count() == 0


@given(st.lists(st.text(alphabet="aB é\t\n\xa0", max_size=30), min_size=1, max_size=8))
def test_set_sizes(texts):
    assert [len(s) for s in shingle_sets([t.encode() for t in texts])] == [len(plain_set(t)) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 300), st.integers(0, 40), st.integers(0, 40), st.integers(0, 10**6), st.integers(0, 300))
def test_linked_sets_share_a_key(common, more_a, more_b, seed, frequent):
    values = np.random.default_rng(seed).integers(0, 2**64, common + more_a + more_b, dtype=np.uint64)
    a, b = np.unique(values[: common + more_a]), np.unique(np.concatenate((values[:common], values[common + more_a :])))
    if _linked(set(a.tolist()), set(b.tolist())) and len(a) + len(b) > 2 * common:
        left_out = np.sort(values[:frequent])
        assert len(np.intersect1d(slice_keys(a, 85, left_out), slice_keys(b, 85, left_out)))


def test_copies_bring_their_keys_once(spark, monkeypatch):
    words = [f"word{i}" for i in range(60)]
    rows = [(i, " ".join(words)) for i in range(200)] + [(i, " ".join([*words, "more"])) for i in range(200, 400)]
    compared = []

    def counted(links):
        compared.append(links.count())
        return fewer_links(links)

    monkeypatch.setattr(shingle_join, "fewer_links", counted)
    with JobTables(spark, "copies") as tables:
        got = link_documents(spark.createDataFrame(rows, "doc_id long, text string"), tables).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 400
    assert compared[0] < 200


def test_large_blocks_have_few_nodes(spark):
    sized = spark.range(20_000).selectExpr("id % 2 as block", "id as doc_id", "300 + id % 7 * 50 as n_shingles")
    placed = shingle_join._top_nodes(sized).groupBy("block", "node").count().collect()
    assert sum(r["count"] for r in placed) == 20_000
    assert len(placed) <= 2 * 2 * shingle_join.BLOCK_NODES
    assert max(r["count"] for r in placed) < 2 * shingle_join.MOST_NODE_DOCUMENTS


def test_links_are_reduced_in_tasks_of_their_own(spark, monkeypatch):
    plans = []

    def planned(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return fewer_links(links)

    monkeypatch.setattr(shingle_join, "fewer_links", planned)
    with JobTables(spark, "processes") as tables:
        link_documents(spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e")], "doc_id long, text string"), tables)
    # Each such step of a task would keep one more Python process on the executor.
    assert len(plans) == 1 and "MapInArrow" not in plans[0]
