"""Links and components against all pairs."""

import numpy as np
import pytest

from ratewise.llm import vector_links
from ratewise.llm.vector_links import vector_components
from ratewise.session import JobTables


def _rows():
    """Made-up vectors: dense groups larger than a list, pairs, copies, and odd ones."""
    draw = np.random.default_rng(3)
    rows = [draw.normal(size=24) for _ in range(900)]
    for size, spread in ((150, 0.03), (12, 0.04), (2, 0.03), (2, 0.03), (40, 0.055)):
        centre = draw.normal(size=24)
        rows += [centre + draw.normal(size=24) * spread * np.linalg.norm(centre) / 2 for _ in range(size)]
    rows += [rows[0], rows[0], rows[5] * 2]
    found = [(i * 7 % 5003, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]
    nan, inf = float("nan"), float("inf")
    return found + [(9000, None), (9001, []), (9002, [0.0] * 24), (9003, [nan] * 24), (9004, [inf, 1.0]), (9005, [None, 1.0])]


def _expected(rows):
    ids = [i for i, _ in rows]
    good = [k for k, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([rows[k][1] for k in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, True)
    label = np.array([ids[k] for k in good])
    while (lower := np.where(linked, label, 10**9).min(axis=1)).tolist() != label.tolist():
        label = lower
    out = {i: (0, i) for i in ids}
    out |= {ids[k]: (int(n) - 1, int(c)) for k, n, c in zip(good, linked.sum(axis=1), label)}
    return out


def test_against_all_pairs(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as component", "2 as vector").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    got = vector_components(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == _expected(rows)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 0.0])], [(2, [1.0]), (1, [1.0, 0.0])]])
def test_tiny_tables(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = sorted(tuple(r) for r in vector_components(spark, str(tmp_path)).collect())
    assert got == ([(1, 1, 1, True), (2, 1, 1, False)] if len(rows) == 2 else [(i, 0, i, True) for i, _ in rows])


def test_vectors_kept_apart_once_meet_elsewhere(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "GROUP", 10)
    members = spark.range(20).selectExpr("id as vec_id", "explode(sequence(1, 16)) as side")
    parts = {}
    for row in vector_links._in_parts(members, "side", "first").collect():
        parts.setdefault(row.meeting, set()).add(row.vec_id)
    assert len(parts) == 32
    assert {(a, b) for part in parts.values() for a in part for b in part} == {(a, b) for a in range(20) for b in range(20)}


def test_large_group_does_not_hide_missing_pairs(spark, tmp_path, monkeypatch):
    draw = np.random.default_rng(5)
    centres = np.repeat(draw.normal(size=(61, 24)), [400] + [2] * 60, axis=0)
    rows = [(i, v.tolist()) for i, v in enumerate(centres + draw.normal(size=centres.shape) * 0.02)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    # A search that finds the large group and none of the pairs.
    chain = spark.range(1, 400).selectExpr("id as a", "id - 1 as b")
    monkeypatch.setattr(vector_links, "search_links", lambda *_: chain)
    got = vector_components(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == _expected(rows)


def test_tables_of_whole_vectors_are_not_sized_by_rows(spark, monkeypatch):
    sized, write = {}, JobTables.write

    def noted(self, df, name, rows=None):
        if "vector" in df.columns:
            sized[name] = rows
        return write(self, df, name, rows)

    monkeypatch.setattr(JobTables, "write", noted)
    with JobTables(spark, "sizes") as tables:
        vector_links.link_vectors(spark.createDataFrame([(1, [1.0, 0.0])], "vec_id long, embedding array<double>"), tables)
    assert "copies" in sized and set(sized.values()) == {None}


def test_unrelated_vectors_are_audited_by_a_bounded_number(spark, monkeypatch):
    vectors = np.random.default_rng(7).normal(size=(3000, 24))
    rows = [(i, v.tobytes(), i) for i, v in enumerate(vectors)]
    drawn, compare = [], vector_links._compare_drawn
    monkeypatch.setattr(vector_links, "DRAWN_BYTES", 500 * 24 * 8)
    monkeypatch.setattr(vector_links, "_compare_drawn", lambda grouped, some: drawn.append(len(some)) or compare(grouped, some))
    with JobTables(spark, "audit") as tables:
        assert vector_links.audit_groups(spark.createDataFrame(rows, "vec_id long, vector binary, component long"), tables, 1)[0]
    assert 400 < sum(drawn) < 1200


def test_pairs_at_the_threshold_meet_among_many_others(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "GROUP", 256)
    draw = np.random.default_rng(8)
    # All vectors lean to one side, as learned ones do.
    vectors = draw.normal(size=(4000, 32)) + 0.5
    unit = vectors[:400] / np.linalg.norm(vectors[:400], axis=1, keepdims=True)
    away = draw.normal(size=unit.shape)
    away -= (away * unit).sum(axis=1, keepdims=True) * unit
    near = 0.951 * unit + np.sqrt(1 - 0.951**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    rows = [(i, v.tobytes()) for i, v in enumerate(np.concatenate((vectors, near)))]
    with JobTables(spark, "search") as tables:
        links = vector_links.search_links(spark.createDataFrame(rows, "vec_id long, vector binary"), tables, 8, 1)
        found = {tuple(sorted(r)) for r in links.collect()}
    assert len(found & {(i, 4000 + i) for i in range(400)}) >= 398
