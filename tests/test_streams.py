"""Streaming jobs cut into several files and runs: stopping and restarting
from saved progress loses and repeats nothing, and the final result equals
the batch job."""

import os
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ratewise.operators import effects
from ratewise.plans.common import films, rated
from ratewise.sources import rating_lines
from ratewise.sources.tables import read_rating_lines, read_score_requests
from ratewise.streaming import rating_streams as rs


def _chunks(spark, df, n, order):
    """Write ``df`` as ``n`` Parquet folders of consecutive ``order`` ranges."""
    rows = df.orderBy(order).collect()
    folder = tempfile.mkdtemp(prefix="ratewise-stream-src-")
    size = (len(rows) + n - 1) // n
    paths = []
    for i in range(n):
        part = rows[i * size : (i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths


def _feed(paths, live):
    """Make chunk folders visible to the stream by moving their files in."""
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(live, f"{uuid.uuid4().hex}.parquet"))


@pytest.fixture()
def outputs(spark):
    return rs.StreamOutputs(os.path.join(tempfile.mkdtemp(prefix="ratewise-stream-out-"), "out"))


def test_rating_ingest_survives_restarts(spark, outputs):
    lines = read_rating_lines(spark, data_dir("odd"))
    _, paths = _chunks(spark, lines, 5, "line_no")
    live = tempfile.mkdtemp(prefix="ratewise-stream-live-")
    for i in range(0, 5, 2):
        _feed(paths[i : i + 2], live)
        rs.start_rating_ingest(rs.line_stream(spark, live, max_files_per_trigger=1), outputs)
    rs.start_rating_ingest(rs.line_stream(spark, live), outputs)
    got = rs.read_ingested(spark, outputs).collect()
    want = rating_lines.valid_ratings(lines).collect()
    assert Counter(tuple(r) for r in got) == Counter(tuple(r) for r in want)
    bad = rs.read_ingested(spark, outputs, "quarantine").count()
    assert bad + len(got) == lines.count()


def test_item_counts_do_not_depend_on_batches(spark, outputs):
    lines = read_rating_lines(spark, data_dir("odd"))
    _, paths = _chunks(spark, lines, 4, "line_no")
    live = tempfile.mkdtemp(prefix="ratewise-stream-live-")
    for i in range(4):
        _feed(paths[i : i + 1], live)
        rs.start_item_counts(rs.line_stream(spark, live), outputs)
    got = {r.item_id: (r.n_ratings, r.mean_rating, r.last_ts) for r in rs.read_item_counts(spark, outputs).collect()}
    valid = rating_lines.valid_ratings(lines)
    want = {
        r.item_id: (r.n, r.m, r.t)
        for r in valid.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"), F.max("ts").alias("t"))
        .collect()
    }
    assert set(got) == set(want)
    for k, (n, m, t) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(m) and got[k][2] == t


def test_request_scoring_stream_equals_batch(spark, outputs):
    base = data_dir("odd")
    film_rows = films(spark, base)
    fit = effects.fit_effects(rated(spark, base), film_rows, (5.0,))
    model = effects.load_model(fit.model_table(), film_rows)
    requests = read_score_requests(spark, base)
    _, paths = _chunks(spark, requests, 3, "request_id")
    live = tempfile.mkdtemp(prefix="ratewise-stream-live-")
    for i in range(3):
        _feed(paths[i : i + 1], live)
        rs.start_request_scoring(rs.request_stream(spark, live), model, outputs)
    got = {r.request_id: r for r in spark.read.parquet(outputs.sink("predictions")).collect()}
    want = {r.request_id: r for r in fit.predict(requests).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g.scored == (w.prediction is not None)
        if w.prediction is not None:
            assert g.prediction == pytest.approx(w.prediction)
