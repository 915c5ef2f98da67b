"""The stages on made-up documents that each of them has something to do with."""

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from ratewise.llm.byte_pairs import TextDecoder


def _prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


def _write(spark, folder, rows, labels, benchmark):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.selectExpr("doc_id", "text", "'en' as lang", "'s' as source", "cast(length(text) as long) as n_chars").write.parquet(
        str(folder / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))


def test_every_decision_takes_effect(spark, tmp_path):
    item, passage = _prose("item", 12), _prose("passage", 55)
    rows = [(i, _prose(i, 120)) for i in range(400)]
    labels = [(i, 1, 0) for i in range(300)]
    for i in range(500, 600):
        rows.append((i, _prose(i, 60) + " ###&&& ###&&& " + _prose(-i, 60)))
        labels.append((i, 0, 0)) if i < 580 else None
    rows += [(700, rows[7][1] + " and"), (701, f"{_prose(701, 50)} {passage} x"), (702, f"{passage} {_prose(702, 50)}")]
    rows += [(703, f"{_prose(703, 60)} {item.upper()}"), (704, None), (705, "")]
    _write(spark, tmp_path, rows, labels, [(1, item)])
    out = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    decoder = TextDecoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert not set(out) & {*range(500, 600), 700, 703}
    assert set(range(400)) <= set(out)
    assert decoder.decode(out[3]) == rows[3][1]
    assert passage[20:-20] not in decoder.decode(out[701]) and passage[20:-20] not in decoder.decode(out[702])


def test_empty_tables(spark, tmp_path):
    _write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_are_handed_few_long_texts_at_once(spark, tmp_path, monkeypatch):
    text = F.repeat(F.lit("word "), 40_000)
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"))
    docs.withColumns({"source": F.lit("made up"), "n_chars": F.length("text")}).write.parquet(str(tmp_path / "documents.parquet"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], ["n"])

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda _, docs, __: docs.mapInArrow(sizes, "n LONG"))])
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    found = [r.n for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) == 40 and max(found) < 10
    assert spark.conf.get(setting, None) == before
