"""Structured Streaming jobs over newly arriving rating lines and scoring
requests.

Every job keeps its progress in a checkpoint folder and writes through a sink
that tolerates replays, so it can be stopped and restarted at any point
without losing or repeating rows:

* typed ratings, quarantined lines and predictions go to Spark's file sink,
  whose commit log makes each micro-batch visible exactly once;
* running per-film counts are a stateful aggregation whose changed rows are
  appended per micro-batch; readers keep, per film, the row of the latest
  micro-batch, and a replayed micro-batch writes identical rows.

Nothing is dropped as late: the streams carry no watermark, and a rating with
an old time counts like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.operators.effects import EffectFit
from ratewise.sources.rating_lines import RATING_COLUMNS, validate_rating_lines
from ratewise.sources.tables import LINES_SCHEMA, SCORE_REQUESTS_SCHEMA


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only the
    file names matching ``file_pattern``)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw ``(line_no, line)`` rows arriving as Parquet files."""
    return file_stream(spark, folder, LINES_SCHEMA, file_pattern, max_files_per_trigger)


def request_stream(spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scoring requests arriving as Parquet files."""
    return file_stream(spark, folder, SCORE_REQUESTS_SCHEMA, file_pattern, max_files_per_trigger)


@dataclass
class StreamOutputs:
    """Where a streaming job writes its results and keeps its progress."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_progress/{name}"


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def start_rating_ingest(lines: DataFrame, out: StreamOutputs, wait: bool = True) -> list[StreamingQuery]:
    """Validate streamed lines into a typed-ratings sink and a quarantine sink.

    Each sink is fed by its own query and checkpoint; validation is a pure
    function of the line, so the two outputs split the stream exactly.
    Processes what is available now and stops; start again to resume.
    """
    checked = validate_rating_lines(lines)
    valid = checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    queries = []
    for name, frame in (("ratings", valid), ("quarantine", bad)):
        q = (
            frame.writeStream.format("parquet")
            .option("path", out.sink(name))
            .option("checkpointLocation", out.checkpoint(name))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    for q in queries:
        _run(q, wait)
    return queries


def read_ingested(spark: SparkSession, out: StreamOutputs, name: str = "ratings") -> DataFrame:
    """Committed rows of an ingest sink."""
    return spark.read.parquet(out.sink(name))


def start_item_counts(lines: DataFrame, out: StreamOutputs, wait: bool = True) -> StreamingQuery:
    """Running count, mean rating and latest time per film over the valid lines.

    The aggregation state lives in the checkpoint; each micro-batch appends
    the films it changed, tagged with the micro-batch id.
    """
    checked = validate_rating_lines(lines).where(F.col("reason").isNull())
    counts = checked.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.max("ts").alias("last_ts"),
    )
    target = out.sink("item_counts")

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(int(batch_id))).write.mode("append").parquet(target)

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", out.checkpoint("item_counts"))
        .trigger(availableNow=True)
        .start()
    )
    return _run(q, wait)


def read_item_counts(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """Current per-film counts: the row of the latest micro-batch per film."""
    changes = spark.read.parquet(out.sink("item_counts"))
    latest = changes.groupBy("item_id").agg(
        F.max_by(F.struct("n_ratings", "mean_rating", "last_ts"), "batch_id").alias("s")
    )
    return latest.select(
        "item_id",
        F.col("s.n_ratings").cast("bigint").alias("n_ratings"),
        F.col("s.mean_rating").alias("mean_rating"),
        F.col("s.last_ts").alias("last_ts"),
    )


def start_request_scoring(requests: DataFrame, model: EffectFit, out: StreamOutputs, wait: bool = True) -> StreamingQuery:
    """Score streamed requests against a fixed stored model.

    Stream-static left joins keep every request: a null or unseen key gives
    a null prediction and ``scored`` false.
    """
    scored = model.predict(requests.select("request_id", "user_id", "item_id"))
    rows = scored.select(
        "request_id",
        "user_id",
        "item_id",
        "prediction",
        F.col("prediction").isNotNull().alias("scored"),
    )
    q = (
        rows.writeStream.format("parquet")
        .option("path", out.sink("predictions"))
        .option("checkpointLocation", out.checkpoint("predictions"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return _run(q, wait)
