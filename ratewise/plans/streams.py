"""Streaming jobs over the stored tables, read as streams of files.

Each job runs twice from the same saved progress: the first run consumes
everything available, the second resumes and must add nothing. The result is
read back from the sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import effects
from ratewise.plans.common import NEW_RATINGS_CTE, films, rated
from ratewise.plans.ingest import INGEST_RATING_LINES_SQL
from ratewise.plans.modeling import SCORE_REQUEST_BATCH_SQL, store_model
from ratewise.session import new_folder
from ratewise.sources.rating_lines import RATING_COLUMNS
from ratewise.streaming import rating_streams as rs
from ratewise.streaming.rating_streams import StreamOutputs

RUNS = 2


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def table_stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter that stream one stored table: the table's
    own folder when it is one, else its parent folder filtered to its file."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if _is_folder(spark, path):
        return path, None
    return base_dir.rstrip("/"), f"{name}.parquet"


def stream_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid ratings from the rating batch read as a restartable stream."""
    folder, pattern = table_stream_source(spark, base_dir, "rating_lines")
    out = StreamOutputs(new_folder(spark, "stream-rating-lines"))
    for _ in range(RUNS):
        rs.start_rating_ingest(rs.line_stream(spark, folder, pattern), out)
    return rs.read_ingested(spark, out).select(*RATING_COLUMNS)


def stream_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running rating count, mean and latest time per film over the stream."""
    folder, pattern = table_stream_source(spark, base_dir, "rating_lines")
    out = StreamOutputs(new_folder(spark, "stream-item-counts"))
    for _ in range(RUNS):
        rs.start_item_counts(rs.line_stream(spark, folder, pattern), out)
    return rs.read_item_counts(spark, out)


def stream_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests scored as a restartable stream with the stored lambda-5 model."""
    film_rows = films(spark, base_dir)
    fit = effects.fit_effects(rated(spark, base_dir), film_rows, (effects.DEFAULT_LAMBDA,))
    model = effects.load_model(spark.read.parquet(store_model(fit, spark)), film_rows)
    folder, pattern = table_stream_source(spark, base_dir, "score_requests")
    out = StreamOutputs(new_folder(spark, "stream-score-requests"))
    for _ in range(RUNS):
        rs.start_request_scoring(rs.request_stream(spark, folder, pattern), model, out)
    return spark.read.parquet(out.sink("predictions"))


# Reference SQL (DuckDB): a finished stream must hold the batch results.

STREAM_RATING_LINES_SQL = INGEST_RATING_LINES_SQL

STREAM_ITEM_COUNTS_SQL = f"""with {NEW_RATINGS_CTE}
select item_id, count(*) as n_ratings, avg(rating) as mean_rating, max(ts) as last_ts
from new_ratings group by item_id"""

STREAM_SCORE_REQUESTS_SQL = SCORE_REQUEST_BATCH_SQL
