"""Session construction and the shared folder for materialised tables."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Settings every job relies on: adaptive execution re-plans joins from the
# sizes seen at run time (a small effect table becomes a broadcast, a hot film
# is split across tasks) and coalesces tiny shuffle partitions.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


# Rows of a few numbers each that one file of an intermediate table should hold.
ROWS_PER_FILE = 200_000
# Most rows of a table that every executor holds whole; about 200 MB of films.
LOOKUP_ROWS = 2_000_000
# Most bytes of rows that a Python task is handed at once.
BATCH_BYTES = 1_000_000
# Ratings that one task takes in when they are dealt out by user or the like.
ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None,
    app_name: str = "ratewise",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Materialised tables and streaming progress go there, so that any executor
    can read them after another one is lost. A local session without the
    setting gets a fresh private folder; a cluster session must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="ratewise-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/ratewise/{name}-{uuid.uuid4().hex}"


# The folder of the intermediate tables of the job that is running, if it has one.
_JOB_FOLDER: ContextVar[str | None] = ContextVar("job_folder", default=None)


@contextmanager
def temporary_tables(spark: SparkSession, job: str) -> Iterator[None]:
    """Remove what :func:`materialize` writes inside the block when it ends.

    For jobs whose result no longer reads their intermediate tables.
    """
    folder = new_folder(spark, job)
    outer = _JOB_FOLDER.set(folder)
    try:
        yield
    finally:
        _JOB_FOLDER.reset(outer)
        remove_folder(spark, folder)


def leaves_no_tables(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run ``job`` (spark, ...) inside :func:`temporary_tables`."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_tables(spark, job.__name__):
            return job(spark, *args, **kwargs)

    return run


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python tasks about a megabyte at a time inside the block.

    For jobs on long texts: Spark otherwise counts only rows, and ten thousand texts
    are held several times over, in the JVM and in Python, by every task.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    This cuts the lineage: later jobs read the written rows instead of
    recomputing the plan, and a lost executor costs only a file re-read. The
    table goes when the process ends, or with the :func:`temporary_tables`
    around the call.
    """
    folder = _JOB_FOLDER.get()
    path = f"{folder}/{name}-{uuid.uuid4().hex}" if folder else lasting_folder(df.sparkSession, name)
    return write_table(df, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back."""
    spark = df.sparkSession
    # Doubles here are sums and effects, nearly all distinct: a dictionary
    # page would cost time and be dropped. Keys keep their dictionaries.
    options = {
        f"parquet.enable.dictionary#{f.name}": "false"
        for f in df.schema.fields
        if isinstance(f.dataType, DoubleType)
    }
    df.write.mode("errorifexists").options(**options).parquet(path)
    # The schema is known, so reading back needs no job to infer it.
    return spark.read.schema(df.schema).parquet(path)


def lookup(table: DataFrame) -> DataFrame:
    """``table``, one row per film or the like, to be joined where the other rows are.

    Spark moves and sorts both sides of a join once the smaller one takes more than a
    few megabytes. Ratings outnumber films by far, so up to ``LOOKUP_ROWS`` films go to
    the ratings instead. ``table`` has been written, so that counting it is cheap.
    """
    return F.broadcast(table) if table.count() <= LOOKUP_ROWS else table


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` in parts of bounded size.

    For rows that are combined where they arrive: what a task then holds in memory
    depends neither on the size of the table nor on how well its rows compress.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(parts, *keys)


def lasting_folder(spark: SparkSession, name: str) -> str:
    """A new folder path that stays until the process ends, and goes then."""
    path = new_folder(spark, name)
    atexit.register(_remove_at_exit, spark, path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder through the file system that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def in_files_of(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, in as many partitions as they fill.

    A small table written from a large shuffle would otherwise be hundreds of
    nearly empty files, each with its own task to write and to read.
    """
    return df.coalesce(max(1, -(-rows // ROWS_PER_FILE)))


class JobTables:
    """The intermediate tables of one job, in a folder of their own.

    Used as a context manager: the folder goes when the block ends, also after
    an error. What the job returns must not read it any more, so a job ends
    with ``result``, which writes the (small) result to a folder that stays
    readable until the process ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.job = job
        self.folder = new_folder(spark, job)

    def __enter__(self) -> JobTables:
        return self

    def __exit__(self, *error) -> None:
        remove_folder(self.spark, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
        """Write ``df`` as the job's table ``name`` and read it back.

        ``rows``, where known, is about how many narrow rows it has, and sets
        the number of files.
        """
        return write_table(df if rows is None else in_files_of(df, rows), self.path(name))

    def drop(self, name: str) -> None:
        """Remove a table that no later step reads, to free its disk early."""
        remove_folder(self.spark, self.path(name))

    def result(self, df: DataFrame) -> DataFrame:
        """Write the job's result where it outlives the intermediate tables."""
        return write_table(df, lasting_folder(self.spark, f"{self.job}-result"))


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:
        remove_folder(spark, path)
