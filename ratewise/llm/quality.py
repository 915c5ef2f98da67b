"""Quality selection by importance resampling.

Two generative models of hashed character n-grams are fitted: one on documents
labelled as good, one on the whole raw corpus. A document's weight is the log
ratio of the two over its least likely passage, so that one bad passage counts
in a long document as it does in a short one. Documents are then drawn without
replacement in proportion to their weights: each gets its weight plus a Gumbel
draw, and the top k are kept.

k is the number of documents at or above a cut. The cut is read from labelled
documents that took no part in the fit; losing a good one counts
``GOOD_COUNTS_FOR`` times as much as keeping a bad one.

Defined results: a document without text has weight 0, as unlikely under either
model; labels with nulls are ignored; without good or without bad labels every
document is kept; repeated rows draw alike and stay or go together, so ties can
keep more than k; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import read_documents, read_table, returns_memory
from ratewise.session import JobTables

GRAM = 5
PASSAGE = 8
BUCKET_BITS = 18
PRIOR_COUNT = 3.0
LABELLED = 20_000
GOOD_COUNTS_FOR = 5.0
# How strongly weights outweigh chance in the draw.
SHARPNESS = 10.0
CUT_BINS = 4096
CUT_ROWS = 10_000
BYTES_AT_ONCE = 250_000


def coded(text: str | None) -> bytes:
    """A text as its n-grams are read from it."""
    return f" {text.lower()} ".encode() if text else b""


def in_pieces(texts: pa.Array, overlap: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Coded texts, a quarter of a megabyte at a time, and the number of the text each is from.

    Long texts come in pieces that overlap, so no text is too long to work on.
    """
    pieces, owners, held = [], [], 0
    for number, text in enumerate(texts):
        row = coded(text.as_py())
        for start in range(0, max(1, len(row) - overlap), BYTES_AT_ONCE - overlap):
            pieces.append(row[start : start + BYTES_AT_ONCE])
            owners.append(number)
            held += len(pieces[-1])
            if held >= BYTES_AT_ONCE:
                yield pieces, np.array(owners)
                pieces, owners, held = [], [], 0
    if pieces:
        yield pieces, np.array(owners)


def gram_buckets(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all pieces in a row, and how many each piece has."""
    row = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    count = max(0, len(row) - GRAM + 1)
    key = np.zeros(count, dtype=np.uint64)
    for i in range(GRAM):
        key <<= np.uint64(8)
        key |= row[i : i + count]
    key *= np.uint64(0x9E3779B97F4A7C15)
    key >>= np.uint64(64 - BUCKET_BITS)
    inside = np.ones(len(row), dtype=bool)
    ends = np.cumsum(sizes)
    for back in range(1, GRAM):
        inside[np.maximum(ends - back, 0)[sizes >= back]] = False
    return key[inside[:count]].astype(np.int64), np.maximum(sizes - GRAM + 1, 0)


def fit_log_ratio(documents: DataFrame, good_ids: DataFrame) -> np.ndarray:
    """Log ratio of the two models per n-gram bucket.

    Counts cover every document; what comes to the driver is one row per bucket.
    """
    flagged = documents.join(F.broadcast(good_ids.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left")

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            is_good = np.array([bool(g) for g in batch["good"].to_pylist()], dtype=bool)
            for pieces, owners in in_pieces(batch["text"], GRAM - 1):
                buckets, sizes = gram_buckets(pieces)
                raw += np.bincount(buckets, minlength=len(raw))
                good += np.bincount(buckets[np.repeat(is_good[owners], sizes)], minlength=len(good))
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(good[seen])], ["bucket", "raw", "good"])

    totals = (
        flagged.select("text", "good")
        .mapInArrow(count, "bucket LONG, raw LONG, good LONG")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
        .toPandas()
    )
    raw, good = np.zeros((2, 1 << BUCKET_BITS))
    raw[totals["bucket"]], good[totals["bucket"]] = totals["raw"], totals["good"]
    share = good.sum() / max(raw.sum(), 1)
    return np.log((good + PRIOR_COUNT) / (raw * share + PRIOR_COUNT)).astype(np.float32)


def passage_weights(texts: pa.Array, log_ratio: np.ndarray) -> np.ndarray:
    """Per text the smallest summed log ratio of ``PASSAGE`` n-grams in a row."""
    weights = np.full(len(texts), np.inf)
    for pieces, owners in in_pieces(texts, GRAM + PASSAGE - 2):
        buckets, sizes = gram_buckets(pieces)
        before = np.concatenate(([0.0], np.cumsum(log_ratio[buckets], dtype=np.float64)))
        start = 0
        for owner, size in zip(owners.tolist(), sizes.tolist()):
            own = before[start : start + size + 1]
            least = (own[PASSAGE:] - own[:-PASSAGE]).min() if size > PASSAGE else own[-1] - own[0]
            weights[owner] = min(weights[owner], least)
            start += size
    # Sums over a portion differ in their last bits with the portion's other texts.
    return np.round(weights, 6)


def weigh(documents: DataFrame, log_ratio: np.ndarray) -> DataFrame:
    """``documents`` with the column log_weight in place of their other columns but doc_id."""
    model = documents.sparkSession.sparkContext.broadcast(log_ratio)

    @returns_memory
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = passage_weights(batch["text"], model.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(found, pa.float64())], ["doc_id", "text_hash", "log_weight"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        weights, "doc_id LONG, text_hash LONG, log_weight DOUBLE"
    )


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight from which on documents are taken for good."""
    if not len(good) or not len(bad):
        return -np.inf
    good, bad = np.sort(good), np.sort(bad)
    cuts = np.sort(np.concatenate((good, bad, [np.inf])))
    lost = np.searchsorted(good, cuts, side="left") / len(good)
    caught = np.searchsorted(bad, cuts, side="left") / len(bad)
    best = int(np.argmax(caught - GOOD_COUNTS_FOR * lost))
    # Half-way to the next lower weight, to leave room on both sides.
    return float((cuts[best - 1] + cuts[best]) / 2) if best else -np.inf


def top_k_bound(keys: DataFrame, k: int) -> float:
    """The k-th largest value of the column ``key``, for any k.

    Each pass counts equal ranges of values and goes on in the one that holds
    the k-th, until few enough values are left to look at.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    if low is None or k <= 0:
        return np.inf
    while True:
        inside = keys.where(F.col("key").between(low, high))
        width = (high - low) / CUT_BINS
        if inside.count() <= CUT_ROWS or width <= abs(high) * 1e-13:
            values = inside.groupBy("key").count().orderBy(F.desc("key")).limit(CUT_ROWS).collect()
            for value, count in values:
                k -= count
                if k <= 0:
                    return value
            return low
        slot = F.least(F.floor((F.col("key") - low) / width), F.lit(CUT_BINS - 1)).alias("slot")
        counted = inside.groupBy(slot).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in counted.orderBy(F.desc("slot")).collect():
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n


def select_documents(documents: DataFrame, labels: DataFrame, tables: JobTables, seed: int = 0) -> DataFrame:
    """doc_id, text_hash, log_weight, draw_key and kept of every document.

    ``labels`` has doc_id, quality and toxic (0 or 1); up to ``LABELLED`` of its
    rows, chosen by hash, are used: half to fit, half to set the cut.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sample = tables.write(
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"), draw.alias("draw"))
        .dropDuplicates(["doc_id"])
        .orderBy("draw", "doc_id")
        .limit(LABELLED),
        "labelled",
    )
    fitted = F.col("draw") % 2 == 0
    log_ratio = fit_log_ratio(documents.select("doc_id", "text"), sample.where(fitted & F.col("good")))
    weights = tables.write(weigh(documents, log_ratio), "weights")
    tested = weights.join(F.broadcast(sample.where(~fitted)), "doc_id").select("good", "log_weight").toPandas()
    good = tested["good"].to_numpy(dtype=bool)
    found = tested["log_weight"].to_numpy(dtype=float)
    cut = best_cut(found[good], found[~good])
    uniform = (F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text_hash"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = tables.write(
        weights.withColumn("key", SHARPNESS * F.col("log_weight") - F.log(-F.log(uniform))), "keys"
    )
    bound = top_k_bound(keyed, keyed.where(F.col("log_weight") >= F.lit(cut)).count())
    return keyed.select(
        "doc_id", "text_hash", "log_weight", F.col("key").alias("draw_key"), (F.col("key") >= F.lit(bound)).alias("kept")
    )


def document_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every stored document and whether the draw keeps it."""
    labels = read_table(spark, base_dir, "labels", "doc_id", "quality", "toxic")
    with JobTables(spark, "quality") as tables:
        return tables.result(select_documents(read_documents(spark, base_dir), labels, tables).drop("text_hash"))
