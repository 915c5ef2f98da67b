"""Removal of passages that occur more than once, found with suffix arrays.

Every byte covered by a string of ``width`` bytes that also starts anywhere else
in the corpus is removed. Texts are taken as UTF-8 bytes, and matches never cross
documents.

Sharding. Each window of ``width`` bytes is led by its anchor, the 16-byte gram
with the smallest hash. Equal windows have equal anchors at equal offsets. The
windows of one anchor are a segment, cut in two by offset, so that all windows of
a part contain the same half of a window; its hash is the part's key. Equal
windows therefore always share a key, and only strings that already agree in
half a window do.

Deciding. A key that occurs once has no repeats. Segments that occur twice as a
whole are repeated whole. What is left are the edges of repeated passages: the
segments of a key go to one shard, whose suffix array (see ``suffix_sort``) puts
equal windows next to each other, and common prefixes of ``width`` bytes show
them. A key with very many different segments, such as the edge of a passage
that a third of all documents share, is decided by counting the hashes of its
single windows instead, which combines before the shuffle and needs no shard.

Defined results: a null text is empty; texts shorter than ``width`` stay whole;
of a repeated document each copy loses all windows, since each starts elsewhere
too; an empty table gives an empty result; other columns are ignored. Document
ids must be unique and not null, since a passage is cut from its document by id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.suffix_sort import common_prefixes, suffix_array
from ratewise.llm.tables import read_documents, returns_memory, text_or_empty
from ratewise.session import JobTables

WIDTH = 400
GRAM = 16
SHARD_BYTES = 1_500_000
BYTES_AT_ONCE = 500_000
# Keys with more different segments than this are decided window by window.
SEGMENTS_PER_KEY = 200
PART_WINDOWS = 16

SPAN = "doc_id LONG, start INT, stop INT"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_here[:count], to_here[width - 1 : width - 1 + count])


def segments_of(texts: list[bytes], width: int) -> list[tuple[int, int, int, int, int, int]]:
    """Segments of all texts: text number, first and last window start, anchor, key, content.

    Key and content are 64-bit hashes; both equal means equal segments.
    """
    row = b"".join(texts)
    if len(row) < width:
        return []
    data = np.frombuffer(row, dtype=np.uint8)
    size = len(row) - GRAM + 1
    gram = np.zeros(size, dtype=np.uint64)
    for offset, factor in ((0, 0x9E3779B97F4A7C15), (8, 0xC2B2AE3D27D4EB4F)):
        eight = np.lib.stride_tricks.as_strided(data[offset:], (size, 8), (1, 1))
        word = np.ascontiguousarray(eight).view(np.uint64).ravel() * np.uint64(factor)
        gram ^= word ^ (word >> np.uint64(29))
    gram *= np.uint64(0x9E3779B97F4A7C15)
    # The leftmost of equal grams: its place fills the lowest bits.
    place_bits = np.uint64(max(1, len(row).bit_length()))
    place_mask = (np.uint64(1) << place_bits) - np.uint64(1)
    gram = (gram & ~place_mask) | np.arange(size, dtype=np.uint64)
    anchor = (sliding_minimum(gram, width - GRAM + 1) & place_mask).astype(np.int64)
    lengths = np.array([len(t) for t in texts])
    windows = np.maximum(lengths - width + 1, 0)
    begin = np.cumsum(lengths) - lengths
    at = np.repeat(begin - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    text_of = np.repeat(np.arange(len(texts)), windows)
    anchor = anchor[at]
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    half = width // 2
    view, found = memoryview(row), []
    for text, low, high, x in zip(
        text_of[first].tolist(), at[first].tolist(), at[last].tolist(), anchor[first].tolist(), strict=True
    ):
        start = int(begin[text])
        if high > x - half:
            near = max(low, x - half + 1)
            key = xxhash.xxh3_64_intdigest(view[x : x + half], 1)
            content = xxhash.xxh3_64_intdigest(view[near : high + width], x - near)
            found.append((text, near - start, high - start, x - start, key, content))
        if low <= x - half:
            far = min(high, x - half)
            key = xxhash.xxh3_64_intdigest(view[x - half : x + GRAM], 2)
            content = xxhash.xxh3_64_intdigest(view[low : far + width], x - low)
            found.append((text, low - start, far - start, x - start, key, content))
    return found


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def find_segments(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, low and high (window starts), anchor, key and content of all segments."""

    @returns_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for i, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True), 1):
                ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1])
                if held < BYTES_AT_ONCE and i < batch.num_rows:
                    continue
                if found := segments_of(texts, width):
                    text_of, low, high, anchor, key, content = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([ids[t] for t in text_of], pa.int64()),
                            pa.array(low, pa.int32()),
                            pa.array(high, pa.int32()),
                            pa.array(anchor, pa.int32()),
                            _signed(key),
                            _signed(content),
                        ],
                        ["doc_id", "low", "high", "anchor", "key", "content"],
                    )
                ids, texts, held = [], [], 0

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id LONG, low INT, high INT, anchor INT, key LONG, content LONG"
    )


def repeated_in_shard(segments: list[bytes], width: int) -> list[np.ndarray]:
    """For each segment the starts of its windows that occur again in the shard."""
    # Bytes count from 1, so that the mark behind each segment is no text.
    row = np.zeros(sum(len(s) + 1 for s in segments), dtype=np.uint16)
    begins = np.cumsum([0, *(len(s) + 1 for s in segments)])
    for begin, segment in zip(begins, segments, strict=False):
        row[begin : begin + len(segment)] = np.frombuffer(segment, dtype=np.uint8)
        row[begin : begin + len(segment)] += 1
    order = suffix_array(row, width)
    to_end = np.repeat(begins[1:] - 1, np.diff(begins)) - np.arange(len(row))
    alike = (common_prefixes(row, order, width) >= width) & (to_end >= width)
    repeated = alike.copy()
    of_next = np.flatnonzero(alike[order])
    repeated[order[of_next - 1]] = True
    repeated &= to_end >= width
    return [np.flatnonzero(repeated[a : b - 1]) for a, b in zip(begins, begins[1:], strict=False)]


def _spans(doc_id: int, low: int, starts: np.ndarray, width: int) -> Iterator[tuple[int, int, int]]:
    """Spans of bytes that windows at ``low + starts`` cover."""
    if len(starts):
        breaks = np.flatnonzero(np.diff(starts) > width)
        for a, b in zip(np.append(0, breaks + 1), np.append(breaks, len(starts) - 1), strict=True):
            yield doc_id, low + int(starts[a]), low + int(starts[b]) + width


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    doc_id, start, stop = zip(*spans, strict=True) if spans else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int32()), pa.array(stop, pa.int32())], ["doc_id", "start", "stop"]
    )


def _compare_in_shards(segments: DataFrame, width: int) -> DataFrame:
    """Repeated spans of ``segments`` (key, doc_id, low, n, bytes), one shard per few keys."""

    @returns_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def shard() -> pa.RecordBatch:
            found = repeated_in_shard([r["bytes"] for r in held], width)
            return _span_batch(
                [s for r, starts in zip(held, found, strict=True) if r["n"] == 1 for s in _spans(r["doc_id"], r["low"], starts, width)]
            )

        for batch in batches:
            for row in batch.to_pylist():
                if size >= SHARD_BYTES and held[-1]["key"] != row["key"]:
                    yield shard()
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield shard()

    return segments.repartition("key").sortWithinPartitions("key").mapInArrow(compare, SPAN)


def _decide_by_content(segments: DataFrame, tables: JobTables, name: str, width: int) -> tuple[DataFrame, DataFrame]:
    """Decide segments by their keys and contents alone, as far as that goes.

    ``segments`` has doc_id, low, high, anchor, key, content and n, how often it
    occurs; those with n above 1 are known to repeat and only serve to compare.
    Returns repeated spans, and the open segments: of every key with different
    segments one of each, with the number of ``different`` ones.
    """
    again = segments.groupBy("key").agg(F.sum("n").alias("total")).where("total > 1").select("key")
    shared = tables.write(segments.join(again, "key"), f"{name}-shared")
    contents = tables.write(
        shared.groupBy("key", "content").agg(
            F.sum("n").alias("n"), F.min(F.struct("doc_id", "low", "high", "anchor")).alias("one")
        ),
        f"{name}-contents",
    )
    repeated = (
        shared.where("n = 1")
        .join(contents.where("n > 1").select("key", "content"), ["key", "content"])
        .select("doc_id", F.col("low").alias("start"), (F.col("high") + width).alias("stop"))
    )
    repeated = tables.write(repeated, f"{name}-repeated")
    tables.drop(f"{name}-shared")
    open_keys = contents.groupBy("key").agg(F.count("*").alias("different"), F.min("n").alias("least"))
    return repeated, contents.join(open_keys.where("least = 1 and different > 1"), "key").select("key", "n", "one.*", "different")


def _count_windows(segments: DataFrame, tables: JobTables, width: int) -> DataFrame:
    """Repeated spans of ``segments`` (doc_id, low, anchor, n, bytes) of crowded keys."""

    @returns_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                view, anchor = memoryview(row["bytes"]), row["anchor"] - row["low"]
                last = len(view) - width
                # Parts end where the distance to the anchor is a multiple of their size.
                for stop in range(anchor % PART_WINDOWS, last + PART_WINDOWS, PART_WINDOWS):
                    start, low, high = stop - PART_WINDOWS + 1, max(0, stop - PART_WINDOWS + 1), min(last, stop)
                    if low <= high:
                        key = xxhash.xxh3_64_intdigest(view[stop : start + width], anchor - stop)
                        content = xxhash.xxh3_64_intdigest(view[low : high + width], anchor - low)
                        out.append((row["doc_id"], row["low"] + low, row["low"] + high, row["low"], key, content, row["n"]))
            if out:
                doc_id, low, high, segment, key, content, n = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id, pa.int64()), *(pa.array(x, pa.int32()) for x in (low, high, segment)), _signed(key), _signed(content), pa.array(n, pa.int64())],
                    ["doc_id", "low", "high", "anchor", "key", "content", "n"],
                )

    @returns_memory
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                view, starts = memoryview(row["bytes"]), range(row["first"], row["last"] + 1)
                digests = b"".join(xxhash.xxh3_128_digest(view[i - row["low"] : i - row["low"] + width]) for i in starts)
                hashes = np.frombuffer(digests, dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[:, 0]),
                        pa.array(hashes[:, 1]),
                        pa.array([row["doc_id"]] * len(starts), pa.int64()),
                        pa.array(starts, pa.int32()),
                        pa.array([row["n"]] * len(starts), pa.int64()),
                    ],
                    ["hash", "hash2", "doc_id", "start", "n"],
                )

    # A part's "anchor" is the start of its segment, where its bytes are found again.
    parts = tables.write(
        segments.mapInArrow(cut, "doc_id LONG, low INT, high INT, anchor INT, key LONG, content LONG, n LONG"), "parts"
    )
    repeated, undecided = _decide_by_content(parts, tables, "parts", width)
    undecided = undecided.select(
        "doc_id", F.col("anchor").alias("low"), F.col("low").alias("first"), F.col("high").alias("last"), "n"
    )
    found = tables.write(
        undecided.join(segments.select("doc_id", "low", "bytes"), ["doc_id", "low"]).mapInArrow(
            windows, "hash LONG, hash2 LONG, doc_id LONG, start INT, n LONG"
        ),
        "windows",
    )
    again = found.groupBy("hash", "hash2").agg(F.sum("n").alias("total")).where("total > 1").drop("total")
    single = found.where("n = 1").join(again, ["hash", "hash2"])
    return repeated.union(single.select("doc_id", "start", (F.col("start") + width).alias("stop")))


def find_repeats(documents: DataFrame, tables: JobTables, width: int = WIDTH) -> DataFrame:
    """Spans (doc_id, start, stop) of bytes that repeated windows cover; they may overlap."""
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    segments = tables.write(find_segments(texts, width), "segments").withColumn("n", F.lit(1).cast("long"))
    repeated, undecided = _decide_by_content(segments, tables, "segments", width)
    tables.drop("segments")
    wanted = undecided.groupBy("doc_id").agg(
        F.collect_list(
            F.struct("key", "n", "low", "high", "anchor", (F.col("different") > SEGMENTS_PER_KEY).alias("crowded"))
        ).alias("wanted")
    )
    schema = pa.schema(
        [("key", pa.int64()), ("doc_id", pa.int64()), ("low", pa.int32()), ("anchor", pa.int32())]
        + [("n", pa.int64()), ("crowded", pa.bool_()), ("bytes", pa.binary())]
    )

    @returns_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, wanted in zip(
                batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["wanted"], strict=True
            ):
                data = text.as_py()
                rows = [w | {"doc_id": doc_id, "bytes": data[w["low"] : w["high"] + width]} for w in wanted.as_py()]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    opened = tables.write(
        texts.join(wanted, "doc_id").mapInArrow(
            cut, "key LONG, doc_id LONG, low INT, anchor INT, n LONG, crowded BOOLEAN, bytes BINARY"
        ),
        "opened",
    )
    in_shards = tables.write(_compare_in_shards(opened.where("not crowded"), width), "in-shards")
    by_window = tables.write(_count_windows(opened.where("crowded"), tables, width), "by-window")
    return repeated.union(in_shards).union(by_window)


def without_spans(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes that no span covers, and how many runs were removed."""
    kept, runs, end = [], 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if start > end or not runs:
            kept.append(data[end:start])
            runs += 1
        end = max(end, stop)
    kept.append(data[end:])
    return b"".join(kept), runs


def _with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    listed = spans.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return documents.join(listed, "doc_id", "left")


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with the ``spans`` of ``find_repeats`` cut from ``text``.

    A character that a cut splits is dropped. Null texts stay null.
    """

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(
            spans, lambda t, s: t if t is None or s is None else without_spans(t.encode(), s)[0].decode("utf-8", "ignore")
        )

    marked = _with_spans(documents, spans)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut("text", "spans"))
    return marked.select(*[text.alias("text") if c == "text" else F.col(c) for c in documents.columns])


def passage_removal(spark: SparkSession, base_dir: str, width: int = WIDTH) -> DataFrame:
    """What is removed from every stored document, and the digest of the rest."""
    documents = read_documents(spark, base_dir).select("doc_id", text_or_empty().alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, digests = [], [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"], strict=True):
                data = text.as_py()
                kept, count = without_spans(data, spans.as_py() or [])
                sizes.append(len(data))
                removed.append(len(data) - len(kept))
                runs.append(count)
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    with JobTables(spark, "passages") as tables:
        spans = tables.write(find_repeats(documents, tables, width), "spans")
        return tables.result(
            _with_spans(documents, spans)
            .select("doc_id", "text", "spans")
            .mapInArrow(describe, "doc_id LONG, n_bytes LONG, n_removed LONG, n_spans LONG, kept_sha256 STRING")
        )
