"""Token files that give direct access to any token of a corpus.

Texts become token ids with a public tokenizer; an end id closes each
document. Ids are stored as directly addressable codes: an id is cut into
8-bit chunks, the lowest chunks of all ids form level 0, and an id that needs
more chunks has its next one in the following level. A bitmap per level says
which ids continue, and a rank directory counts the set bits before every
512th, so one id is read from a few bytes, without decoding its neighbours.

A token file is a Parquet table of segments in ascending document order.
Documents are range-partitioned and sorted by id, each task writes its own
segments, and the position of a partition in the whole corpus follows from one
row of totals per partition.

Defined results: a null text is an empty one and has only the end id; a
repeated document id keeps all its rows, one after the other in the order of
their texts; documents without an id come first; an empty table gives an empty
file; other columns are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import read_documents, text_or_empty
from ratewise.session import JobTables

RANK_STEP = 512
SEGMENT_TOKENS = 1 << 20
CACHED_CHUNKS = 600_000

SEGMENT_SCHEMA = (
    "partition INT, first_token LONG, n_tokens LONG, doc_ids ARRAY<LONG>, ends ARRAY<LONG>, "
    "levels ARRAY<BINARY>, continues ARRAY<BINARY>, ranks ARRAY<BINARY>"
)

# A word of Latin letters, perhaps with ASCII punctuation behind it. The
# apostrophe is left out: it starts contractions, which are tokens of their own.
PLAIN_CHUNK = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Characters at which Python splits text but the tokenizer does not.
NOT_SPACE = "\x1c\x1d\x1e\x1f"


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ChunkEncoder(dict):
    """Ids (little-endian, 32 bits each) of the chunks between white space.

    The tokenizer drops white space and no token crosses it, so a text has the
    ids of its chunks in order. Each chunk is encoded once and then looked up.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.characters = byte_characters()

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        plain = PLAIN_CHUNK.fullmatch(chunk)
        if not plain:
            ids = self.whole(chunk)
        elif plain[2] or plain[1] != plain[1].lower():
            ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            word = chunk.encode().decode("latin-1").translate(self.characters)
            ids = np.array([t.id for t in self.merge(word)], dtype="<u4").tobytes()
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(c in text for c in NOT_SPACE):
            return self.whole(text)
        if len(self) > CACHED_CHUNKS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_file)


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Directly addressable codes of unsigned ids: levels, bitmaps, rank directories."""
    levels, continues, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        before = np.concatenate(([0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_STEP)))))
        levels.append(rest.astype(np.uint8).tobytes())
        continues.append(np.packbits(more, bitorder="little").tobytes())
        ranks.append(before.astype("<u4").tobytes())
        rest = rest[more] >> 8
    return {"levels": levels, "continues": continues, "ranks": ranks}


def unpack(levels: list[bytes], continues: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, dtype=np.uint32)
    for level, bits in zip(reversed(levels), reversed(continues), strict=True):
        low = np.frombuffer(level, dtype=np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=len(low), bitorder="little")
        low[more.view(bool)] |= ids << 8
        ids = low
    return ids


def token_at(levels: list[bytes], continues: list[bytes], ranks: list[bytes], position: int) -> int:
    """One id of a segment, read without decoding any other."""
    value = 0
    for depth, (level, bits, rank) in enumerate(zip(levels, continues, ranks, strict=True)):
        value |= level[position] << (8 * depth)
        if not bits[position >> 3] >> (position & 7) & 1:
            break
        block = position // RANK_STEP
        start = block * RANK_STEP // 8
        ahead = int.from_bytes(bits[start : (position >> 3) + 1], "little")
        ahead &= (1 << (position - block * RANK_STEP)) - 1
        position = int.from_bytes(rank[4 * block : 4 * block + 4], "little") + ahead.bit_count()
    return value


def write_token_file(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Encode ``documents`` (doc_id, text) and write their ids to ``path``.

    Returns the written segments. Each document's ids are followed by ``end_id``.
    """
    schema = pa.schema(
        [(n, pa.int32() if n == "partition" else pa.int64()) for n in ("partition", "first_token", "n_tokens")]
        + [(n, pa.list_(pa.int64())) for n in ("doc_ids", "ends")]
        + [(n, pa.list_(pa.binary())) for n in ("levels", "continues", "ranks")]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        partition, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        codes: list[bytes] = []
        held = 0

        def segment() -> pa.RecordBatch:
            row = {
                "partition": partition,
                "first_token": first,
                "n_tokens": held // 4,
                "doc_ids": doc_ids,
                "ends": np.cumsum([len(c) // 4 for c in codes]).tolist(),
            } | pack(np.frombuffer(b"".join(codes), dtype="<u4"))
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                codes.append(encoder.encode(text.as_py()) + end)
                held += len(codes[-1])
                if held >= 4 * SEGMENT_TOKENS:
                    yield segment()
                    first += held // 4
                    doc_ids, codes, held = [], [], 0
        if codes:
            yield segment()

    ordered = (
        documents.select("doc_id", text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)
    return documents.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(path)


def read_token_file(segments: DataFrame) -> DataFrame:
    """Describe each document of a token file from the ids stored in it.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["levels"], row["continues"]).astype("<u4")
                ends = np.array(row["ends"], dtype=np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "partition": pa.array([row["partition"]] * len(ends), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start_here": starts + row["first_token"],
                        "n_tokens": ends - starts,
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    found = segments.mapInArrow(
        documents, "partition INT, doc_id LONG, start_here LONG, n_tokens LONG, ids_crc32 LONG"
    )
    # One row per partition: its tokens, and from them all tokens before it.
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        segments.groupBy("partition")
        .agg(F.sum("n_tokens").alias("held"))
        .select("partition", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    )
    return found.join(F.broadcast(offsets), "partition").select(
        "doc_id", (F.col("offset") + F.col("start_here")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_index(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token file and list what it holds per document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with JobTables(spark, "token-file") as tables:
        segments = write_token_file(
            read_documents(spark, base_dir), tables.path("segments"), f"{folder}/word_bpe_49k.json"
        )
        return tables.result(read_token_file(segments))
