"""Exact Jaccard join of documents on word shingles, with signature trees.

Two documents are linked when their sets of shingles (runs of words) overlap by
at least a given percentage of their union. By default a shingle has four words
and the percentage is 85.

Blocks. Documents of similar size cut the range of shingle hashes into the same
m slices. Linked documents differ in at most D shingles, so in at most D slices,
and m is larger than D. Every document emits keys of its D + 1 fullest slices, of
which at least one is equal in both; documents that share a key may be linked,
those that share none cannot be. The connected groups of that relation are the
blocks, and no link leaves a block. Shingles that
one document in a thousand has, such as those of licence lines, are left out of
the slices: that takes nothing from the guarantee, since two sets without them
differ in no more shingles than before, and keeps blocks small.

Trees. Within a block, documents are sorted by size and packed into nodes. A
node holds the range of its documents' sizes and a bitmap, the OR of their
shingles' bits. Two trees are traversed together from the roots: a pair of nodes
whose bitmaps and sizes cannot give the needed overlap is dropped with all pairs
below it. Pairs of documents that remain are compared exactly, unless links
already found connect them. Large blocks are spread over many tasks: each task
gets two of the block's top nodes. Every top node first meets the first one,
which connects groups of copies; later only top nodes that are not yet in one
component meet.

Defined results: a document without words has no shingles and no links; one with
fewer words than a shingle has one shingle, its whole text; equal sets are linked
whatever their texts; a null id is no document and is left out of the links; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components, fewer_links, stars
from ratewise.llm.tables import read_documents, returns_memory, split_by_ids, text_or_empty
from ratewise.session import JobTables

WORDS = 4
PERCENT = 85
# A large block has about eight top nodes, as far as these bounds on their size allow.
NODE_DOCUMENTS, MOST_NODE_DOCUMENTS, MOST_NODE_SHINGLES = 64, 2048, 1_000_000
BLOCK_NODES = 8
BITMAP_BITS = 2048
PAIRS_AT_ONCE = 16_384
BYTES_AT_ONCE = 500_000
CLASS_STEP = 2
COMMON_SHARE = 0.001
COMMON_LEAST = 50
SHINGLES_AT_ONCE = 4_000_000
KEYS_AT_ONCE = 1_000_000

WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
BYTE_FACTOR = 0xD6E8FEB86659FD93
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(factor: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``factor`` modulo 2**64."""
    steps = []
    for one, count in ((factor, 1024), (pow(factor, 1024, 1 << 64), size // 1024 + 1)):
        powers = np.full(count, one, dtype=np.uint64)
        powers[0] = 1
        steps.append(np.cumprod(powers))
    return np.outer(steps[1], steps[0]).ravel()[:size]


def shingle_sets(texts: list[bytes], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each UTF-8 text, A to Z in lower case."""
    row = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    power, inverse = (_powers(f, len(row)) for f in (BYTE_FACTOR, pow(BYTE_FACTOR, -1, 1 << 64)))
    space = SPACES[row]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    summed = np.concatenate((np.zeros(1, np.uint64), np.cumsum((row.astype(np.uint64) + np.uint64(1)) * power)))
    word = mixed((summed[ends] - summed[starts]) * inverse[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(starts, text_ends, side="right")
    following = np.concatenate((word, np.zeros(words, np.uint64)))
    run = word
    for ahead in range(1, words):
        run = run * WORD_FACTOR + following[ahead : ahead + len(word)]
    run = mixed(run)
    sets, first = [], 0
    for end in last.tolist():
        if end - first >= words:
            sets.append(np.unique(run[first : end - words + 1]))
        elif end > first:
            whole = np.uint64(end - first)
            for one in word[first:end]:
                whole = (np.array([whole]) * WORD_FACTOR + one)[0]
            sets.append(mixed(np.array([whole])))
        else:
            sets.append(np.zeros(0, np.uint64))
        first = end
    return sets


def size_classes(size: int, percent: int) -> list[tuple[int, int, int]]:
    """Classes that a set of this size takes part in: number, slices, keys needed.

    Any two sets that can be linked share a class. Of its slices, fewer than
    ``needed`` differ between this set and any that it can be linked to there.
    """
    found, low, number = [], 1, 0
    while low <= size:
        following = max(low + 1, int(low * CLASS_STEP))
        high = (following - 1) * 100 // percent
        if size <= high:
            partner = size * 100 // percent if size < following else following - 1
            differ = (100 - percent) * (size + partner) // (100 + percent)
            most = (100 - percent) * (following - 1 + high) // (100 + percent)
            if differ:
                # A few slices more than can differ, since some are empty.
                found.append((number, most + 5 + most // 8, differ + 1))
        low, number = following, number + 1
    return found


def slice_keys(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of a set in all its classes, without the ``common`` shingles.

    Slices have one order for all sets, those with most shingles first, since
    unrelated sets hardly share them. The first slice that two linked sets share
    comes in both behind slices that differ only. So each set needs keys of one
    slice more than can differ. A set with fewer filled slices has keys of its
    empty ones too.
    """
    keys, size = [], len(shingles)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        shingles = shingles[common[at] != shingles]
    values = mixed(shingles + np.uint64(1))
    for number, slices, needed in size_classes(size, percent):
        part = ((shingles >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))[: len(part)])
        place = part[starts] + np.uint64(number << 40)
        if len(starts):
            strongest = np.argsort(-np.diff(starts, append=len(part)), kind="stable")[:needed]
            keys.append(mixed(np.add.reduceat(values, starts) ^ mixed(place))[strongest])
        if len(starts) < needed:
            missing = np.setdiff1d(np.arange(slices, dtype=np.uint64), part) + np.uint64(number << 40)
            keys.append(mixed(~mixed(missing)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _in_portions(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch as bytes, half a megabyte at a time, and where they start."""
    texts, first, held = [], 0, 0
    for text in batch[column].cast(pa.binary()):
        texts.append(text.as_py())
        held += len(texts[-1])
        if held >= BYTES_AT_ONCE:
            yield first, texts
            texts, first, held = [], first + len(texts), 0
    if texts:
        yield first, texts


def common_shingles(documents: DataFrame, words: int) -> np.ndarray:
    """Shingles that at least one document in a thousand has, and fifty in all.

    Every document is counted. Each task reports what is that common among its
    own documents, so no common shingle is missed, and there are at most a
    thousand times as many as an average document has.
    """

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def report() -> pa.RecordBatch:
            shingle, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= max(2, COMMON_SHARE * len(held))
            n = np.zeros(often.sum() + 1, dtype=np.int64)
            n[0] = len(held)
            n[1:] = times[often]
            # The first row, without a shingle, has the number of documents.
            names = pa.array([None, *shingle[often].view(np.int64).tolist()], pa.int64())
            return pa.RecordBatch.from_arrays([names, pa.array(n)], ["shingle", "n"])

        for batch in batches:
            for _, texts in _in_portions(batch, "text"):
                sets = shingle_sets(texts, words)
                held += sets
                size += sum(map(len, sets))
                if size >= SHINGLES_AT_ONCE:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    counts = (
        documents.select(text_or_empty().alias("text"))
        .mapInArrow(count, "shingle LONG, n LONG")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    counts = counts.persist()
    total = counts.where("shingle is null").select("n").first()
    found = counts.where(F.col("n") >= max(COMMON_LEAST, COMMON_SHARE * total.n)).where("shingle is not null") if total else counts
    common = np.array([r.shingle for r in found.select("shingle").collect()], dtype=np.int64)
    counts.unpersist()
    return np.sort(common.view(np.uint64))


def describe_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, two digests of the set, and its slice keys."""
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, words))

    @returns_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _in_portions(batch, "text"):
                sets = shingle_sets(texts, words)
                digests = np.array([[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets]).view(np.int64)
                keys = [slice_keys(s, percent, common.value).view(np.int64) for s in sets]
                offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests[:, 0]),
                        pa.array(digests[:, 1]),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
                    ],
                    ["doc_id", "n_shingles", "digest", "digest2", "keys"],
                )

    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        describe, "doc_id LONG, n_shingles LONG, digest LONG, digest2 LONG, keys ARRAY<LONG>"
    )


class Tree:
    """Signature tree over documents in their given order."""

    def __init__(self, sets: list[np.ndarray]):
        bits = np.zeros((len(sets), BITMAP_BITS), dtype=bool)
        for i, s in enumerate(sets):
            bits[i, s & np.uint64(BITMAP_BITS - 1)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        sizes = np.array([len(s) for s in sets])
        doubled = sizes - bits.sum(axis=1)
        #: From the documents up: bitmap, smallest size, largest size, most shingles that share a bit.
        self.levels = [(maps, sizes, sizes, doubled)]
        while len(self.levels[-1][1]) > 1:
            maps, low, high, doubled = self.levels[-1]
            pairs = np.arange(0, len(low), 2)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(maps, pairs),
                    np.minimum.reduceat(low, pairs),
                    np.maximum.reduceat(high, pairs),
                    np.maximum.reduceat(doubled, pairs),
                )
            )


def possible_pairs(one: Tree, other: Tree, percent: int = PERCENT) -> np.ndarray:
    """Pairs of documents that the trees cannot rule out."""
    a = b = np.zeros(1, dtype=np.int64)
    depth = max(len(one.levels), len(other.levels))
    for level in range(depth - 1, -1, -1):
        levels = [tree.levels[min(level, len(tree.levels) - 1)] for tree in (one, other)]
        possible = np.zeros(len(a), dtype=bool)
        for start in range(0, len(a), PAIRS_AT_ONCE):
            part = slice(start, start + PAIRS_AT_ONCE)
            (map_a, low_a, high_a, doubled_a), (map_b, low_b, high_b, doubled_b) = (
                [x[at[part]] for x in found] for found, at in zip(levels, (a, b), strict=True)
            )
            most = np.bitwise_count(map_a & map_b).sum(axis=1, dtype=np.int64) + np.minimum(doubled_a, doubled_b)
            most = np.minimum(most, np.minimum(high_a, high_b))
            possible[part] = most * (100 + percent) >= percent * (low_a + low_b)
        a, b = a[possible], b[possible]
        if level:
            a, b = _children(a, one, level), _children(b, other, level)
            a, b = np.repeat(a, b.shape[1], axis=1).ravel(), np.tile(b, (1, a.shape[1])).ravel()
            real = (a >= 0) & (b >= 0)
            a, b = a[real], b[real]
    return np.stack([a, b], axis=1)


def _children(nodes: np.ndarray, tree: Tree, level: int) -> np.ndarray:
    """Nodes one level down, -1 where there is none; a lower tree waits at its root."""
    if level >= len(tree.levels):
        return nodes[:, None]
    below = np.stack([2 * nodes, 2 * nodes + 1], axis=1)
    below[below >= len(tree.levels[level - 1][1])] = -1
    return below


def new_links(
    ids: list[int], groups: list[int], sets: list[np.ndarray], side: list[int], percent: int = PERCENT
) -> list[tuple[int, int]]:
    """Links that connect documents of different groups, one for each connection.

    ``side`` is 0 or 1, the top node of each document; with one side only, its
    documents are compared with each other.
    """
    leader = {g: g for g in groups}

    def find(g: int) -> int:
        while leader[g] != g:
            leader[g] = g = leader[leader[g]]
        return g

    left = [i for i, s in enumerate(side) if s == 0]
    right = [i for i, s in enumerate(side) if s == 1] or left
    tree = Tree([sets[i] for i in left])
    pairs = possible_pairs(tree, tree if right is left else Tree([sets[i] for i in right]), percent)
    links = []
    for a, b in pairs.tolist():
        a, b = left[a], right[b]
        if a == b or (one := find(groups[a])) == (other := find(groups[b])):
            continue
        both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            links.append((ids[a], ids[b]))
            leader[one] = other
    return links


def _meet(members: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Links found where top nodes meet.

    ``members`` has block, node, doc_id, component and shingles; ``meetings`` has
    block, node, meeting and side.
    """

    @returns_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def finish() -> pa.RecordBatch:
            links = new_links(
                [r["doc_id"] for r in held],
                [r["component"] for r in held],
                [np.frombuffer(r["shingles"], dtype=np.uint64) for r in held],
                [r["side"] for r in held],
                percent,
            )
            a, b = zip(*links, strict=True) if links else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["meeting"] != row["meeting"]:
                    yield finish()
                    held = []
                held.append(row)
        if held:
            yield finish()

    return (
        members.join(meetings, ["block", "node"])
        .select("meeting", "side", "doc_id", "component", "shingles")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "side", "doc_id")
        .mapInArrow(compare, "a LONG, b LONG")
    )


def _shingles_of(documents: DataFrame, words: int) -> DataFrame:
    """The block members with their shingle sets in place of their texts."""

    @returns_memory
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _in_portions(batch, "text"):
                part = batch.slice(first, len(texts))
                found = pa.array([s.tobytes() for s in shingle_sets(texts, words)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part["block"], part["node"], part["doc_id"], found], ["block", "node", "doc_id", "shingles"]
                )

    return documents.select("block", "node", "doc_id", "text").mapInArrow(
        sets, "block LONG, node LONG, doc_id LONG, shingles BINARY"
    )


def _top_nodes(sized: DataFrame) -> DataFrame:
    """block, node, doc_id and n_shingles: documents of a block by size, packed in nodes.

    A document's node follows from counts per size, so no task sees a whole
    block. A size that fills nodes of its own is dealt over them by hash. Nodes
    meet in pairs, each with all its shingles, so larger blocks have larger nodes
    and not more of them: what is moved then grows with the block, not its square.
    """
    block = Window.partitionBy("block")
    room = F.least(
        F.lit(MOST_NODE_DOCUMENTS),
        F.ceil(F.sum("n").over(block) / BLOCK_NODES),
        F.floor(F.lit(MOST_NODE_SHINGLES) / F.max("n_shingles").over(block)),
    )
    smaller = Window.partitionBy("block").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.groupBy("block", "n_shingles")
        .agg(F.count("*").alias("n"))
        .withColumns({"before": F.coalesce(F.sum("n").over(smaller), F.lit(0)), "room": F.greatest(F.lit(NODE_DOCUMENTS), room)})
        .select("block", "n_shingles", "before", "room", F.ceil(F.col("n") / F.col("room")).alias("spread"))
    )
    dealt = -1 - (F.col("before") + F.pmod(F.xxhash64("doc_id"), "spread"))
    node = F.when(F.col("spread") > 1, dealt).otherwise(F.floor(F.col("before") / F.col("room")))
    return sized.join(placed, ["block", "n_shingles"]).select("block", node.cast("long").alias("node"), "doc_id", "n_shingles")


def _first_of_key(keys: np.ndarray) -> np.ndarray:
    """For each place in the sorted ``keys``, the place where its key starts."""
    starts = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
    return np.maximum.accumulate(np.where(starts, np.arange(len(keys)), 0))


def _sharing_keys(known: DataFrame) -> DataFrame:
    """Links (a, b) between digests that connect all sets with a common key.

    Copies have one digest, so they count as one set. Each task first links its
    own sets, so that one row per key leaves it however many of them share the
    key. These rows meet in a single shuffle.
    """

    @returns_memory
    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def finish() -> pa.RecordBatch:
            ids, keys = map(np.concatenate, zip(*held, strict=True))
            order = np.argsort(keys, kind="stable")
            ids, keys = ids[order], keys[order]
            first = _first_of_key(keys)
            linked, to = stars(ids, ids[first])
            heads = np.flatnonzero(first == np.arange(len(first)))
            # A link has no key of its own; its first end deals it to a partition.
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((keys[heads], linked))),
                    pa.array(np.concatenate((ids[heads], linked))),
                    pa.concat_arrays([pa.nulls(len(heads), pa.int64()), pa.array(to, pa.int64())]),
                ],
                ["key", "a", "b"],
            )

        for batch in batches:
            lists = batch["keys"]
            held.append((np.repeat(batch["digest"].to_numpy(), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()))
            size += len(held[-1][0])
            if size >= KEYS_AT_ONCE:
                yield finish()
                held, size = [], 0
        if size:
            yield finish()

    def between_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            is_link = batch["b"].is_valid()
            yield batch.filter(is_link).select(["a", "b"])
            rest = batch.filter(pc.invert(is_link))
            keys = np.concatenate((last[0], rest["key"].to_numpy()))
            ids = np.concatenate((last[1], rest["a"].to_numpy()))
            if len(keys):
                first = _first_of_key(keys)
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in stars(ids, ids[first])], ["a", "b"])
                # The next batch may go on with the same key.
                last = keys[-1:], ids[first[-1:]]

    return (
        known.select("digest", "keys")
        .mapInArrow(within_task, "key LONG, a LONG, b LONG")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(between_tasks, "a LONG, b LONG")
    )


def link_documents(
    documents: DataFrame, tables: JobTables, words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents`` (doc_id, text)."""
    described = tables.write(describe_sets(documents, words, percent), "sets")
    known = described.where("doc_id is not null and n_shingles > 0")
    # Equal sets are linked; the smallest id stands for all of them.
    same_set = ["digest", "digest2", "n_shingles"]
    firsts = known.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    rows = tables.write(
        described.drop("keys")
        .join(firsts, same_set, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("first_id")).alias("first_id")),
        "rows",
    )
    # Written in between, so that no task keeps two Python processes.
    may_link = tables.write(fewer_links(tables.write(_sharing_keys(known), "sharing")), "shared")
    sets_of = firsts.select(F.col("digest").alias("node"), F.col("first_id").alias("doc_id"), "n_shingles")
    # Should two sets have one digest, both are in its block.
    blocks = connected_components(may_link, tables, "blocks").join(sets_of, "node")
    placed = tables.write(_top_nodes(blocks.select(F.col("component").alias("block"), "doc_id", "n_shingles")), "placed")
    tables.drop("sets")
    texts, _ = split_by_ids(documents.select("doc_id", text_or_empty().alias("text")), placed)
    members = tables.write(_shingles_of(texts.join(placed.drop("n_shingles"), "doc_id"), words), "members")

    nodes = placed.groupBy("block", "node").agg(
        F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"), F.count("*").alias("n")
    )
    heads = nodes.groupBy("block").agg(F.max_by("node", F.struct("n", "node")).alias("head"))
    nodes = tables.write(nodes.join(heads, "block").drop("n"), "nodes")

    # First, every top node meets the head of its block.
    meeting = F.xxhash64("block", "node").alias("meeting")
    is_head = F.col("node") == F.col("head")
    meetings = nodes.select("block", "node", meeting, F.when(is_head, 0).otherwise(1).alias("side")).union(
        nodes.where(~is_head).select("block", F.col("head").alias("node"), meeting, F.lit(0).alias("side"))
    )
    links = tables.write(_meet(members.withColumn("component", F.col("doc_id")), meetings, percent), "links")
    found = connected_components(links, tables, "found").withColumnRenamed("node", "doc_id")

    # Then the others meet, and themselves, unless one component already holds them.
    grouped = members.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    state = tables.write(
        grouped.groupBy("block", "node")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"))
        .join(nodes.where(~is_head), ["block", "node"]),
        "state",
    )
    one, other = state.alias("one"), state.alias("other")
    settled = (F.col("one.least") == F.col("other.most")) & (F.col("one.most") == F.col("other.least"))
    pairs = tables.write(
        one.join(other, F.col("one.block") == F.col("other.block"))
        .where((F.col("one.node") <= F.col("other.node")) & ~settled)
        .where(F.col("one.low") * percent <= F.col("other.high") * 100)
        .where(F.col("other.low") * percent <= F.col("one.high") * 100)
        .select("one.block", "one.node", F.col("other.node").alias("other_node")),
        "pairs",
    )
    meeting = F.xxhash64("block", F.least("node", "other_node"), F.greatest("node", "other_node")).alias("meeting")
    meetings = pairs.select("block", "node", meeting, F.lit(0).alias("side")).union(
        pairs.where("node != other_node").select("block", F.col("other_node").alias("node"), meeting, F.lit(1).alias("side"))
    )
    more = tables.write(_meet(grouped, meetings, percent), "more-links")
    linked = connected_components(links.union(more), tables, "linked").withColumnRenamed("node", "first_id")
    return rows.join(linked, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every stored document."""
    with JobTables(spark, "shingle-join") as tables:
        return tables.result(link_documents(read_documents(spark, base_dir), tables))
