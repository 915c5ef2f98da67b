"""Near-duplicate vectors by neighbour descent.

A neighbour of a neighbour is likely a neighbour. Each vector keeps a list of its
nearest vectors known so far, as far as two links could join them. In a round, the
lists around every vector are brought together and their members compared; pairs
nearer than what a list holds replace its entries. Rounds go on while lists change
noticeably.

The first lists come from vectors on the same side of random planes. There are as many
sets of planes as it takes for two vectors at the threshold to meet almost surely, so
vectors without near ones are compared with a bounded number of others and then rest.

Pairs at or above the threshold met on the way are links, whether or not a list
has room for them. A list that only holds links is saturated: there may be more.
It is enlarged to its whole neighbourhood, the connected group of links, within
which all vectors are compared in blocks that give counts, not pairs.

Vectors drawn by hash are compared with all others to audit the groups, until enough
are seen that have a few links or ``DRAWN_BYTES`` of vectors are drawn. Missing links
found so are added. Where there are too many of them, the search goes on with longer
lists and new planes, and the last audit compares all vectors.

Defined results: null, empty and zero vectors and those with null or non-finite
components link with nothing; shorter vectors count as padded with zeros; equal
vectors are linked, and one stands for all while searching; a repeated id gets a
row each time; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components, stars
from ratewise.llm.tables import read_table
from ratewise.session import JobTables

THRESHOLD = 0.95
# The least cosine of two vectors that are both linked with a third.
NEAR = 2 * THRESHOLD**2 - 1
NEIGHBOURS = 8
# Most vectors that are compared with each other at one meeting.
GROUP = 4096
BLOCK = 2048
# The chance that two vectors at the threshold are on the same side in no set of planes.
MISSED = 0.001
MOST_PLANE_SETS = 64
# Vectors that show where planes divide a table, and how often they part near ones.
SAMPLED = 1000
# A round that changes fewer than this share of all list entries is the last.
FEW_CHANGES = 0.02
MOST_ROUNDS = 4
# An audit goes on until it has seen so many vectors with at most ``FEW_LINKS`` links.
AUDITED = 256
FEW_LINKS = 48
# Bytes of the vectors that are compared with all others in one pass. Only a complete
# audit makes another pass after that.
DRAWN_BYTES = 16_000_000
COSINES_AT_ONCE = 4_000_000
RECALL = 0.999
MOST_AUDITS = 4


def _unit(vectors: list[bytes]) -> np.ndarray:
    """Vectors of length one, in double precision."""
    rows = np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (its components as doubles) of all vectors that can link."""
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for vec_id, embedding in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist(), strict=True):
                if embedding and None not in embedding:
                    row = np.zeros(width)
                    row[: len(embedding)] = embedding
                    largest = np.abs(row).max()
                    if np.isfinite(largest) and largest > 0:
                        ids.append(vec_id)
                        # Scaled by a power of two, so that squares neither overflow nor vanish.
                        found.append(np.ldexp(row, -int(np.frexp(largest)[1])).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["vec_id", "vector"])

    return vectors.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(convert, "vec_id LONG, vector BINARY")


def _by_group(rows: DataFrame, work: Callable[[pa.Table], Iterator[Sequence]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each value of the column ``meeting``.

    ``work`` yields the columns of ``schema``, some rows at a time.
    """
    arrow = {"LONG": pa.int64(), "DOUBLE": pa.float64(), "BOOLEAN": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]

    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = batch["meeting"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, end in pairwise(bounds if len(keys) else []):
                if held and keys[start] != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = keys[start]
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[Sequence] = []
        size = 0
        for members in meetings(batches):
            for columns in work(members):
                out.append(columns)
                size += len(columns[0])
            if size > 50_000:
                yield pack(out)
                out, size = [], 0
        if size:
            yield pack(out)

    def pack(out: list[Sequence]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c), arrow[kind]) for c, (_, kind) in zip(zip(*out, strict=True), fields, strict=True)],
            [name for name, _ in fields],
        )

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, schema)


def _cosines(unit: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some of ``rows`` at a time, and their cosines with all of ``unit``."""
    step = max(1, COSINES_AT_ONCE // 4 // len(unit))
    for part in (rows[first : first + step] for first in range(0, len(rows), step)):
        yield part, unit[part] @ unit.T


def _compare(members: pa.Table, neighbours: int) -> Iterator[Sequence]:
    """The nearest pairs, if nearer than the lists hold, and who is linked in the group.

    A link row joins a vector to the first one that it reaches by links.
    """
    if len(members) == 1:
        return
    unit, ids = _unit(members["vector"].to_pylist()), members["vec_id"].to_numpy()
    farthest = np.maximum(members["farthest"].to_numpy(), NEAR - 1e-9)
    has_links = np.zeros(len(ids), dtype=bool)
    for rows, cosine in _cosines(unit, np.arange(len(ids))):
        cosine[np.arange(len(rows)), rows] = -2
        has_links[rows] = cosine.max(axis=1) >= THRESHOLD
        nearer = cosine > farthest[rows, None]
        full = np.flatnonzero(nearer.sum(axis=1) > neighbours)
        if len(full):
            # A list has room for so many, whatever else the group holds.
            nearer[full] &= cosine[full] >= np.partition(cosine[full], -neighbours, axis=1)[:, -neighbours, None]
        i, j = np.nonzero(nearer)
        yield ids[rows[i]], ids[j], cosine[i, j], np.zeros(len(i), dtype=bool)
    linked = np.flatnonzero(has_links)
    if len(linked):
        first = _first_reached(unit[linked])
        later = np.flatnonzero(first != np.arange(len(linked)))
        yield ids[linked[later]], ids[linked[first[later]]], np.ones(len(later)), np.ones(len(later), dtype=bool)


def _first_reached(unit: np.ndarray) -> np.ndarray:
    """The place of the first vector that each one reaches by links."""
    first = np.full(len(unit), -1)
    for start in range(len(unit)):
        fresh = np.array([start] if first[start] < 0 else [], dtype=int)
        while len(fresh):
            first[fresh] = start
            near = np.zeros(len(unit), dtype=bool)
            for _, cosine in _cosines(unit, fresh):
                near |= (cosine >= THRESHOLD).any(axis=0)
            fresh = np.flatnonzero(near & (first < 0))
    return first


def _in_parts(members: DataFrame, key: str, deal: str) -> DataFrame:
    """``members`` with the column meeting: groups of one key, large ones dealt by hash.

    Each key and each ``deal`` splits anew, so vectors kept apart once can meet elsewhere.
    """
    sizes = members.groupBy(key).agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    part = F.pmod(F.xxhash64(F.lit(deal), key, "vec_id"), "parts")
    return members.join(sizes, key).select("vec_id", F.xxhash64(key, part).alias("meeting"))


PAIRS = "vec_id LONG, other LONG, cosine DOUBLE, linked BOOLEAN"


def _planes(sample: np.ndarray, planes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets of ``planes`` random planes each, as normals and offsets.

    A plane halves the ``sample``. Sets are added until a vector and one at the
    threshold from it are on the same side of all planes of some set, but for a
    chance of ``MISSED``.
    """
    draw = np.random.default_rng(seed)
    away = draw.normal(size=sample.shape)
    away -= (away * sample).sum(axis=1, keepdims=True) * sample
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    partner = THRESHOLD * sample + np.sqrt(1 - THRESHOLD**2) * away
    normals, offsets, missed = [], [], 1.0
    while missed > MISSED and len(normals) < MOST_PLANE_SETS:
        normal = draw.normal(size=(sample.shape[1], planes))
        if planes <= len(normal):
            normal = np.linalg.qr(normal)[0]
        offset = np.median(sample @ normal, axis=0)
        missed *= 1 - ((sample @ normal > offset) == (partner @ normal > offset)).all(axis=1).mean()
        normals.append(normal)
        offsets.append(offset)
    return np.hstack(normals), np.hstack(offsets)


def _same_sides(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """vec_id and side: which side of each plane of several sets it is on."""
    planes = int(np.clip(np.ceil(np.log2(max(2 * count / GROUP, 1))), 0, 40))
    drawn = vectors.where(F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(-(-count // SAMPLED) or 1)) == 0)
    sample = drawn.select("vector").limit(2 * SAMPLED).collect() if planes else []
    # A table that fits one meeting needs no planes.
    normal, offset = _planes(_unit([r.vector for r in sample]), planes, seed) if sample else (None, None)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            if normal is None:
                codes = np.zeros((batch.num_rows, 1), dtype=np.int64)
            else:
                above = (_unit(batch["vector"].to_pylist()) @ normal > offset).reshape(batch.num_rows, -1, planes)
                codes = above @ (1 << np.arange(planes)) * MOST_PLANE_SETS + np.arange(above.shape[1])
            ids = np.repeat(batch["vec_id"].to_numpy(), codes.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(codes.ravel())], ["vec_id", "side"])

    return vectors.mapInArrow(sides, "vec_id LONG, side LONG")


def search_links(vectors: DataFrame, tables: JobTables, neighbours: int, seed: int) -> DataFrame:
    """Links (a, b) between vectors of one connected group, found by neighbour descent."""
    name, count = f"search-{seed}", vectors.count()
    compare = partial(_compare, neighbours=neighbours)
    nothing = F.lit(-1.0).alias("farthest")
    groups = _in_parts(_same_sides(vectors, count, seed), "side", name).join(vectors, "vec_id").select("*", nothing)
    found = tables.write(_by_group(groups, compare, PAIRS), f"{name}-0")
    links = found.where("linked").select(F.col("vec_id").alias("a"), F.col("other").alias("b"))
    nearest = Window.partitionBy("vec_id").orderBy(F.desc("cosine"), "other")

    def best(pairs: DataFrame) -> DataFrame:
        # One shuffle by vector serves both the distinct pairs and their order.
        ranked = pairs.select("vec_id", "other", "cosine").repartition("vec_id").distinct()
        ranked = ranked.withColumn("place", F.row_number().over(nearest))
        return ranked.where(F.col("place") <= neighbours).drop("place")

    first = best(found.where("not linked").withColumn("cosine", F.round("cosine", 12)))
    lists = tables.write(first, f"{name}-lists-0")
    entries = lists.count()
    if not entries or count <= GROUP:
        # All that can be near has met.
        return links
    for step in range(1, MOST_ROUNDS + 1):
        farthest = lists.groupBy("vec_id").agg(
            F.when(F.count("*") >= neighbours, F.min("cosine") + 1e-9).otherwise(F.lit(-1.0)).alias("farthest")
        )
        around = lists.select(F.col("vec_id").alias("centre"), F.col("other").alias("vec_id"))
        around = around.union(lists.select(F.col("other").alias("centre"), "vec_id"))
        around = around.union(lists.select(F.col("vec_id").alias("centre"), "vec_id")).distinct()
        members = _in_parts(around, "centre", f"{name}-{step}").join(vectors.join(farthest, "vec_id"), "vec_id")
        found = tables.write(_by_group(members, compare, PAIRS), f"{name}-{step}")
        links = links.union(found.where("linked").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
        newer = found.where("not linked").withColumn("cosine", F.round("cosine", 12))
        updated = best(lists.union(newer.select(*lists.columns)))
        updated = tables.write(updated, f"{name}-lists-{step}")
        changed = updated.join(lists, ["vec_id", "other"], "left_anti").count()
        lists = updated
        if changed <= FEW_CHANGES * entries:
            break
    return links


def _compare_drawn(grouped: DataFrame, drawn: list) -> DataFrame:
    """How many links each drawn vector has, and those that leave its group.

    Rows (a, links, held) count links of the drawn vector at place a, and how many of
    them lie within its group; rows (a, b) connect what missing links connect.
    """
    unit = _unit([r.vector for r in drawn])
    ids, groups = np.array([r.vec_id for r in drawn]), np.array([r.component for r in drawn])
    step = max(1, COSINES_AT_ONCE // len(drawn))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, held = np.zeros((2, len(ids)), dtype=np.int64)
        for batch in batches:
            for rows in (batch.slice(first, step) for first in range(0, batch.num_rows, step)):
                one, other = np.nonzero(_unit(rows["vector"].to_pylist()) @ unit.T >= THRESHOLD)
                vec_id, component = rows["vec_id"].to_numpy()[one], rows["component"].to_numpy()[one]
                within, apart = component == groups[other], vec_id != ids[other]
                links += np.bincount(other[apart], minlength=len(ids))
                held += np.bincount(other[apart & within], minlength=len(ids))
                if not within.all():
                    yield pack(*stars(vec_id[~within], ids[other[~within]]))
        seen = np.flatnonzero(links)
        yield pack(seen, None, links[seen], held[seen])

    def pack(*columns: np.ndarray | None) -> pa.RecordBatch:
        size = len(columns[0])
        filled = [pa.nulls(size, pa.int64()) if c is None else pa.array(c, pa.int64()) for c in (*columns, None, None)[:4]]
        return pa.RecordBatch.from_arrays(filled, ["a", "b", "links", "held"])

    return grouped.mapInArrow(compare, "a LONG, b LONG, links LONG, held LONG")


def audit_groups(grouped: DataFrame, tables: JobTables, seed: int, complete: bool = False) -> tuple[bool, DataFrame | None]:
    """Whether the groups of ``grouped`` (vec_id, vector, component) hold, and missing links.

    The recall is the mean over vectors of the share of their links that lie within
    their group. Vectors with few links and those with many are judged apart, so
    that large groups do not hide what small ones lack. When all vectors have been
    drawn, as ``complete`` asks, the groups hold once the missing links are added.
    """
    count = grouped.count()
    if not count:
        return True, None
    most = max(AUDITED, DRAWN_BYTES // len(grouped.first().vector))
    place = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1 << 30)) / (1 << 30)
    few: list[float] = []
    many: list[float] = []
    missing, start, size = None, 0.0, most if complete else AUDITED
    while start < 1 and (complete or (len(few) < AUDITED and start * count < most)):
        end = start + size / count
        drawn = grouped.where((place >= start) & (place < end)).collect()
        if drawn:
            found = tables.write(_compare_drawn(grouped, drawn), f"audit-{seed}-{start}")
            for row in found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"), F.sum("held").alias("held")).collect():
                (few if row.links <= FEW_LINKS else many).append(row.held / row.links)
            more = found.where("b is not null").select("a", "b")
            missing = more if missing is None else missing.union(more)
        start, size = end, min(8 * size, most)
    return start >= 1 or all(np.mean(shares) >= RECALL for shares in (few, many) if shares), missing


def _count_links(grouped: DataFrame, tables: JobTables) -> DataFrame:
    """vec_id and n_links within groups (vec_id, vector, copies, component)."""
    sizes = grouped.groupBy("component").agg(F.count("*").alias("size"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocked = tables.write(
        grouped.join(sizes.where("size > 1"), "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")), "blocked"
    )
    # Each block meets every block of its group, itself included.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = blocked.withColumn("with", other).select(
        "vec_id",
        "vector",
        "copies",
        "block",
        F.xxhash64("component", F.least("block", "with"), F.greatest("block", "with")).alias("meeting"),
    )

    def count(members: pa.Table) -> Iterator[Sequence]:
        unit, ids = _unit(members["vector"].to_pylist()), members["vec_id"].to_numpy()
        block, copies = members["block"].to_numpy(), members["copies"].to_numpy()
        within = block.min() == block.max()
        for rows, cosine in _cosines(unit, np.arange(len(ids))):
            linked = cosine >= THRESHOLD
            linked[np.arange(len(rows)), rows] = False
            if not within:
                linked &= block[rows, None] != block
            yield ids[rows], linked @ copies

    return _by_group(met, count, "vec_id LONG, n LONG").groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def link_vectors(vectors: DataFrame, tables: JobTables) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding)."""
    usable = tables.write(usable_vectors(vectors), "usable")
    # Whole vectors are wide, so this table keeps the partitions of its shuffle.
    copies = tables.write(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "copies")
    distinct = copies.select("vec_id", "vector")

    def group(links: DataFrame, name: str) -> DataFrame:
        groups = connected_components(links, tables, f"groups-{name}").withColumnRenamed("node", "vec_id")
        return tables.write(
            copies.join(groups, "vec_id", "left").withColumn("component", F.coalesce("component", "vec_id")), f"grouped-{name}"
        )

    links = None
    for audit in range(MOST_AUDITS):
        more = search_links(distinct, tables, NEIGHBOURS << audit, audit)
        links = more if links is None else links.union(more)
        grouped = group(links, str(audit))
        hold, missing = audit_groups(grouped.select("vec_id", "vector", "component"), tables, audit, audit == MOST_AUDITS - 1)
        if missing is not None:
            links = links.union(missing)
        if hold:
            break
    if missing is not None and missing.limit(1).count():
        grouped = group(links, "all")
    counted = _count_links(grouped, tables)
    firsts = tables.write(
        grouped.join(counted, "vec_id", "left").select(
            "vector", "component", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        ),
        "firsts",
    )
    linked = usable.join(firsts, "vector").select("vec_id", "component", "n_links").distinct()
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def vector_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate component of every stored vector."""
    with JobTables(spark, "vector-links") as tables:
        return tables.result(link_vectors(read_table(spark, base_dir, "embeddings", "vec_id", "embedding"), tables))
