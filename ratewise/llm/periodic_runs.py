"""Finding and collapsing text that repeats itself with a fixed period.

A run is a stretch of at least ``MIN_WORDS`` consecutive words that repeats its
first ``period`` words at least three times over and that neither neighbouring
word continues. Collapsing keeps the first period of every run.

The words of a few megabytes of documents form one string of numbers, which is
recompressed: blocks of one repeated symbol become one symbol, then pairs of a
left and a right symbol do, in turns, until no symbol occurs twice. Equal
stretches get equal symbols at every level but for their edges, so how far two
places agree is found by climbing the levels and coming down again, in both
directions. For every period p, places on a grid that no run of that period can
slip through are compared with the places p words on; where the words agree, the
two extensions give the exact ends of the run.

Spark hands out the documents; each is worked on whole in one task, with memory
in proportion to a few megabytes of text or to the longest document.

Defined results: a null or empty text has no words and no runs; repeated rows are
treated alike; an id may be null; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_TIMES = 3
BYTES_AT_ONCE = 4_000_000
PLACES_AT_ONCE = 2_000_000


class Level(NamedTuple):
    """One level of the grammar and how its symbols form those of the next."""

    symbols: np.ndarray
    #: Words that each symbol stands for.
    words: np.ndarray
    #: Number of the next level's symbol that each belongs to.
    parent: np.ndarray
    #: Where each of the next level's symbols starts, and the end.
    starts: np.ndarray
    #: Whether the next level joins blocks of one symbol, not pairs.
    blocks: bool


def joined(level_symbols: np.ndarray, words: np.ndarray, begins: np.ndarray, keys: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray, np.ndarray]:
    """The level, and symbols and words of the next one.

    ``begins`` marks the first symbol of each new one; ``keys`` are equal for new
    symbols that stand for the same.
    """
    starts = np.flatnonzero(begins)
    level = Level(level_symbols, words, np.cumsum(begins) - 1, np.append(starts, len(begins)), blocks)
    return level, pd.factorize(keys)[0], np.add.reduceat(words, starts)


def recompress(symbols: np.ndarray) -> list[Level]:
    """Levels of the grammar, from the words up; the last has no symbol twice."""
    levels: list[Level] = []
    words = np.ones(len(symbols), dtype=np.int64)
    draw = np.random.default_rng(0)
    while True:
        kinds = int(symbols.max()) + 1
        if kinds == len(symbols):
            return [*levels, Level(symbols, words, np.arange(kinds), np.arange(kinds + 1), False)]
        follows = symbols[1:] == symbols[:-1]
        if follows.any():
            begins = np.concatenate(([True], ~follows))
            lengths = np.diff(np.append(np.flatnonzero(begins), len(begins)))
            level, symbols, words = joined(symbols, words, begins, symbols[begins] * (len(symbols) + 1) + lengths, True)
            levels.append(level)
            kinds = int(symbols.max()) + 1
        # Of a random division into left and right symbols, half the neighbours
        # differ in side; the order that more of them have is taken.
        left = draw.random(kinds) < 0.5
        first, second = left[symbols[:-1]], left[symbols[1:]]
        if np.count_nonzero(first & ~second) < np.count_nonzero(~first & second):
            first, second = ~first, ~second
        pairs = first & ~second
        begins = np.concatenate(([True], ~pairs))
        partner = np.zeros(len(symbols), dtype=np.int64)
        partner[:-1][pairs] = symbols[1:][pairs] + 1
        level, symbols, words = joined(symbols, words, begins, (symbols * (kinds + 1) + partner)[begins], False)
        levels.append(level)


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from the places ``a`` and ``b`` on, which differ.

    ``step`` is 1 to go right and -1 to go left. The string's ends must not agree
    with any word.
    """
    agreed = np.zeros(len(a), dtype=np.int64)
    a, b = a.copy(), b.copy()

    def left_in_parent(level: Level, at: np.ndarray) -> np.ndarray:
        own = level.parent[at]
        return level.starts[own + 1] - at if step == 1 else at - level.starts[own] + 1

    def size_of_parent(level: Level, at: np.ndarray) -> np.ndarray:
        own = level.parent[at]
        return level.starts[own + 1] - level.starts[own]

    # Up, while both places start a symbol of the next level; before that, past
    # what is left of a symbol that only one of them is inside of.
    climbing = np.arange(len(a))
    turned: list[np.ndarray] = []
    for level in levels:
        x, y = a[climbing], b[climbing]
        same = level.symbols[x] == level.symbols[y]
        rest_x, rest_y = left_in_parent(level, x), left_in_parent(level, y)
        inside = same & ((rest_x < size_of_parent(level, x)) | (rest_y < size_of_parent(level, y)))
        taken = np.where(inside, np.minimum(rest_x, rest_y), 0)
        agreed[climbing] += taken * level.words[x]
        x, y = x + step * taken, y + step * taken
        a[climbing], b[climbing] = x, y
        # Blocks of different length part here: what follows differs.
        rises = same & ~(inside & (rest_x != rest_y))
        turned.append(climbing[~rises])
        climbing = climbing[rises]
        a[climbing], b[climbing] = level.parent[a[climbing]], level.parent[b[climbing]]
        if not len(climbing):
            break

    # Down again: the symbols differ, but what they stand for may start alike.
    falling = np.zeros(0, dtype=np.int64)
    for number in range(len(turned) - 1, -1, -1):
        level = levels[number]
        x, y = level.starts[a[falling]], level.starts[b[falling]]
        if step == -1:
            x, y = level.starts[a[falling] + 1] - 1, level.starts[b[falling] + 1] - 1
        same = level.symbols[x] == level.symbols[y]
        taken = np.where(same, np.minimum(left_in_parent(level, x), left_in_parent(level, y)) if level.blocks else 1, 0)
        agreed[falling] += taken * level.words[x]
        a[falling], b[falling] = x + step * taken, y + step * taken
        falling = np.concatenate((falling, turned[number]))
    return agreed


def grid_places(first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to compare, for documents at ``first`` of ``size`` words.

    A run of period p has at least L = max(MIN_WORDS, MIN_TIMES * p) words, so of
    places L - p apart, one and the place p words on both lie in it.
    """
    periods = np.where(size >= MIN_WORDS, size // MIN_TIMES, 0)
    ends = np.cumsum(periods)
    total = int(ends[-1]) if len(ends) else 0
    done = 0
    while done < total:
        # Pairs of document and period, as many as their places allow.
        some = np.arange(done, min(total, done + PLACES_AT_ONCE // 8))
        document = np.searchsorted(ends, some, side="right")
        period = some - (ends - periods)[document] + 1
        apart = np.maximum(MIN_WORDS, MIN_TIMES * period) - period
        places = np.maximum(0, -(-(size[document] - period) // apart))
        fit = max(1, int(np.searchsorted(np.cumsum(places), PLACES_AT_ONCE, side="right")))
        document, period, apart, places = document[:fit], period[:fit], apart[:fit], places[:fit]
        done += fit
        number = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
        yield np.repeat(first[document], places) + number * np.repeat(apart, places), np.repeat(period, places)


def find_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of texts given as words: rows of text number, start, length and period,
    by text, start and period; and where each text's rows start, and the end."""
    size = np.array([len(t) for t in texts], dtype=np.int64)
    # One symbol of its own before each text and at the end.
    first = np.cumsum(size + 1) - size
    symbols = np.zeros(int(size.sum()) + len(texts) + 1, dtype=np.int64)
    marks = np.append(first - 1, len(symbols) - 1)
    is_word = np.ones(len(symbols), dtype=bool)
    is_word[marks] = False
    named, names = pd.factorize(np.array([w for t in texts for w in t], dtype=object))
    symbols[is_word] = named
    symbols[marks] = len(names) + np.arange(len(marks))
    levels = recompress(symbols)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for place, period in grid_places(first, size):
        agrees = symbols[place] == symbols[place + period]
        place, period = place[agrees], period[agrees]
        after = common_extension(levels, place, place + period, 1)
        before = common_extension(levels, place - 1, place + period - 1, -1)
        length = before + after + period
        runs = length >= np.maximum(MIN_WORDS, MIN_TIMES * period)
        found.append(np.unique(np.column_stack(((place - before)[runs], length[runs], period[runs])), axis=0))
    start, length, period = np.unique(np.concatenate(found), axis=0).T
    # Multiples of the smallest period give the same stretch again.
    smallest = np.ones(len(start), dtype=bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    text = np.searchsorted(first, start, side="right") - 1
    order = np.lexsort((period, start))
    runs = np.column_stack((text, start - first[text] if len(text) else start, length, period))[order]
    return runs, np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that only repeat the first period of a run."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def in_portions(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch, a few megabytes at a time, and where they start."""
    texts, first, held = [], 0, 0
    for text in batch[column].cast(pa.binary()):
        texts.append(text.as_py() or b"")
        held += len(texts[-1])
        if held >= BYTES_AT_ONCE:
            yield first, texts
            texts, first, held = [], first + len(texts), 0
    if texts:
        yield first, texts


RUN = "struct<start: long, length: long, period: long>"


def collapse_runs(documents: DataFrame) -> DataFrame:
    """doc_id, runs (structs of start, length and period, by start) and
    collapsed_text of every row of ``documents`` (doc_id, text)."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_portions(batch, "text"):
                # Splits at the ASCII white space that separates words, and no other.
                words = [t.split() for t in texts]
                runs, offsets = find_runs(words)
                fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
                kept = [b" ".join(collapsed(w, runs[s:e])) for w, s, e in zip(words, offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(texts)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), fields),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed_text"],
                )

    return documents.select("doc_id", "text").mapInArrow(collapse, f"doc_id LONG, runs ARRAY<{RUN}>, collapsed_text STRING")


def run_digests(collapsed_documents: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs`` the number of runs, the one with the most
    periods (then the first, then the shortest period), and digests of all runs
    and of the collapsed text."""
    # Equal quotients of whole numbers are equal doubles, and others differ.
    ranked = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("start"), (-r.period).alias("period"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapsed_documents.withColumn("best", F.array_max(ranked)["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
