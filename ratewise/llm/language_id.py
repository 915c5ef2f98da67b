"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its
labelled texts. A text is cut from left to right into the longest phrases that
the automaton knows; the better the language fits, the fewer phrases it takes.
The count is normalised by what naming a phrase of that sample costs, the
logarithm of the sample's length, and the language with the smallest count wins.

Many texts are parsed at once: texts are laid out in columns of ``COLUMN``
symbols, and one array operation moves all columns one symbol on. A phrase
therefore ends where a column ends, which is the same for every language.
Every letter of the samples has its own symbol. Moves by the most frequent ones
are looked up in a dense table, those by the others in a sorted list.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
languages that need equally many phrases tie, and the first name wins with
score 0; letters that no sample has are phrases of their own; with one learned
language every text with a letter gets it with score 1, with none all are
``und``; repeated rows count like any others; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import read_documents
from ratewise.session import JobTables

COLUMN = 256
CHARS_AT_ONCE = 4_000_000
EXCERPTS = 64
EXCERPT_CHARS = 400

SPACE, OTHER_LETTER, FIRST_LETTER = 0, 1, 2
# Letters with a column in the dense tables.
DENSE_LETTERS = 250


def learn_samples(
    labelled: DataFrame, excerpts: int = EXCERPTS, excerpt_chars: int = EXCERPT_CHARS
) -> tuple[tuple[str, str], ...]:
    """A bounded sample of text per language of ``labelled`` (doc_id, text, lang).

    Each language gets up to ``excerpts`` excerpts of ``excerpt_chars``
    characters, from documents and places chosen by hash. Only these reach the
    driver: about 25,000 characters a language with the defaults.
    """
    draw = F.xxhash64("doc_id", "text")
    start = F.pmod(draw, F.greatest(F.lit(1), F.length("text") - excerpt_chars)) + 1
    drawn = (
        labelled.where("text is not null and lang is not null")
        .select(
            "lang",
            F.pmod(F.shiftright(draw, 20), F.lit(excerpts)).alias("slot"),
            draw.alias("draw"),
            F.substring("text", start.cast("int"), F.lit(excerpt_chars)).alias("excerpt"),
        )
        .groupBy("lang", "slot")
        .agg(F.min_by("excerpt", "draw").alias("excerpt"))
        .groupBy("lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("slot", "excerpt"))), lambda x: x.excerpt), " "))
    )
    return tuple(sorted((r[0], r[1]) for r in drawn.collect()))


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, longest = [-1], [0]
    end = 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        longest.append(longest[end] + 1)
        link.append(0)
        at, end = end, state
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at < 0:
            continue
        follower = moves[at][symbol]
        if longest[follower] == longest[at] + 1:
            link[state] = follower
            continue
        twin = len(moves)
        moves.append(dict(moves[follower]))
        longest.append(longest[at] + 1)
        link.append(link[follower])
        link[follower] = link[state] = twin
        while at >= 0 and moves[at].get(symbol) == follower:
            moves[at][symbol] = twin
            at = link[at]
    return moves


class CrossParser:
    """Counts the phrases of texts in the sample of each language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        seen = Counter(c.lower()[0] for _, text in samples for c in text if c.isalpha())
        number = {c: FIRST_LETTER + i for i, c in enumerate(sorted(seen, key=lambda c: (-seen[c], c)))}
        self.count = FIRST_LETTER + len(number)
        self.width = min(self.count, FIRST_LETTER + DENSE_LETTERS)
        self.symbols = np.full(0x110000, SPACE, dtype=np.min_scalar_type(self.count))
        for code in range(0x110000):
            if (c := chr(code)).isalpha():
                self.symbols[code] = number.get(c.lower()[0], OTHER_LETTER)
        self.tables, self.rare_moves, self.cost = [], [], []
        for _, text in samples:
            parsed = self.symbols_of([text])[0].tolist()
            moves = suffix_automaton(parsed)
            self.tables.append(self._table(moves))
            self.rare_moves.append(self._rare_moves(moves))
            self.cost.append(math.log2(len(parsed) + 2))

    def _table(self, moves: list[dict[int, int]]) -> np.ndarray:
        """Next state for every state and symbol, and in the lowest bit whether
        the symbol starts a phrase. States count in rows of the table; row 0 is
        for "no phrase is open", so the start state itself is never entered."""
        width = self.width
        table = np.ones((len(moves), width), dtype=np.int64)
        for symbol, state in moves[0].items():
            if symbol < width:
                table[:, symbol] = 2 * state * width + 1
        for row, known in enumerate(moves[1:], 1):
            for symbol, state in known.items():
                if symbol < width:
                    table[row, symbol] = 2 * state * width
        return table.astype(np.int32).ravel()

    def _rare_moves(self, moves: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the table would hold for symbols without a column: sorted keys of
        state and symbol, their entries, and the entry of each symbol elsewhere."""
        width, count = self.width, self.count
        starts = np.ones(count, dtype=np.int32)
        for symbol, state in moves[0].items():
            starts[symbol] = 2 * state * width + 1
        rare = sorted(
            (row * width * count + symbol, 2 * state * width)
            for row, known in enumerate(moves[1:], 1)
            for symbol, state in known.items()
            if symbol >= width
        )
        # The last key is above all others, so that every search ends at a key.
        keys, entries = zip(*rare, (np.iinfo(np.int64).max, 1), strict=True)
        return np.array(keys, dtype=np.int64), np.array(entries, dtype=np.int32), starts

    def symbols_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts in a row, runs of non-letters as one space, and
        how many each text has."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.symbols[codes]
        ends = np.cumsum([len(t) for t in texts])
        blank = symbols == SPACE
        keep = ~blank
        keep[1:] |= ~blank[:-1]
        before = np.concatenate(([0], np.cumsum(keep)))
        return symbols[keep], np.diff(before[ends], prepend=0)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrase counts, one row per text and one column per language."""
        symbols, sizes = self.symbols_of(texts)
        columns = -(-sizes // COLUMN)
        text_of = np.repeat(np.arange(len(texts)), columns)
        place = np.arange(len(text_of)) - np.repeat(np.cumsum(columns) - columns, columns)
        start = np.repeat(np.cumsum(sizes) - sizes, columns) + place * COLUMN
        length = np.minimum(sizes[text_of] - place * COLUMN, COLUMN)
        order = np.argsort(-length, kind="stable")
        start, length, text_of = start[order], length[order], text_of[order]
        active = np.searchsorted(-length, -np.arange(COLUMN), side="left")
        result = np.zeros((len(texts), len(self.languages)))
        laid = []
        for step, n in enumerate(active):
            if n:
                row = symbols[start[:n] + step]
                places = np.flatnonzero(row >= self.width) if self.count > self.width else np.empty(0, dtype=np.int64)
                rare = row[places]
                row[places] = OTHER_LETTER
                laid.append((row.astype(np.uint8, copy=False), places, rare))
        for i, (table, (keys, entries, starts)) in enumerate(zip(self.tables, self.rare_moves, strict=True)):
            state = np.zeros(len(start), dtype=np.int32)
            count = np.zeros(len(start), dtype=np.int32)
            for row, places, rare in laid:
                found = table.take(state[: len(row)] + row)
                if len(places):
                    wanted = state[places].astype(np.int64) * self.count + rare
                    at = np.searchsorted(keys, wanted)
                    found[places] = np.where(keys[at] == wanted, entries[at], starts[rare])
                count[: len(row)] += found & 1
                state[: len(row)] = found >> 1
            result[:, i] = np.bincount(text_of, weights=count, minlength=len(texts)) * self.cost[i]
        return result

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is the share of phrases
        that the best language saves against the second best."""
        filled = [t or "" for t in texts]
        lettered = np.array([any(map(str.isalpha, t)) for t in filled], dtype=bool)
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        need = self.phrases(filled)
        best = need.argmin(axis=1)
        if len(self.languages) == 1:
            score = np.ones(len(texts))
        else:
            first, second = np.partition(need, 1, axis=1)[:, :2].T
            score = 1 - first / np.maximum(second, 1e-9)
        return (
            [self.languages[k] if ok else "und" for k, ok in zip(best, lettered, strict=True)],
            np.where(lettered, score, 0.0),
        )


@lru_cache(maxsize=1)
def cross_parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(samples)


def predict_languages(documents: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``documents`` (doc_id, text)."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = cross_parser(samples)
        for batch in batches:
            texts, first, held = [], 0, 0
            for i, text in enumerate(batch["text"], 1):
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= CHARS_AT_ONCE or i == batch.num_rows:
                    languages, score = parser.predict(texts)
                    ids = batch["doc_id"].slice(first, len(texts))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(languages, pa.string()), pa.array(score, pa.float64())],
                        ["doc_id", "lang_pred", "score"],
                    )
                    texts, first, held = [], i, 0

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id LONG, lang_pred STRING, score DOUBLE")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document from samples of three quarters.

    Documents whose id has remainder 2 (checksum modulo 4) are held out: their
    labels are never read, so they measure the accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_documents(spark, base_dir, "doc_id", "text", "lang")
    samples = learn_samples(documents.where(~held_out))
    with JobTables(spark, "languages") as tables:
        return tables.result(
            predict_languages(documents, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
        )
