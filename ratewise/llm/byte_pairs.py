"""Exact byte-pair encoding and decoding of whole corpora.

Frequent words are encoded once. Their ids go into a transducer file (see
``lexicon``) that every executor maps into memory; words it lacks are merged by
the tokenizer itself, so the ids always equal those of the tokenizer on the
whole text. A text is cut only before a space that follows a visible character:
there the tokenizer's own split pattern always starts a new token.

Defined results: a null text is an empty one, with no ids; the names of special
tokens in a text become their ids, as the tokenizer has it; a repeated row is
encoded like any other; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.lexicon import Lexicon, compile_lexicon
from ratewise.llm.tables import read_documents, returns_memory, text_or_empty
from ratewise.llm.token_files import byte_characters
from ratewise.session import JobTables, lasting_folder

LEXICON_WORDS = 65_536
CACHED_WORDS = 600_000

WORD_START = re.compile(r"(?<=\S)(?= )")
# Latin letters, perhaps with ASCII punctuation behind them: two tokens of the
# split pattern. The apostrophe is left out, since it starts contractions.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class _SpaceBehind(Exception):
    """White space in front of a space: the two may belong to one token."""


def load_tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder(dict):
    """Ids of texts. As a mapping: from a word to its ids after one space."""

    def __init__(self, tokenizer_file: str, lexicon: Lexicon | None = None):
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.lexicon = lexicon
        self.merge_pairs = self.tokenizer.model.tokenize
        self.characters = byte_characters()
        self.marks: dict[str, tuple[int, ...]] = {}
        # One object for each id, which all words share.
        self.numbers: dict[int, int] = {}

    def merge(self, text: str) -> tuple[int, ...]:
        return tuple(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> tuple[int, ...]:
        if not word or word[-1].isspace():
            raise _SpaceBehind
        plain = PLAIN_WORD.fullmatch(word)
        if plain and plain[2]:
            if plain[2] not in self.marks:
                self.marks[plain[2]] = self.merge(plain[2])
            ids = self[plain[1]] + self.marks[plain[2]]
        else:
            spaced = f" {word}".encode()
            ids = self.lexicon.find(spaced) if self.lexicon else None
            if ids is None and plain:
                ids = tuple(t.id for t in self.merge_pairs(spaced.decode("latin-1").translate(self.characters)))
            elif ids is None:
                ids = self.merge(f" {word}")
            ids = tuple(map(self.numbers.setdefault, ids, ids))
        self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids that the tokenizer gives for the whole text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        first, *words = text.split(" ")
        try:
            if not words or not first or first[-1].isspace() or not words[-1]:
                raise _SpaceBehind
            return [*self.merge(first), *chain.from_iterable(map(self.__getitem__, words))]
        except _SpaceBehind:
            return [i for piece in WORD_START.split(text) for i in self._piece(piece)]

    def _piece(self, piece: str) -> tuple[int, ...]:
        if piece[:1] == " " and piece[1:].strip() == piece[1:] != "":
            return self[piece[1:]]
        return self.merge(piece)


class TextDecoder:
    """Texts of ids, special tokens included."""

    def __init__(self, tokenizer_file: str):
        vocabulary = load_tokenizer(tokenizer_file).get_vocab(with_added_tokens=True)
        byte_of = {c: b for b, c in byte_characters().items()}
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.pieces[i] = bytes(map(byte_of.__getitem__, token))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str, lexicon_file: str) -> TextEncoder:
    """One encoder per process; ``lexicon_file`` is a file sent to all executors."""
    return TextEncoder(tokenizer_file, Lexicon(SparkFiles.get(lexicon_file)))


@lru_cache(maxsize=1)
def text_decoder(tokenizer_file: str) -> TextDecoder:
    return TextDecoder(tokenizer_file)


def send_lexicon(documents: DataFrame, tokenizer_file: str, size: int = LEXICON_WORDS) -> str:
    """Compile the ``size`` most frequent words of all texts and send them out.

    Returns the file's name on the executors. Only those ``size`` words come to
    the Python driver; the counts cover every text.
    """
    spark = documents.sparkSession
    frequent = (
        documents.select(F.explode(F.split("text", " ")).alias("word"))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(size)
        .collect()
    )
    tokenizer = load_tokenizer(tokenizer_file)
    words = {
        f" {r.word}".encode(): tokenizer.encode(f" {r.word}", add_special_tokens=False).ids for r in frequent if r.word
    }
    name = f"lexicon-{uuid.uuid4().hex}"
    path = f"{lasting_folder(spark, 'lexicon')}/{name}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(compile_lexicon(words)))
    stream.close()
    spark.sparkContext.addFile(path)
    return name


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and token_ids of every document."""
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    lexicon = send_lexicon(texts, tokenizer_file)

    @returns_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, lexicon)
        for batch in batches:
            ids = pa.array((encoder.encode(t.as_py()) for t in batch["text"]), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "token_ids"])
        # The process lives on, perhaps for tasks of another kind.
        encoder.clear()

    return texts.mapInArrow(encode, "doc_id LONG, token_ids ARRAY<INT>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and text of every row of ``encoded`` (doc_id, token_ids)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = text_decoder(tokenizer_file)
        for batch in batches:
            texts = pa.array((decoder.decode(ids.as_py() or []) for ids in batch["token_ids"]), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id LONG, text STRING")


def encoding_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; token count and digests of both results.

    Both steps run in one pass, so the ids never leave the task.
    """
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = read_documents(spark, base_dir).select("doc_id", text_or_empty().alias("text"))
    lexicon = send_lexicon(texts, tokenizer_file)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = text_encoder(tokenizer_file, lexicon), text_decoder(tokenizer_file)
        decimals = [b"%d" % i for i in range(len(decoder.pieces))]
        for batch in batches:
            counts, coded, decoded = [], [], []
            for text in batch["text"]:
                ids = encoder.encode(text.as_py())
                counts.append(len(ids))
                coded.append(hashlib.sha256(b",".join(map(decimals.__getitem__, ids))).hexdigest())
                decoded.append(hashlib.sha256(decoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(coded), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    with JobTables(spark, "encoding") as tables:
        return tables.result(
            texts.mapInArrow(digests, "doc_id LONG, n_tokens LONG, ids_sha256 STRING, decoded_sha256 STRING")
        )
