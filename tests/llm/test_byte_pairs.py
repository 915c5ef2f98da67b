"""Encoding equals the tokenizer on whole texts; decoding restores them."""

import hashlib
import os

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ratewise.llm.byte_pairs import (
    TextDecoder,
    TextEncoder,
    decode_documents,
    encode_documents,
    encoding_digests,
    load_tokenizer,
)
from ratewise.llm.lexicon import Lexicon, compile_lexicon

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = load_tokenizer(BYTE_FILE)
DECODER = TextDecoder(BYTE_FILE)
# Made-up texts with the cases that are easy to get wrong.
TEXTS = [
    "Hello, World! Don't stop; it's 's fine.",
    "two  spaces   three \n  line\n\n end ",
    " leading\t tab and  no-break  wide",
    "x<|endoftext|> y <|endoftext|>",
    "漢字 😀 é́ naïve façade straße",
    "a\x1c b\x00 c",
    " ",
    "",
    None,
]


@pytest.fixture(scope="module")
def encoder(tmp_path_factory):
    words = {f" {w}".encode(): TOKENIZER.encode(f" {w}").ids for w in ("spaces", "stop;", "space", "fine.", "World!")}
    path = tmp_path_factory.mktemp("lexicon") / "words"
    path.write_bytes(compile_lexicon(words))
    return TextEncoder(BYTE_FILE, Lexicon(str(path)))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'a.s")), max_size=40))
@example(TEXTS[0])
@example(TEXTS[1])
@example(TEXTS[2])
@example(TEXTS[3])
@example(TEXTS[5])
def test_any_text(encoder, text):
    ids = encoder.encode(text)
    assert ids == TOKENIZER.encode(text, add_special_tokens=False).ids
    assert DECODER.decode(ids) == TOKENIZER.decode(ids, skip_special_tokens=False) == text


@given(st.dictionaries(st.binary(max_size=6), st.lists(st.integers(0, 99), max_size=3), max_size=60))
def test_lexicon_has_its_words_and_no_others(tmp_path_factory, words):
    path = tmp_path_factory.mktemp("lexicon") / "words"
    path.write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(path))
    assert all(lexicon.find(w) == tuple(ids) for w, ids in words.items())
    assert all(lexicon.find(w + b"x") is None for w in words if w + b"x" not in words)


def test_endings_are_shared():
    endings = [b"ation", b"ing", b"er"]
    one = compile_lexicon({b"a" + e: [1] for e in endings})
    two = compile_lexicon({s + e: [1] for s in (b"a", b"b") for e in endings})
    assert len(two) - len(one) < 60


def test_documents(spark, tmp_path):
    rows = list(enumerate([*TEXTS, TEXTS[0]]))
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as word", "2 as count")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in encoding_digests(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids
        sums = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or "")]
        assert got[doc_id] == (len(ids), *sums)
    decoded = decode_documents(encode_documents(table, BYTE_FILE), BYTE_FILE).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: t or "" for i, t in rows}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert encoding_digests(spark, str(tmp_path)).count() == 0
