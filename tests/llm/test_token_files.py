"""Token files hold exactly the tokenizer's ids, and any of them can be read alone."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm.token_files import chunk_encoder, pack, token_at, token_file_index, unpack

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with the cases that are easy to get wrong.
TEXTS = [
    "Hello, World! Don't stop.",
    "a\x1cb\x1f c d e",
    "x<|endoftext|>y <|startoftext|>",
    "ÀÉÎ straße ΑΣ Σ İstanbul é ́x",
    "12345 1a2b ½ ² 漢字 😀😀 ---***",
    "'s 's 'll it'S",
    "",
    None,
    " lead and trail \n\n",
]


def reference_ids(text):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(WORD_FILE)
    return t.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", [t for t in TEXTS if t is not None])
def test_chunk_ids_equal_whole_text_ids(text):
    assert np.frombuffer(chunk_encoder(WORD_FILE).encode(text), "<u4").tolist() == reference_ids(text)


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=40))
def test_any_text(text):
    encoder = chunk_encoder(WORD_FILE)
    assert encoder.encode(text) == encoder.whole(text)


@given(st.lists(st.integers(0, 2**32 - 1), max_size=1500))
def test_codes_round_trip_and_direct_access(ids):
    packed = pack(np.array(ids, dtype=np.uint32))
    assert unpack(packed["levels"], packed["continues"]).tolist() == ids
    for position in range(0, len(ids), 97):
        assert token_at(**packed, position=position) == ids[position]


def test_index_of_a_small_table(spark, tmp_path):
    rows = [(i * 7 % 90 - 3, t) for i, t in enumerate(TEXTS * 4)]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as partition").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    got = sorted(tuple(r) for r in token_file_index(spark, str(tmp_path)).collect())
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*reference_ids(text), 1], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == expected


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_file_index(spark, str(tmp_path)).count() == 0
