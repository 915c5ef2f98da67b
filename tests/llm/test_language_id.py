"""Phrase counts against a plain parser; accuracy on held-out texts."""

import random
import zlib

from ratewise.llm.language_id import COLUMN, CrossParser, document_languages

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": "ba do ku mi", "bb": "sch ein ung ver", "cc": "ción que ado ñez"}


def _text(language, seed, words=60):
    draw = random.Random(seed)
    parts = SYLLABLES[language].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."


def _plain_count(sample, text):
    count = 0
    for column in range(0, len(text), COLUMN):
        rest = text[column : column + COLUMN]
        while rest:
            size = 1
            while size < len(rest) and rest[: size + 1] in sample:
                size += 1
            rest, count = rest[size:], count + 1
    return count


def test_phrases_against_plain_parser():
    samples = tuple((k, _text(k, 1).lower()[:-1]) for k in SYLLABLES)
    parser = CrossParser(samples)
    texts = [_text(k, s, n) for k in SYLLABLES for s, n in ((5, 3), (6, 200))] + ["", "漢字 x"]
    need = parser.phrases(texts)
    for i, text in enumerate(texts):
        plain = text.lower().replace(".", " ")
        for j, (_, sample) in enumerate(samples):
            assert round(need[i, j] / parser.cost[j]) == _plain_count(sample, plain)


def test_languages_with_thousands_of_letters():
    # Made-up texts: words of two or three letters from 1,500 that both languages share.
    letters = [chr(0x4E00 + i) for i in range(1500)]
    words = {}
    for k in ("xx", "yy"):
        draw = random.Random(k)
        words[k] = ["".join(draw.choices(letters, k=draw.randint(2, 3))) for _ in range(800)]
    texts = {k: ["".join(random.Random(s).choices(words[k], k=n)) for s, n in ((1, 4000), (2, 40), (3, 300))] for k in words}
    # The samples differ in length, which must not decide.
    samples = (("aa", _text("aa", 1)), ("xx", texts["xx"][0]), ("yy", texts["yy"][0][:6000]))
    parser = CrossParser(samples)
    asked = [*texts["xx"][1:], *texts["yy"][1:], _text("aa", 2)]
    need = parser.phrases(asked)
    for i, text in enumerate(asked):
        plain = text.lower().replace(".", " ")
        for j, (_, sample) in enumerate(samples):
            assert round(need[i, j] / parser.cost[j]) == _plain_count(sample.lower().replace(".", " "), plain)
    assert parser.predict(asked)[0] == ["xx", "xx", "yy", "yy", "aa"]


def test_held_out_accuracy_and_odd_rows(spark, tmp_path):
    rows = [(i, _text(k, i), k if i % 7 else None) for i, k in enumerate(list(SYLLABLES) * 60)]
    odd = [(1000, None, "aa"), (1001, "123 ...", "aa"), (1002, "", None), (1003, "漢字", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    table.selectExpr("*", "'x' as lang_pred", "0 as slot").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + len(odd)
    truth = {i: list(SYLLABLES)[i % 3] for i in range(len(rows))}
    held = [i for i in truth if got[i].held_out]
    assert all((zlib.crc32(str(i).encode()) % 4 == 2) == r.held_out for i, r in got.items())
    assert held and all(got[i].lang_pred == truth[i] for i in held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3


def test_nothing_to_learn(spark, tmp_path):
    table = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    assert [r.lang_pred for r in document_languages(spark, str(tmp_path)).collect()] == ["und"]
