"""Rules against a plain restatement, and the model against addresses it never saw."""

import random

import pytest

from ratewise.llm.url_filter import RULES, Rule, judge_addresses, page_verdicts
from ratewise.session import JobTables

ODD = [
    None,
    "",
    "no scheme",
    "http://",
    "HTTP://WWW.Example.ORG/es/1",
    "https://example.org/en/12?x=1&y=2",
    "https://notexample.org/en/12",
    "http://org/",
    "http://org",
    "http://a.com?x=http://b.org/",
    "http://a.com#/fr/",
    "http://ÀB.com/fr/",
    "http://\n.com/de/\n?",
    "http://a.org/" + "x" * 200_000,
    "http://a.org/" + "x" * 200_000,
]


def _expected(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        for mark in "?#":
            rest_of_path = rest.split(mark, 1)[0]
            rest = rest_of_path
        host, slash, tail = rest.partition("/")
        path = slash + tail
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def _write(spark, folder, urls):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows.selectExpr("*", "1 as host", "2 as rule", "3 as features").write.parquet(str(folder / "pages.parquet"))


def test_rules_against_plain_restatement(spark, tmp_path):
    _write(spark, tmp_path, ODD)
    rows = page_verdicts(spark, str(tmp_path)).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        host, path, rule, verdict = _expected(ODD[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_model_judges_unseen_hosts(spark):
    draw = random.Random(3)
    urls = []
    for i in range(1200):
        bad = i % 3 == 0
        name = "".join(draw.choices("abcdefgh", k=8)) + (str(draw.randrange(10**8)) if bad else "")
        urls.append((i, f"http://{name}.{draw.choice(['com', 'org', 'net'])}/{'x' if i % 2 else 'y'}/{draw.randrange(99)}", bad))
    pages = spark.createDataFrame(urls, "page_id long, url string, bad boolean")
    # Only addresses that end in .com or .org are labelled, by one rule each.
    rules = [Rule("block" if bad else "allow", url.split("/")[2], "/") for _, url, bad in urls[:300] if ".net/" not in url]
    with JobTables(spark, "test-urls") as tables:
        found = judge_addresses(pages, tables, rules).collect()
    judged = [(r.verdict == "block") == urls[r.page_id][2] for r in found if r.rule is None]
    assert len(judged) > 900 and sum(judged) / len(judged) > 0.95


@pytest.mark.parametrize(("urls", "verdicts"), [([], []), (["x"], ["allow"]), (["http://a.com/de/", None], ["block", "block"])])
def test_without_labels_of_both_kinds(spark, tmp_path, urls, verdicts):
    _write(spark, tmp_path, urls)
    assert [r.verdict for r in page_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()] == verdicts
