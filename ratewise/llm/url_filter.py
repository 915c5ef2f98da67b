"""Allowing and blocking web addresses by rules, and by a model where no rule fits.

A rule names a host and the start of a path. It fits the host itself and all its
subdomains; of several that fit, the longest decides. Addresses that rules decide
are the labelled examples of a model of gradient-boosted trees over lexical
features (lengths, depth, digits, entropy, parameters, and how often labelled
addresses with the same host ending or the same first folder are blocked), which
judges all others. All steps are DataFrame expressions and Spark's own trees.

Up to ``LABELLED`` labelled addresses, chosen by hash, are used: half to count the
endings, half to grow the trees. Every address is judged.

Defined results: a null address, or one without ``://``, has an empty host and path
and is judged by the model like any other; rules of equal length go by the longer
host; repeated rows are judged alike; without labelled addresses of both kinds, the
only kind there is decides, or ``allow`` where there is none. Other columns are
ignored.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import read_table
from ratewise.session import JobTables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LABELLED = 20_000
SAMPLE_FILES = 4
TREES = 10
TREE_DEPTH = 3
# Endings share this many counters, so their table never grows with the data.
ENDING_SLOTS = 4096
# Labelled addresses that an ending needs before its own share outweighs the overall one.
PRIOR = 5.0


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address; empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the columns host and path, as a struct; else null."""
    longest_first = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True)
    listed = F.from_json(
        F.lit(json.dumps([r._asdict() for r in longest_first])), "array<struct<verdict string, host string, path string>>"
    )
    host, path = F.concat(F.lit("."), "host"), F.col("path")
    return F.get(F.filter(listed, lambda r: host.endswith(F.concat(F.lit("."), r.host)) & path.startswith(r.path)), F.lit(0))


def entropy(text: Column) -> Column:
    """Bits per character; all characters beyond printable ASCII count as one."""
    plain = F.regexp_replace(text, r"[^\x20-\x7E]", "~")
    size = F.length(plain)
    shares = F.transform(
        F.array_distinct(F.split(plain, "")), lambda c: (size - F.length(F.replace(plain, c, F.lit("")))) / size
    )
    bits = F.aggregate(F.filter(shares, lambda s: s > 0), F.lit(0.0), lambda total, s: total - s * F.log2(s))
    return F.when(size > 0, bits).otherwise(0.0)


def lexical_features() -> dict[str, Column]:
    """Numbers that describe the columns url, host and path."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.size(F.split(host, r"\.")),
        "path_depth": F.size(F.split(path, "/")),
        "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(url),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        "hyphens": F.length(host) - F.length(F.translate(host, "-", "")),
    }


def ending_slots() -> dict[str, Column]:
    """Counters of the host's last part and of the path's first folder."""
    return {
        "host_ending": F.pmod(F.xxhash64(F.regexp_extract("host", r"[^.]*$", 0)), F.lit(ENDING_SLOTS)),
        "first_folder": F.pmod(F.xxhash64(F.regexp_extract("path", r"^/[^/]*/", 0)), F.lit(ENDING_SLOTS)),
    }


def with_blocked_shares(rows: DataFrame, counted: DataFrame, overall: float) -> DataFrame:
    """``rows`` with the share of blocked addresses in ``counted`` per ending."""
    for name in ending_slots():
        share = (F.sum("blocked") + PRIOR * overall) / (F.count("*") + PRIOR)
        # At most ENDING_SLOTS rows.
        rows = rows.join(F.broadcast(counted.groupBy(name).agg(share.alias(f"{name}_share"))), name, "left").fillna(
            overall, f"{name}_share"
        )
    return rows


def judge_addresses(pages: DataFrame, tables: JobTables, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url)."""
    host, path = host_and_path(F.col("url"))
    judged = (
        pages.select("page_id", "url", host.alias("host"), path.alias("path"))
        .withColumn("found", matching_rule(rules))
        .select("page_id", "url", "host", "path", F.concat("found.host", "found.path").alias("rule"), F.col("found.verdict").alias("rule_verdict"))
    )
    described = judged.select(
        "*", *[c.cast("double").alias(n) for n, c in lexical_features().items()], *[c.alias(n) for n, c in ending_slots().items()]
    )

    labelled = judged.where(F.col("rule").isNotNull())
    kinds = {r.rule_verdict: r["count"] for r in labelled.groupBy("rule_verdict").count().collect()}
    output = ["page_id", "host", "path", "rule"]
    if len(kinds) < 2:
        return judged.select(*output, F.coalesce("rule_verdict", F.lit(next(iter(kinds), "allow"))).alias("verdict"))
    draw = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 40)) / float(1 << 40)
    sample = tables.write(
        described.where(F.col("rule").isNotNull() & (draw < LABELLED / sum(kinds.values())))
        .withColumn("blocked", (F.col("rule_verdict") == "block").cast("double"))
        .withColumn("grows", F.pmod(F.xxhash64("url", "page_id"), F.lit(2)) == 1)
        .repartition(SAMPLE_FILES),
        "labelled",
    )
    counted, grown = sample.where("not grows"), sample.where("grows")
    overall = kinds.get("block", 0) / sum(kinds.values())
    assemble = VectorAssembler(
        inputCols=[*lexical_features(), *[f"{n}_share" for n in ending_slots()]], outputCol="features"
    )
    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=0)
    examples = assemble.transform(with_blocked_shares(grown, counted, overall)).select("features", "blocked")
    model = trees.fit(tables.write(examples, "examples"))
    found = model.transform(assemble.transform(with_blocked_shares(described, counted, overall)))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return found.select(*output, F.coalesce("rule_verdict", guess).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the address of each stored page is allowed or blocked."""
    with JobTables(spark, "url-filter") as tables:
        return tables.result(judge_addresses(read_table(spark, base_dir, "pages", "page_id", "url"), tables))
