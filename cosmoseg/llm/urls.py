"""Allow and block rules for page urls, matched with a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.llm import tables


class Rule(NamedTuple):
    """``verdict`` ('allow' or 'block') for ``host``, its subdomains and paths below ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

#: The trie is sent to every worker; this bounds it to a few hundred MB.
MAX_RULES = 1_000_000


def _segments(path: str) -> list[str]:
    """'/en/12' as '/', 'en/', '12': every piece but the last ends with a slash."""
    return [x for x in path.replace("/", "/\0").split("\0") if x]


class RuleTrie:
    """Rules by reversed host labels, then path segments.

    A node is a dict from the next label or segment to a node. ``PATHS`` leads from a host's
    last label to its paths, ``RULE`` holds the rule that ends at a node and ``PARTS`` those
    that end inside the next segment ('/en' also fits '/english').
    """

    PATHS, RULE, PARTS = 0, 1, 2

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(self.PATHS, {})
            *whole, last = _segments(rule.path) or [""]
            for segment in whole:
                node = node.setdefault(segment, {})
            if last.endswith("/") or not last:
                node = node.setdefault(last, {}) if last else node
                old = node.get(self.RULE)
                node[self.RULE] = rule if old is None or rule.verdict == "block" else old
            else:
                parts = node.setdefault(self.PARTS, {})
                old = parts.get(last)
                parts[last] = rule if old is None or rule.verdict == "block" else old

    def _under(self, node: dict, segments: list[str]) -> Iterator[Rule]:
        for segment in [*segments, ""]:
            if self.RULE in node:
                yield node[self.RULE]
            for part, rule in node.get(self.PARTS, {}).items() if segment else ():
                if segment.startswith(part):
                    yield rule
            node = node.get(segment)
            if not segment or node is None:
                return

    def match(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of two equally long ones, that with the longer host."""
        best, node, segments = None, self.root, _segments(path)
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            for rule in self._under(node.get(self.PATHS, {}), segments):
                if best is None or len(rule.name) >= len(best.name):
                    best = rule
        return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = RULES, default: str = "allow",
               url: str = "url", key: str = "page_id") -> DataFrame:
    """(key, host, path, rule, verdict): one row per row of ``pages``, without a shuffle.

    The longest fitting rule decides, between equal ones 'block'; urls that fit none get
    ``default``. A null url and one without '://' have an empty host and path. Repeated rows
    are each judged; other columns of ``pages`` are not read.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit the workers' memory")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(h, p) for h, p in zip(hosts, paths)]
        return pd.DataFrame({"rule": [r and r.name for r in found],
                             "verdict": [r.verdict if r else default for r in found]})

    parts = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    return (pages.select(
                F.col(key),
                tables.ascii_lower(F.regexp_extract(address, parts, 1)).alias("host"),
                F.regexp_extract(address, parts, 2).alias("path"))
            .withColumn("found", judged("host", "path"))
            .select(key, "host", "path", "found.rule", "found.verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page with the url rule that fits it and the verdict."""
    return judge_urls(tables.read(spark, folder, "pages"))
