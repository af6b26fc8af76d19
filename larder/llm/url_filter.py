"""Judging urls by host and path rules and by a weighted vocabulary.

A rule that fits decides. For all other urls an Aho-Corasick automaton finds the
vocabulary's terms in one pass; a term counts only between characters that are
not letters or digits. One strict term, or several different soft terms, block
the url.
"""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these terms blocks a url.
STRICT_TERMS = ("porn", "xxx", "casino", "escort", "warez", "torrent", "viagra", "ads-track")
#: Several different ones of these terms block a url.
SOFT_TERMS = ("adult", "bet", "cheap", "click", "crack", "dating", "free", "game", "hot", "loan", "pills", "poker", "sex", "tracker", "win")
SOFT_TERMS_TO_BLOCK = 2


class Rule(NamedTuple):
    """Decides on a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Hosts and paths that are decided beforehand.
HOST_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null. Rules are settings: a few hundred at most."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def vocabulary_hits(strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS):
    """A function of a url column that counts the different strict and soft terms in each url."""

    def automaton() -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for kind, terms in enumerate((soft, strict)):
            for term in terms:
                found.add_word(term.lower(), (term.lower(), kind))
        found.make_automaton()
        return found

    @F.pandas_udf("strict int, soft int")
    def hits(urls: pd.Series) -> pd.DataFrame:
        terms = automaton()
        counts = []
        for url in urls.fillna("").str.lower():
            seen = set()
            for last, (term, kind) in terms.iter(url):
                if not (url[last + 1 : last + 2].isalnum() or url[max(0, last - len(term)) : last - len(term) + 1].isalnum()):
                    seen.add((term, kind))
            many = sum(kind for _, kind in seen)
            counts.append((many, len(seen) - many))
        return pd.DataFrame(counts, columns=["strict", "soft"])

    return hits


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = HOST_RULES) -> DataFrame:
    """Every page's host, path, the rule that decided (or null) and the verdict.

    A null url, or one without ``://``, has an empty host and path, fits no
    rule and is allowed unless its text has blocked terms. Repeated rows are
    judged each. No pages give no rows.
    """
    url = F.col("url")
    rows = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), vocabulary_hits()(url).alias("hits"))
    rows = rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = (F.col("hits.strict") > 0) | (F.col("hits.soft") >= SOFT_TERMS_TO_BLOCK)
    judged = F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"), judged.alias("verdict"), F.col("hits.strict").alias("strict_terms"), F.col("hits.soft").alias("soft_terms"))
