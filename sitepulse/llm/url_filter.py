"""URL filter: rules on hosts and paths, and words that no address should hold.

Rules and words lie in a sorted digest array.  A URL is looked up under every
parent domain of its host joined with every beginning of its path that is as
long as some rule's path; the longest rule found decides.  A URL without a rule
is blocked if one of its words is on the word list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from sitepulse.llm.digest_array import share, shared_array
from sitepulse.llm.frames import with_columns
from sitepulse.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
VERDICTS = (ALLOW, BLOCK)

#: Host, then path, of each rule; a rule also fits all subdomains and all longer paths.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
#: Words of addresses that sell, spread or show what a corpus should not have.
WORDS = ("casino", "escort", "jackpot", "malware", "pills", "porn", "spam", "viagra", "warez", "xxx")

#: Marks a word in the digest array; no host or path has it.
WORD = "?"
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def host_and_path(url: str) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    _, found, rest = url.partition("://")
    if not found:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(CAPITALS), slash + path


def words_of(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.translate(CAPITALS))


def domains(host: str, depth: int) -> list[str]:
    """The host's last 1, 2, ... ``depth`` labels, and the whole host if it has no more than that."""
    labels = host.rsplit(".", depth)
    whole = len(labels) <= depth
    return [".".join(labels[i:]) for i in range(0 if whole else 1, len(labels))]


def with_url_verdicts(df: DataFrame, rules: Mapping[str, str] = RULES, words: Iterable[str] = WORDS,
                      url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each URL.

    ``rules`` maps ``host/path`` texts to verdicts.  Of the rules that fit, the
    longest text decides, and the longest host among equals; ``rule`` is null
    if none fits.  A null URL has an empty host and path and is allowed.
    Columns of ``df`` that have one of the four names are replaced.
    """
    paths = [(rule.partition("/")[0], len(rule) - len(rule.partition("/")[0])) for rule in rules]
    depth = max((host.count(".") + 1 for host, _ in paths), default=0)
    lengths = sorted({n for _, n in paths})
    listed = {rule: VERDICTS.index(verdict) for rule, verdict in rules.items()}
    name = share(df.sparkSession, listed | {WORD + w: VERDICTS.index(BLOCK) for w in words}, "url-rules")

    def verdicts(urls: list[str]) -> list[list]:
        parts = [host_and_path(url) for url in urls]
        # The longest text comes first, so the first hit decides.
        probes = [sorted((domain + path[:n] for domain in (domains(host, depth) if host else [])
                          for n in lengths if n <= len(path)), key=len, reverse=True) for host, path in parts]
        marked = [[WORD + w for w in words_of(host + path)] for host, path in parts]
        found = shared_array(name).find(list({p for some in (*probes, *marked) for p in some}))
        fitting = [next((p for p in some if p in found), None) for some in probes]
        blocked = [any(w in found for w in some) for some in marked]
        return [[host for host, _ in parts], [path for _, path in parts],
                fitting,
                [VERDICTS[found[p] if p else word] for p, word in zip(fitting, blocked)]]

    return with_columns(df, url_col, "host string, path string, rule string, verdict string", verdicts)


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return with_url_verdicts(read_table(spark, base, "pages").select("page_id", "url")).drop("url")
