"""Blocking and allowing URLs by exact lists held in Bloom filters.

A Bloom filter never misses a listed key but lets some others through.  A cascade
mends that for all keys a corpus holds: level 1 encodes the listed keys, level 2
the unlisted keys that pass level 1, level 3 the listed keys that pass level 2,
and so on until none is wrong.  The answer is then exact for every key of the
corpus, at a few bytes a listed key, and no URL is joined or shuffled.

Levels are arrays of 64-bit words that Spark fills by aggregation and reads back
as scalar subqueries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.tables import read_table, stored

#: ``(action, rule)``; a rule is a host, with all its subdomains, and the start of a path.
URL_RULES: tuple[tuple[str, str], ...] = (
    ("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"),
)
#: Hosts known for advertising and spam, blocked where no rule fits.
BLOCKED_HOSTS: tuple[str, ...] = ("ads-track.example.com", "cheap-pills.example.com", "spam-farm.example.org")

#: Listed keys that may be broadcast, about 4 bytes each.
MAX_LISTED = 10_000_000
_KEYS_PER_WORD = 2
_BITS = 5


class Cascade:
    """Exact membership of a list, for every key of the universe it was built for."""

    def __init__(self, levels: list[tuple[Column, int, int]]):
        self._levels = levels

    def contains(self, key: Column) -> Column:
        """Whether ``key``, a key of the universe, is listed; null is not."""
        found = F.lit(len(self._levels) % 2 == 1)
        for at in reversed(range(len(self._levels))):
            found = F.when(~_passes(key, at, *self._levels[at]), F.lit(at % 2 == 1)).otherwise(found)
        return key.isNotNull() & found


def _word_and_bits(key: Column, level: int, n_words: int, probe: int) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(F.lit(2 * (100 * level + probe)), key), F.lit(n_words)).cast("int")
    draw = F.xxhash64(F.lit(2 * (100 * level + probe) + 1), key)
    bits = F.lit(0).cast("long")
    for i in range(_BITS):
        shift = F.shiftrightunsigned(draw, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), shift))
    return place, bits


def _passes(key: Column, level: int, words: Column, n_words: int, probes: int) -> Column:
    passes = F.lit(True)
    for probe in range(probes):
        place, bits = _word_and_bits(key, level, n_words, probe)
        passes &= F.get(words, place).bitwiseAND(bits) == bits
    return passes


def _encode(keys: DataFrame, n_keys: int, level: int, probes: int) -> tuple[Column, int, int]:
    """One level as a scalar array of words, its length and the words read per key."""
    n_words = max(1, math.ceil(n_keys * probes / _KEYS_PER_WORD))
    pairs = F.explode(F.array(*[F.struct(*(c.alias(n) for c, n in zip(
        _word_and_bits(F.col("key"), level, n_words, probe), ("place", "bits"), strict=True))) for probe in range(probes)]))
    filled = keys.select(pairs.alias("pair")).select("pair.place", "pair.bits")
    empty = keys.sparkSession.range(n_words).select(F.col("id").cast("int").alias("place"), F.lit(0).cast("long").alias("bits"))
    words = filled.union(empty).groupBy("place").agg(F.bit_or("bits").alias("bits"))
    array = F.transform(F.array_sort(F.collect_list(F.struct("place", "bits"))), lambda w: w["bits"])
    return stored(words.agg(array.alias("words")), "filter-level").scalar(), n_words, probes


def build_cascade(listed: DataFrame, universe: DataFrame, max_listed: int = MAX_LISTED) -> Cascade:
    """A cascade for the keys of ``listed`` over those of ``universe`` (column ``key`` each).

    The filters' size follows the list, not the corpus.  A list of more than
    ``max_listed`` keys raises ``ValueError``: split it, for example by top-level
    domain.  Null keys are ignored.
    """
    include = stored(listed.where("key is not null").distinct(), "listed-keys")
    n_keys = include.count()
    if n_keys > max_listed:
        raise ValueError(f"The list has {n_keys} keys, more than the {max_listed} whose filters are broadcast")
    if not n_keys:
        return Cascade([])
    # Enough words per key that few unlisted keys pass, however many the corpus has.
    others = universe.agg(F.approx_count_distinct("key")).first()[0] or 1
    probes = max(1, math.ceil(math.log(max(2.0, others / n_keys), 3000)))
    levels: list[tuple[Column, int, int]] = []
    exclude = universe.where("key is not null")
    while True:
        levels.append(_encode(include, n_keys, len(levels), probes if not levels else 1))
        wrong = exclude.where(_passes(F.col("key"), len(levels) - 1, *levels[-1]))
        if len(levels) == 1:
            wrong = wrong.distinct().join(include, "key", "left_anti")
        wrong = stored(wrong, "false-positives")
        n_keys = wrong.count()
        if not n_keys:
            return Cascade(levels)
        include, exclude = wrong, include


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty for null or without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a URL, up to its query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column, depth: int) -> list[Column]:
    """The host's last 1 to ``depth`` labels, and null where it has fewer."""
    labels = F.size(F.split(host, r"\."))
    return [F.when((host != "") & (labels >= n), F.substring_index(host, ".", -n)) for n in range(1, depth + 1)]


def _rule_keys(host: Column, path: Column, labels: int, folders: int) -> list[Column]:
    """Every rule that could fit a URL, up to the depth of the rules at hand."""
    starts = [F.concat(F.substring_index(path, "/", n), F.lit("/")) for n in range(1, folders + 1)]
    return [F.when(path.startswith(start), F.concat(domain, start)) for domain in _domains(host, labels) for start in starts]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked_hosts: Sequence[str] | DataFrame,
               url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides; a rule fits its host and all subdomains
    where the path starts with the rule's, which must end at a ``/``.  Where none
    fits, ``blocked_hosts`` and their subdomains are blocked and all others
    allowed.  They are given in lower case, as a sequence or as a table with a
    column ``host``; entries that are null or hold a slash are ignored.  A rule
    given with both actions blocks.  A null URL, or one without ``://``, has an
    empty host and path, fits no rule and is allowed.  Columns of ``pages`` with one
    of the new names are replaced.
    """
    for _, rule in rules:
        if "/" not in rule or not rule.endswith("/"):
            raise ValueError(f"A rule needs a host and a path that ends at a slash: {rule!r}")
    spark = pages.sparkSession
    keys = lambda values: spark.createDataFrame([(v,) for v in values], "key string")
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    labels = max((r.split("/")[0].count(".") + 1 for _, r in rules), default=0)
    folders = max((r.count("/") for _, r in rules), default=0)
    hosts = blocked_hosts.select(F.col("host").alias("key")) if isinstance(blocked_hosts, DataFrame) else keys(blocked_hosts)
    hosts = hosts.where(~F.col("key").contains("/"))
    host_labels = hosts.agg(F.max(F.size(F.split("key", r"\.")))).first()[0] or 0
    parsed = pages.withColumns({"host": host, "path": path})
    rule_keys = _rule_keys(F.col("host"), F.col("path"), labels, folders)
    domains = _domains(F.col("host"), host_labels)

    universe = parsed.select("host", "path").select(F.explode(F.array(*rule_keys, *domains, F.lit(None).cast("string"))).alias("key"))
    listed = build_cascade(keys([r for _, r in rules]).union(hosts), universe)
    blocking = build_cascade(keys([r for action, r in rules if action == "block"]), keys([r for _, r in rules]))

    fitting = [F.when(listed.contains(k), F.struct(F.length(k).alias("length"), k.alias("rule"))) for k in rule_keys]
    none = F.lit(None).cast("struct<length:int,rule:string>")
    rule = F.array_max(F.array(*fitting, none))["rule"]
    on_list = F.lit(False)
    for domain in domains:
        on_list |= listed.contains(domain)
    verdict = F.when(F.col("rule").isNull(), on_list).otherwise(blocking.contains(F.col("rule")))
    return parsed.withColumn("rule", rule).withColumn("verdict", F.when(verdict, "block").otherwise("allow"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the standing rules and blocked hosts."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, BLOCKED_HOSTS).select("page_id", "host", "path", "rule", "verdict")
