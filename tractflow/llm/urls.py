"""URL filter: allow and block rules looked up in a cascade of Bloom filters.

A Bloom filter of the rules also accepts some keys that are no rules. As all keys of the corpus are known, those can be
listed: a second filter holds them, a third the rules that the second accepts by mistake, and so on until none is
left. The cascade then tells rules from all other keys of the corpus exactly, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractflow.llm.frames import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z in lower case, and the path after it; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", 2), F.lit(""))


def keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that could fit: the host or a parent domain with a start of the path of one of ``lengths``, longest first."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda x: x.isNotNull())
    both = F.flatten(F.transform(parents, lambda parent: F.transform(starts, lambda start: F.concat(parent, start))))
    return F.reverse(F.array_sort(F.transform(both, lambda key: F.struct(F.length(key).alias("size"), key.alias("key")))))["key"]


def _hit(level: int, words: list[int], hashes: int) -> Callable[[Column], Column]:
    """Whether a Bloom filter accepts a key: all of its places are set in the filter's 64-bit words.

    The words are one literal, which the optimizer turns into an array once, and all places look into the same one.
    """
    bits = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def accepted(key: Column) -> Column:
        places = F.array(*[F.pmod(F.xxhash64(F.lit(level * 64 + i), key), F.lit(64 * len(words))) for i in range(hashes)])
        return F.forall(places, lambda place: F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), F.pmod(place, F.lit(64)).cast("int")) == 1)

    return accepted


def cascade(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for the keys of ``listed`` and false for all others of ``universe`` (column ``key`` in both).

    The filters are part of the query plan. They take about 1.5 * log2(universe / listed) + 4 bits for each listed key,
    so the list, not the corpus, bounds them.
    """
    marked = listed.select("key", F.lit(True).alias("listed")).unionByName(universe.select("key", F.lit(False).alias("listed")))
    marked = stored(marked.where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")), "url_keys")
    inside, outside = marked.where("listed").select("key"), marked.where("not listed").select("key")
    size, others = inside.count(), outside.count()
    hashes = max(1, round(math.log2((others + 1) / (size + 1) + 1)))
    levels: list[Callable[[Column], Column]] = []
    while size:
        level, words = len(levels), math.ceil(1.45 * hashes * size / 64)
        places = F.array(*[F.pmod(F.xxhash64(F.lit(level * 64 + i), "key"), F.lit(64 * words)) for i in range(hashes)])
        split = inside.select(F.explode(places).alias("place")).select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit"))
        filled = dict(map(tuple, split.groupBy("word").agg(F.bit_or("bit")).collect()))
        levels.append(_hit(level, [filled.get(i, 0) for i in range(words)], hashes))
        inside, outside = stored(outside.where(levels[-1](F.col("key"))), "url_keys"), inside
        size, hashes = inside.count(), 1

    def member(key: Column) -> Column:
        found = F.lit(False)
        for accepted in reversed(levels):
            found = accepted(key) & ~found
        return found

    return member


def judge(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row: the longest rule that fits a url, and what it says.

    A url that no rule fits has a null rule and the verdict ``otherwise``. A null url has an empty host and path.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = sorted({len(rule.path) for rule in rules})
    possible = keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>")
    universe = stored(rows.select("host", F.substring("path", 1, max(lengths, default=0)).alias("path")).distinct().select(F.explode(possible).alias("key")).distinct(), "url_keys")
    fits = cascade(spark.createDataFrame([(x.host + x.path,) for x in rules], "key string"), universe)
    rows = rows.withColumn("rule", F.get(F.filter(possible, fits), F.lit(0)))
    verdict = F.when(F.col("rule").isNull(), otherwise)
    for name in sorted({x.verdict for x in rules}):
        own = cascade(spark.createDataFrame([(x.host + x.path,) for x in rules if x.verdict == name], "key string"), universe)
        verdict = verdict.when(own(F.col("rule")), name)
    return rows.withColumn("verdict", verdict)
