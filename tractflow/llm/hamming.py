"""Exact nearest neighbours of binary codes by multi-index hashing with growing radii.

A code is cut into segments. Codes that differ in few bits agree almost wholly in one segment, so a query looks up
the values near its own in each segment's index, first equal ones, then those one bit away, and so on. After radius
r, every code within ``segments * (r + 1) - 1`` bits has been met; a query ends when its k-th neighbour lies within.
Codes farther than the k-th neighbour so far, at first that among a sample, are dropped where they are met.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractflow.llm.frames import stored

#: Codes that give each query its first bound on how far its neighbours can be.
SAMPLE = 2048


def sign_codes(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """(id, code) of every vector: a bit for each positive component, in even segments.

    Each further bit of a segment multiplies the values near a query's own, and halves the codes that share one. To look
    up a value costs as much as to compare some hundred codes, so about 128 codes share each value of a large table.
    Rows without an id or a vector are left out. Missing components and NaN count as not positive.
    """
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(column).isNotNull()).select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    size, dimension = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimension = dimension or 1
    # A short segment at the end would have few values, each with a large part of all codes.
    count = -(-dimension // min(24, max(8, round(math.log2(size + 1)) - 7)))
    ends = [dimension * i // count for i in range(count + 1)]
    bits = [F.when(F.nanvl(F.get("vector", F.lit(i)), F.lit(0.0)) > 0, F.lit(1 << i - start)).otherwise(0) for start, end in zip(ends, ends[1:]) for i in range(start, end)]
    segments = [sum(bits[start + 1 : end], bits[start]) for start, end in zip(ends, ends[1:])]
    return rows.select("id", F.array(*segments).alias("code"))


def _first(rows: DataFrame, key: str, count: int, *order: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= count)


def _packed(segments: int, width: int) -> Column:
    """Column ``code`` in as few 64-bit words as hold whole segments."""
    each = 64 // width
    parts = [F.shiftleft(F.col("code")[i].cast("long"), i % each * width) for i in range(segments)]
    return F.array(*[reduce(Column.bitwiseOR, parts[i : i + each]) for i in range(0, segments, each)])


def _segment(code: Column, i: int, width: int) -> Column:
    """The value of a segment of a packed code."""
    each = 64 // width
    return F.shiftrightunsigned(code[i // each], i % each * width).bitwiseAND(F.lit((1 << width) - 1))


def _differing(one: Column, other: Column, words: int) -> Column:
    """In how many bits two packed codes differ."""
    bits = [F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(words)]
    return sum(bits[1:], bits[0])


def _bounded(queries: DataFrame, groups: DataFrame, words: int, wanted: int, most: int) -> DataFrame:
    """(query, far): how far the last of ``wanted`` neighbours can be, as the nearest codes of a fixed sample show."""
    sample = groups.orderBy(F.xxhash64("code")).limit(SAMPLE).agg(F.collect_list("code").alias("sample"))
    distances = F.sort_array(F.transform("sample", lambda code: _differing(F.col("query"), code, words)))
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # the rows are small, the work is not
    return queries.repartition(tasks, "query").crossJoin(F.broadcast(sample)).select("query", F.coalesce(F.get(distances, F.lit(wanted - 1)), F.lit(most)).alias("far"))


def _probes(queries: DataFrame, segments: int, width: int, radius: int) -> DataFrame:
    """(query, far, segment, value): all values that differ from the query's own in ``radius`` bits of a segment.

    A code that differs in ``radius`` bits or more everywhere, and in more than that before a segment, is at least
    ``segments * radius + segment`` away, so segments for which this is beyond ``far`` are left out.
    Bits are flipped one after the other in rising order, a step of the plan each, so that no list of patterns is needed.
    Few queries make many probes; they are dealt out first, a segment at a time.
    """
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = F.array(*[_segment(F.col("query"), i, width) for i in range(segments)])
    rows = queries.select("query", "far", F.posexplode(values).alias("segment", "value")).where(F.col("segment") + segments * radius <= F.col("far"))
    rows = rows.repartition(tasks, "query", "segment").withColumn("bit", F.lit(-1))
    for _ in range(radius):
        flipped = rows.where(F.col("bit") < width - 1).select("query", "far", "segment", "value", F.explode(F.sequence(F.col("bit") + 1, F.lit(width - 1))).alias("bit"))
        rows = flipped.withColumn("value", F.expr("value ^ shiftleft(1, bit)"))
    return rows.drop("bit")


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, neighbour_id, distance, rank): the k rows of ``codes`` closest to each id of ``queries``, itself left out.

    Equal distances rank by id. Equal codes are searched once: of each code only the k + 1 smallest ids can be among
    anyone's neighbours. A table of fewer than k other rows gives all of them.
    """
    codes = stored(codes.dropDuplicates(["id"]), "hamming_codes")
    total = codes.count()
    if not total:
        return codes.select(F.col("id").alias("query_id"), F.col("id").alias("neighbour_id"), F.lit(0).alias("distance"), F.lit(0).alias("rank"))
    wanted = min(k + 1, total)
    width = max(1, int(codes.select(F.max(F.array_max("code"))).first()[0]).bit_length())
    segments = len(codes.first()["code"])
    words = -(-segments // (64 // width))
    codes = codes.select("id", _packed(segments, width).alias("code"))
    groups = stored(_first(codes, "code", k + 1, "id").groupBy("code").agg(F.collect_list("id").alias("ids")), "hamming_groups")
    index = groups.select("code", "ids", F.posexplode(F.array(*[_segment(F.col("code"), i, width) for i in range(segments)])).alias("segment", "value"))
    asked = queries.select("id").distinct().join(codes, "id")
    active = stored(_bounded(asked.select(F.col("code").alias("query")).distinct(), groups, words, wanted, segments * width), "hamming_active")
    distance = _differing(F.col("query"), F.col("code"), words)
    apart = [F.bit_count(_segment(F.col("query"), i, width).bitwiseXOR(_segment(F.col("code"), i, width))) for i in range(segments)]
    # A code is met in several segments and radii; it counts where its segment differs least, the first such.
    first_met = [F.col("segment") <= i for i in range(segments)]
    best = done = None
    for radius in range(width + 1):
        # Probes come from a small table but grow with the radius, so the planner must not take them for a small side.
        met = _probes(active, segments, width, radius).join(index.hint("merge"), ["segment", "value"])
        near = met.where(distance <= F.col("far"))
        once = near.where(reduce(and_, ((x > radius) | ((x == radius) & y) for x, y in zip(apart, first_met))))
        found = once.select("query", distance.alias("distance"), F.explode("ids").alias("id"))
        best = _first(found if best is None else best.join(active, "query", "left_semi").drop("rank").unionByName(found), "query", wanted, "distance", "id")
        best = stored(best, "hamming_best")
        # What is farther than the last of enough neighbours need not be looked for.
        reached = best.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("last")).where(F.col("n") == wanted).select("query", "last")
        active = stored(active.join(reached, "query", "left").select("query", F.coalesce("last", "far").alias("far")), "hamming_active")
        more = active.where(F.col("far") >= segments * (radius + 1)) if radius < width else active.limit(0)
        ended = best.join(more, "query", "left_anti")
        done = ended if done is None else done.unionByName(ended)
        active = more
        if active.isEmpty():
            break
    pairs = asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(done.drop("rank"), "query").where("id <> query_id")
    return _first(pairs, "query_id", k, "distance", "id").select("query_id", F.col("id").alias("neighbour_id"), "distance", "rank")
