"""What each text filter removes that the others would not: an audit over every filter order.

Each filter has one stored table of the ids that fail it. Which documents a filter
removes after others have run follows from joins of these tables alone: its own ids
without those that fail an earlier filter (left anti joins). Only the set of earlier
filters matters, not their order, so n filters need n * 2^(n-1) counts for all n! orders.
Texts are read once; everything after moves ids.
"""

from __future__ import annotations

import math
import uuid
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

COUNTS = ["kept", "removed", "redundant", "unique_fails"]


def repeated_ids(rows: DataFrame, key: str, digest: str) -> DataFrame:
    """Ids of rows whose ``digest`` also occurs with a smaller id."""
    first = rows.groupBy(digest).agg(F.min(key).alias(key))
    return rows.select(key).join(first.select(key), key, "left_anti")


def store_failures(rows: DataFrame, filters: dict[str, Column | DataFrame], key: str, folder: str) -> dict[str, DataFrame]:
    """Write one table of failing ids for each filter, given as a condition on ``rows`` or as a table of ids."""
    conditions = {name: f for name, f in filters.items() if isinstance(f, Column)}
    failing = rows.select(key, F.explode(F.array_compact(F.array(
        *[F.when(c, F.lit(name)) for name, c in conditions.items()], F.lit(None).cast("string")))).alias("filter"))
    for name, ids in filters.items():
        if name not in conditions:
            failing = failing.unionByName(ids.select(key, F.lit(name).alias("filter")))
    failing.write.partitionBy("filter").parquet(folder)
    stored = rows.sparkSession.read.schema(f"`{key}` {dict(rows.dtypes)[key]}, filter string").parquet(folder)
    return {name: stored.where(F.col("filter") == name).select(key) for name in filters}


def removals(members: DataFrame, failing: dict[str, DataFrame], key: str, part: str, losses: list[str]) -> DataFrame:
    """Documents that each filter removes after each set of earlier ones, by ``part``.

    ``earlier`` has one bit for each filter that ran before. Columns in ``losses`` are summed.
    """
    names = list(failing)
    counted = None
    for own, name in enumerate(names):
        sets = [bits for bits in range(2 ** len(names)) if not bits >> own & 1]
        left = (members.join(failing[name], key, "left_semi")
                       .withColumn("__earlier", F.explode(F.array(*map(F.lit, sets)))))
        for other, ids in enumerate(failing.values()):
            if other != own:
                ran = F.col("__earlier").bitwiseAND(F.lit(1 << other)) != 0
                ids = ids.select(F.col(key).alias("__gone"))
                left = left.join(ids, (left[key] == ids["__gone"]) & ran, "left_anti")
        found = left.groupBy(part, F.lit(own).alias("__filter"), "__earlier").agg(
            F.count("*").alias("removed"), *[F.sum(c).alias(c) for c in losses])
        counted = found if counted is None else counted.unionByName(found)
    return counted


def audit_filters(members: DataFrame, failing: dict[str, DataFrame], key: str, part: str, losses: list[str]) -> DataFrame:
    """Effect of every filter at every step of every order, for each ``part``.

    ``members`` has one row per document: ``key``, ``part`` and 0/1 columns ``losses``.
    ``failing`` maps filter names to their tables of failing ids. Returns ``part``,
    ``filter_order`` (the names joined), ``step`` (from 1), ``kept``, ``removed``,
    ``redundant`` (fails, but is gone already), ``unique_fails`` (fails nothing else), the
    losses among the removed, and ``shapley`` (removed, summed over all orders).
    Combinations without documents have zeros.
    """
    names, n = list(failing), len(failing)
    spark = members.sparkSession
    totals = members.groupBy(part).agg(F.count("*").alias("__total"))
    cases = [(own, bits) for own in range(n) for bits in range(2 ** n) if not bits >> own & 1]
    every = F.explode(F.array(*[F.struct(F.lit(own).alias("__filter"), F.lit(bits).alias("__earlier")) for own, bits in cases]))
    full = totals.select(part, "__total", every.alias("c")).select(part, "__total", "c.*")
    full = full.join(removals(members, failing, key, part, losses), [part, "__filter", "__earlier"], "left").fillna(0, ["removed", *losses])

    of_filter = Window.partitionBy(part, "__filter")
    before = F.bit_count("__earlier")
    orders = sum(F.when(before == k, F.lit(math.factorial(k) * math.factorial(n - 1 - k))).otherwise(0) for k in range(n))
    full = (full.withColumn("__fails", F.max(F.when(F.col("__earlier") == 0, F.col("removed"))).over(of_filter))
                .withColumn("unique_fails", F.max(F.when(before == n - 1, F.col("removed"))).over(of_filter))
                .withColumn("shapley", F.sum(F.col("removed") * orders).over(of_filter)))

    steps = [("".join(names[i] for i in order), k + 1, own, sum(1 << i for i in order[:k]))
             for order in permutations(range(n)) for k, own in enumerate(order)]
    plan = spark.createDataFrame(steps, "filter_order string, step int, __filter int, __earlier int")
    so_far = Window.partitionBy(part, "filter_order").orderBy("step")
    return (full.join(F.broadcast(plan), ["__filter", "__earlier"])  # n * n! rows
                .withColumn("kept", F.col("__total") - F.sum("removed").over(so_far))
                .withColumn("redundant", F.col("__fails") - F.col("removed"))
                .select(part, "filter_order", "step", *COUNTS, *losses, "shapley"))


def quality_rules(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: A short, B repetitive, C shouting, D with markup or currency signs."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    size = F.transform(F.array(words), lambda w: F.struct(F.size(w).cast("long").alias("all"), F.size(F.array_distinct(w)).cast("long").alias("distinct")))[0]
    return {"A": size["all"] < 50, "B": 100 * size["distinct"] < 65 * size["all"],
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 5 * F.char_length(text).cast("long"),
            "D": text.rlike(r"[#$%&*|]")}


def audit_quality_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Audit the quality rules and E, repetition of a text with a smaller id, for every source.

    A NULL text counts as empty, a NULL source as ``''``. Rows without an id take no part;
    rows that share one are a single document, which fails what any of them fails and
    belongs to the smallest source. ``good_lost`` and ``toxic_lost`` count removed documents
    that ``labels`` marks with ``quality`` or ``toxic`` 1 in any row. Other columns are ignored.
    """
    folder = f"{checkpoint_root(docs.sparkSession)}/filter-audit-{uuid.uuid4().hex}"
    body = F.coalesce(F.col(text), F.lit(""))
    rules = quality_rules(body)
    rows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.coalesce(F.col(source), F.lit("")).alias("part"),
        F.sha2(body.cast("binary"), 256).alias("digest"), *[fails.alias(name) for name, fails in rules.items()])
    marks = labels.groupBy(F.col(key).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good_lost"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic_lost"))
    members = (rows.groupBy("id").agg(F.min("part").alias("part"), F.min("digest").alias("digest"), *[F.max(name).alias(name) for name in rules])
                   .join(marks, "id", "left").fillna(0, ["good_lost", "toxic_lost"]))
    members.write.parquet(f"{folder}/documents")
    members = docs.sparkSession.read.schema(members.schema).parquet(f"{folder}/documents")
    filters = {name: F.col(name) for name in rules} | {"E": repeated_ids(members, "id", "digest")}
    failing = store_failures(members, filters, "id", f"{folder}/failing")
    return audit_filters(members.select("id", "part", "good_lost", "toxic_lost"), failing, "id", "part", ["good_lost", "toxic_lost"])
