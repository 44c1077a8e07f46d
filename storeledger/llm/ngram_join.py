"""Similarity join of documents on their sets of word n-grams.

Two documents link when their sets overlap by a Jaccard similarity of at least
``percent`` hundredths. The join is exact:

1. A linked set lacks at most a fifth of the partner's elements (at 80), so the two
   smallest parts of the sets, by hash, share several elements. Sets that share too
   few with any other are done.
2. The rest are ordered with the rarest elements first. Linked sets share one of their
   first elements; what is connected through these forms a block.
3. The sets of a block are searched from link to link. Elements that many of them have
   are compared as bits, 64 at a time, the others through lists of the sets that have
   them. A set that a link has reached is not compared with others reached before.

Equal sets are compared once. Blocks too large for a task are joined part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .passages import keyed, original_key
from .shared_keys import shared_keys
from .steps import finish_step, release_shuffles
from .text_arrays import ragged, shingle_sets, text_slices

#: Set elements that one task joins at once.
PART_ELEMENTS = 1_500_000
#: At most so many groups of copies are broadcast: those with more than one row in so many.
LARGE_CLASSES = 10_000


def join_block(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all linked sets of a block, as places of their two sets.

    ``sets`` hold each set's elements that other sets have too; ``sizes`` count all
    elements. A set that is linked is reached from one that was reached before, and is
    from then on compared only with those not reached yet.
    """
    count = len(sets)
    row = np.repeat(np.arange(count), [len(s) for s in sets])
    _, element, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # a bit for each common element
    common = df * 64 >= count
    often, bit = common[element], (np.cumsum(common) - 1)[element]
    bits = np.zeros((int(common.sum()) + 63) // 64 * count, dtype=np.uint64)
    np.bitwise_or.at(bits, (bit[often] >> 6) * count + row[often], np.uint64(1) << (bit[often] & 63).astype(np.uint64))
    bits = bits.reshape(-1, count)
    # a list of its sets for each of the others
    rare = ~often & (df > 1)[element]
    row, element = row[rare], element[rare]
    own, holders = np.searchsorted(row, np.arange(count + 1)), row[np.argsort(element, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(element, minlength=len(df)))])

    left, rest, reached = np.arange(count), bits, []
    links: list[tuple[np.ndarray, np.ndarray]] = [(left[:0], left[:0])]
    while len(left):
        if reached:
            i = reached.pop()
        else:
            i, left, rest = left[0], left[1:], rest[:, 1:]
        overlap = np.bitwise_count(rest & bits[:, i, None]).sum(axis=0, dtype=np.int64)
        if own[i] < own[i + 1]:
            places, _ = ragged(lists, element[own[i]:own[i + 1]])
            overlap += np.bincount(holders[places], minlength=count)[left]
        linked = overlap * (100 + percent) >= percent * (sizes[i] + sizes[left])
        if linked.any():
            found = left[linked]
            links.append((np.full(len(found), i), found))
            reached.extend(found.tolist())
            left, rest = left[~linked], rest[:, ~linked]
    a, b = (np.concatenate(x) for x in zip(*links))
    return a, b


def link_documents(docs: DataFrame, percent: int = 80, words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that links reach.

    A set has the distinct ``words``-word shingles of the whole text with A to Z in
    lower case, or the whole word sequence if it is shorter. Texts without words (or
    NULL) have an empty set and link with nothing, nor do rows with a NULL key, whose
    component is NULL. Other columns are left out.
    """
    release_shuffles(docs.sparkSession)

    def allowed(n):
        """Elements that a linked partner may lack."""
        return n - (n * percent + 99) // 100

    def smallest(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sets = [s[:allowed(len(s)) + 1 + len(s) // 10] for s in shingle_sets(raw, offsets, words)]
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate([np.zeros(0, dtype=np.uint64), *sets])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, size, digest, elements = batch.column(2), [], [], []
            for first, raw, offsets in text_slices(batch.column(1)):
                for i, own in enumerate(shingle_sets(raw, offsets, words), start=first):
                    n = len(own)
                    size.append(n)
                    found = int.from_bytes(shared[i].as_py(), "little") if shared[i].is_valid else 0
                    similar = n > 0 and found >= 1 + n * percent // 1000
                    digest.append(int(np.bitwise_xor.reduce(own * own) ^ np.add.reduce(own)) >> 1 if similar else None)
                    elements.append(own.view(np.int64) if similar else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.int64()), pa.array(elements, pa.list_(pa.int64()))],
                ["doc", "n", "digest", "elements"])

    shared = shared_keys(docs, smallest, key, text, count_only=True).hint("shuffle_hash")
    measured = finish_step(keyed(docs, key, text).join(shared, "doc", "left")
                           .mapInArrow(measure, "doc long, n long, digest long, elements array<long>"))
    similar = measured.where("digest is not null")
    classes = similar.groupBy("digest", "n").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    firsts = classes.select(F.col("first").alias("doc"), "digest", "n")
    sets = similar.join(firsts, ["doc", "digest", "n"], "left_semi").select("doc", "n", "elements")

    elements = sets.select("doc", "n", F.explode("elements").alias("e"))
    common = elements.groupBy("e").agg(F.count("*").alias("df")).where("df > 1").hint("shuffle_hash")
    # elements of a set lie far apart here, so they are brought together before they are collected
    ordered = finish_step(
        elements.join(common, "e").repartition("doc").groupBy("doc", "n").agg(F.sort_array(F.collect_list(F.struct("df", "e"))).alias("common"))
        .where(F.size("common") > 0).withColumn("open", F.size("common") - F.col("n") + (F.col("n") - F.ceil(F.col("n") * percent / 100)) + 1)
        .where("open > 0"))
    first = ordered.select("doc", F.explode(F.slice("common", F.lit(1), F.col("open").cast("int"))["e"]).alias("e"))
    hubs = first.groupBy("e").agg(F.min("doc").alias("hub"))
    blocks = connected_components(first.join(hubs, "e").select(F.col("doc").alias("a"), F.col("hub").alias("b")))
    blocked = ordered.join(blocks.withColumnRenamed("node", "doc"), "doc").withColumnRenamed("component", "block")

    # a large block is cut into parts, and every pair of parts is joined
    parts = blocked.groupBy("block").agg(F.ceil(F.sum(F.size("common")) / PART_ELEMENTS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, "part").alias("i"), F.greatest(i, "part").alias("j")))
    dealt = (blocked.join(parts, "block").withColumn("part", part).withColumn("pair", F.explode(pairs))
                    .select("block", "pair", "doc", "n", F.col("common")["e"].alias("e")))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        docs_ = group["doc"].to_numpy()
        a, b = join_block(group["e"].tolist(), group["n"].to_numpy(), percent)
        return pd.DataFrame({"a": docs_[a], "b": docs_[b]})

    links = dealt.groupBy("block", "pair").applyInPandas(join, "a long, b long")
    linked = connected_components(links).select(F.col("node").alias("first"), "component")
    # texts with very many copies, fewer than LARGE_CLASSES, are looked up where their rows are
    large = F.col("copies") > similar.count() // LARGE_CLASSES
    copies, usual = similar.select("doc", "digest", "n"), classes.where(~large)
    often = F.broadcast(classes.where(large))
    placed = copies.join(often, ["digest", "n"]).unionByName(copies.join(often, ["digest", "n"], "left_anti").join(usual, ["digest", "n"]))
    members = (placed.join(linked, "first", "left")
                      .groupBy("doc").agg(F.min(F.coalesce("component", "first")).alias("component")))
    return (measured.select("doc", "n").join(members, "doc", "left")
            .select(original_key().alias(key), F.col("n").alias("n_shingles"),
                    F.when(original_key().isNotNull(), F.coalesce("component", "doc")).alias("component_id")))


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of every group of linked ones, that with the smallest key; rows with a NULL key are kept."""
    linked = link_documents(docs, key=key, text=text, **options)
    later = linked.where(F.col("component_id") < F.col(key)).select(key)
    return docs.join(later, key, "left_anti")
