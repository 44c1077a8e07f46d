"""Finding benchmark items inside training documents.

Items are short and documents long, so their similarity is low even if a document
holds an item whole; what counts is containment, the share of the item's five-word
shingles that the document has. The search is a MinHash search partitioned by item
size: an item is represented by its smallest shingle hashes, as many as its size
class needs, and a document is looked up with the hashes that could be among them.

A document that contains a share ``least`` of an item misses at most the rest of its
shingles, so at least ``hits`` of a sketch of ``rest + hits`` hashes are found in it:
the search overlooks nothing. Candidates are verified by exact shingle containment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import shingle_hashes, words

#: Sketch hashes that may be broadcast (16 bytes each).
BROADCAST_HASHES = 2_000_000


def item_sketches(items: DataFrame, item: str, text: str, least: float, size: int) -> DataFrame:
    """Shingles, sketch and needed hits of every item with words; the size class is the next power of two."""
    hashes = items.select(F.col(item).alias("item"), F.array_distinct(shingle_hashes(F.col(text), size)).alias("shingles"))
    sized = hashes.withColumn("n", F.size("shingles")).where("n > 0")
    classed = sized.withColumn("size_class", F.ceil(F.log2("n")).cast("int"))
    hits = F.greatest(F.lit(1), F.floor(F.least(F.col("n"), F.pow(F.lit(2.0), F.col("size_class") - 1)) / 8)).cast("int")
    needed = F.ceil(F.col("n") * least - 1e-9).cast("int")
    with_hits = classed.withColumn("needed", needed).withColumn("hits", F.least(hits, needed))
    return with_hits.withColumn("sketch", F.slice(F.sort_array("shingles"), F.lit(1), F.col("n") - F.col("needed") + F.col("hits")))


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                       item_text: str = "text", least: float = 0.8, size: int = 5) -> DataFrame:
    """Pairs of document and benchmark item with at least ``least`` of the item's shingles in the document.

    Returns ``key``, ``item``, ``n_shingles`` of the item, ``n_found`` and
    ``containment``. An item of fewer than ``size`` words is one shingle of its own length,
    found wherever its words stand in this order. NULL or wordless texts never match; documents that
    share a key are compared one by one and the best match counts.
    """
    items = (items.where(F.col(item).isNotNull()).groupBy(F.col(item)).agg(F.max(item_text).alias(item_text))
                  .withColumn("length", F.least(F.size(words(F.col(item_text))), F.lit(size))))
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect() if r["length"])  # at most ``size`` values
    return reduce(DataFrame.unionByName, [_find_items(docs, items.where(F.col("length") == n), key, text, item, item_text, least, n)
                                          for n in lengths or [size]])


def _find_items(docs: DataFrame, items: DataFrame, key: str, text: str, item: str, item_text: str, least: float, size: int) -> DataFrame:
    """``find_contamination`` for items of at least ``size`` words."""
    sketches = item_sketches(items, item, item_text, least, size)
    listed = sketches.select("item", "hits", F.explode("sketch").alias("h"))
    bound = listed.agg(F.count("*").alias("n"), F.max("h").alias("top")).first()
    small = bound["n"] <= BROADCAST_HASHES
    if small:
        listed = F.broadcast(listed)
    own = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("body"))
    lowest = F.array_distinct(F.filter(shingle_hashes(F.col("body"), size), lambda h: h <= F.lit(bound["top"])))
    found = own.select("doc", F.explode(lowest).alias("h")).join(listed, "h")
    candidates = (found.groupBy("doc", "item").agg(F.count("*").alias("n"), F.first("hits").alias("hits"))
                       .where("n >= hits").select("doc", "item"))
    full = sketches.select("item", "shingles", "n", "needed")
    wanted = candidates.join(F.broadcast(full) if small else full, "item")
    present = F.size(F.array_intersect("shingles", "hashes"))
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("item", "shingles", "n", "needed")).alias("wanted"))
    checked = (own.join(lists, "doc").select("doc", shingle_hashes(F.col("body"), size).alias("hashes"), "wanted")
                  .select("doc", "hashes", F.explode("wanted").alias("w")).select("doc", "hashes", "w.*")
                  .withColumn("n_found", present).where("n_found >= needed"))
    return (checked.groupBy("doc", "item").agg(F.first("n").alias("n_shingles"), F.max("n_found").alias("n_found"))
                   .select(F.col("doc").alias(key), F.col("item").alias(item), "n_shingles", "n_found",
                           (F.col("n_found") / F.col("n_shingles")).alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that contain no benchmark item; rows with a NULL key are kept."""
    found = find_contamination(docs, items, key, text, **options).select(key).distinct()
    return docs.join(found, key, "left_anti")
