"""Fingerprints, benchmark search and language profiles against plain counts, on odd and made-up texts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from storeledger.llm.decontamination import drop_contaminated, find_contamination
from storeledger.llm.fingerprints import containment, distinct_shingles, fingerprint, merge_all, resemblance
from storeledger.llm.language_id import UNDETERMINED, identify_language, learn_profiles
from storeledger.llm.steps import release_shuffles

from .texts import SCHEMA, made_up_docs


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_fingerprints(spark):
    rows = made_up_docs(6, 70)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("f", fingerprint("text"))
    pairs = docs.alias("a").join(docs.alias("b"), F.expr("a.doc_id % 7 = 0"))  # small enough to compare everything
    got = pairs.select("a.text", "b.text", resemblance(F.col("a.f"), F.col("b.f")), containment(F.col("a.f"), F.col("b.f")), distinct_shingles(F.col("a.f"))).collect()
    assert got
    for one, other, alike, held, n in got:  # exact, as no text has more shingles than a sketch
        a, b = shingles(one), shingles(other)
        assert n == len(a) and abs(alike - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9 and abs(held - (len(a & b) / len(a) if a else 1)) < 1e-9
    parts = merge_all(docs.withColumn("part", F.col("doc_id") % 2), ["part"], "f").select("part", distinct_shingles(F.col("f")).alias("n")).collect()
    for part, n in parts:
        exact = len(set().union(*(shingles(r[1]) for r in rows if r[0] % 2 == part)))
        assert abs(n - exact) <= 0.25 * exact


def test_benchmark_items(spark):
    rows = made_up_docs(8, 70)
    long = [r[1].split() for r in rows if r[1] and len(r[1].split()) > 60]
    texts = [None, "", " ", long[0][5:25], long[1][:7], long[2][-9:], [*long[3][3:20], "changed"], long[4][10:14], long[5][2:4], ["two", "words"], ["absent"], long[6]]
    items = [(i, " ".join(t) if isinstance(t, list) else t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, rows[12][1], None, None, 1)], SCHEMA).selectExpr("*", "1 AS item", "2 AS hits", "3 AS h")
    found = find_contamination(docs, spark.createDataFrame(items + items[:5], "item_id long, text string"))
    want = {}
    for item, text in items:
        size = min(5, len((text or "").split()))
        for doc, body, *_ in rows:
            own = shingles(text, size) if size else set()
            share = len(own & shingles(body, size)) / len(own) if own else 0
            if share >= 0.8:
                want[doc, item] = share
    assert len({i for _, i in want}) > 6
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in found.collect()} == want
    left = drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in left.collect()) == sorted(
        [(False, r[0]) for r in rows if r[0] not in {d for d, _ in want}]) + [(True, None)]
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, none).count() == 0 == find_contamination(docs.limit(0), none).count()


def test_languages_of_held_out_texts(spark):
    said = {"en": "the old house by the river was sold to them last summer when prices fell and nobody wanted it",
            "de": "das alte haus am fluss wurde im letzten sommer verkauft als die preise fielen und niemand es wollte"}
    words = [(lang, text.split()) for lang, text in said.items()]
    rows = [(2 * i + k, " ".join(own[(i * 3 + j * 7) % len(own)] for j in range(12)), lang) for i in range(30) for k, (lang, own) in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS score", "2 AS __language")
    profiles = learn_profiles(docs.where("doc_id < 40"))
    got = identify_language(docs.where("doc_id >= 40"), profiles).collect()
    assert len(got) == 20 and all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 and r["__language"] == 2 for r in got)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 + 3"), (3, "THE HOUSE")], "doc_id long, text string")
    assert [r["lang_pred"] for r in sorted(identify_language(odd, profiles).collect())] == [UNDETERMINED] * 3 + ["en"]
    assert identify_language(odd.limit(0), profiles).count() == 0


def test_profiles_are_counted_once(spark):
    """Each text is read once, also where shuffle files go as soon as a job has ended."""
    release_shuffles(spark)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.range(400).selectExpr("concat('some words ', id) AS text", "concat('l', id % 40) AS lang").mapInArrow(count, "text string, lang string")
    assert len(learn_profiles(docs)) == 40
    assert read.value == 400
