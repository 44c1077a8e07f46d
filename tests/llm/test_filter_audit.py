"""The filter audit against a plain count over every order."""

from __future__ import annotations

import re
from itertools import permutations

from storeledger.llm.filter_audit import audit_quality_rules

from .texts import SCHEMA, made_up_docs

LABELS = "doc_id long, quality int, toxic int"


def plain_audit(rows, labels):
    seen, docs = set(), []
    for key, text, _, source, _ in sorted(r for r in rows if r[0] is not None):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        docs.append((source or "", {f for f in fails if fails[f]}, labels.get(key, (0, 0))))
    out = {}
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in own) - len(gone), sum(d[1] == {f} for d in own),
                    sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone)]
    shapley: dict = {}
    for (part, order, step), row in out.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + row[1]
    return {k: (*row, shapley[k[0], k[1][k[2] - 1]]) for k, row in out.items()}


def test_every_order(spark):
    rows = [(i, (t or "").upper() + " #" if i % 7 == 0 else t, lang, ["a", "b", None, ""][i % 4], n) for i, t, lang, _, n in made_up_docs(5, 90)]
    labels = {r[0]: (r[0] % 2, None if r[0] % 5 == 0 else int(r[0] % 3 == 0)) for r in rows[::2]}
    docs = spark.createDataFrame(rows + [(None, "no id", None, "a", 5)], SCHEMA).selectExpr("*", "1 as removed", "2 as part", "3 as digest", "4 as A")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], LABELS)
    got = audit_quality_rules(docs, marks).collect()
    assert len(got) == 3 * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == plain_audit(rows, labels)
    again = audit_quality_rules(docs.union(docs), marks.union(marks)).collect()  # repeated rows count once
    assert sorted(again) == sorted(got)


def test_no_documents(spark):
    assert audit_quality_rules(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)).collect() == []
