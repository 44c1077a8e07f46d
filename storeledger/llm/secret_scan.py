"""Secret scanning with linking of multipart credentials.

Single findings (an assigned password or key, an access identifier, a long hex
string) are reported as they are. Weak candidates, which mean little alone (a
user or client id, a service endpoint, a random-looking string), are reported
only where complementary parts stand together: the candidates of a text are
sorted by position and joined with the other parts whose span lies within the
same scope, a stretch of ``scope`` characters around the candidate.

Texts are scanned whole; a text is one row, so nothing is shuffled. NULL and
empty texts have no findings. Columns of the input pass through; a clashing
column of the input is replaced by the operator's.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Weak candidates and the part of a credential each one can be.
WEAK = (
    ("user", "identifier", re.compile(r"""(?ai:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@+-]{3,})""")),
    ("endpoint", "endpoint", re.compile(r"""(?ai:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""")),
    ("key", "secret", re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")),
)
WEAK_SIGNS = re.compile(r"://|(?ai:user|login|client_?id|account)[\"']?\x20*[:=]")
PART = {"assign": "secret", "hex": "secret", "access": "identifier"}
KIND_ORDER = {"assign": 0, "access": 1, "hex": 2, "user": 3, "endpoint": 4, "key": 5}

SPAN = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("part", T.StringType()),
    T.StructField("linked", T.BooleanType())])


def base_findings(text: str) -> list[tuple[str, int, int]]:
    """Findings that need no context, by start and kind."""
    found = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KIND_ORDER[s[0]]))


def weak_candidates(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Parts of a credential that say little alone; none if no other part can stand beside them."""
    if not base and not WEAK_SIGNS.search(text):
        return []
    return [(kind, *m.span()) for kind, _, pattern in WEAK for m in pattern.finditer(text)]


def link_parts(base: list, weak: list, scope: int) -> list[tuple[str, int, int, str, bool]]:
    """Interval join of the parts of one text.

    A finding is linked if an identifier stands with a secret within ``scope``
    characters; an endpoint needs either. Weak candidates without a link go.
    """
    part_of = {**PART, **{kind: part for kind, part, _ in WEAK}}
    starts: dict[str, list[int]] = {"identifier": [], "secret": [], "endpoint": []}
    stops: dict[str, list[int]] = {part: [] for part in starts}
    taken = {(s, e) for _, s, e in base}
    covered = sorted((s, e) for _, s, e in base)
    ends = [s for s, _ in covered]
    spans = list(base)
    for kind, s, e in weak:
        at = bisect_right(ends, s) - 1
        if (s, e) not in taken and not (at >= 0 and covered[at][1] >= e):
            spans.append((kind, s, e))
    for kind, s, e in spans:
        starts[part_of[kind]].append(s)
        stops[part_of[kind]].append(e)
    for values in (*starts.values(), *stops.values()):
        values.sort()
    needs = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
    strong = {kind for kind in PART}
    out = []
    for kind, s, e in spans:
        linked = any(bisect_left(stops[p], s - scope) < bisect_right(starts[p], e + scope) for p in needs[part_of[kind]])
        if linked or kind in strong:
            out.append((kind, s, e, part_of[kind], linked))
    return sorted(out, key=lambda x: (x[1], KIND_ORDER[x[0]]))


def scan_secrets(docs: DataFrame, text: str = "text", scope: int = 200) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end, part, linked) in code points, end exclusive."""
    @F.pandas_udf(T.ArrayType(SPAN))
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for value in texts:
                value = value or ""
                base = base_findings(value)
                out.append(link_parts(base, weak_candidates(value, base), scope))
            yield pd.Series(out, dtype=object)

    return docs.withColumn("secrets", scan(F.col(text).cast("string")))


def mask_secrets(docs: DataFrame, text: str = "text", scope: int = 200) -> DataFrame:
    """Replace every finding in ``text`` by ``[kind]``; overlapping findings become one mark. NULL stays NULL."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for value in texts:
            if value:
                base = base_findings(value)
                pieces, at = [], 0
                for kind, start, end, _, _ in link_parts(base, weak_candidates(value, base), scope):
                    if start >= at:
                        pieces += [value[at:start], f"[{kind}]"]
                    at = max(at, end)
                value = "".join(pieces) + value[at:]
            out.append(value)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, mask(F.col(text).cast("string")))
