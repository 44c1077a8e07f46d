"""Small made-up documents with copies, shared passages and odd rows."""

from __future__ import annotations

import random

ODD = ["", None, " \t\n ", "one", "two words", "é ü 漢字 🙂", "x" * 5000, " a b c\x0bd", "'\";--\\ \x00 %s {}"]


def made_up_docs(seed: int = 0, n: int = 60) -> list[tuple]:
    """Rows (doc_id, text, lang, source, n_chars): invented words, near copies, exact copies, shared passages."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    passage = " ".join(rng.choice(words) for _ in range(40))
    texts: list = list(ODD)
    while len(texts) < n:
        kind = rng.random()
        base = rng.choice([t for t in texts if t] or ["a"])
        if kind < 0.2:
            texts.append(base)
        elif kind < 0.5:
            own = base.split(" ")
            own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
        else:
            own = [rng.choice(words) for _ in range(rng.randint(3, 120))]
            if rng.random() < 0.4:
                own.insert(rng.randrange(len(own)), passage)
            texts.append(rng.choice([" ", " ", "\n"]).join(own))
    ids = rng.sample(range(10 * n), n)
    return [(i, t, "en", "src", len(t or "")) for i, t in zip(ids, texts)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
