"""Small made-up texts shared by the tests, odd ones included."""

from __future__ import annotations

import random


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = [rng.choice(["al", "be", "ci", "dö", "eñ"]) * rng.randint(1, 3) + rng.choice(["", ".", ","]) for _ in range(300)]
    body = lambda n: " ".join(rng.choice(words) for _ in range(n))
    long, copy = body(4000), body(120)
    near = copy.replace(words[0], words[0] + "x", 1)
    lines = "\n".join([body(12), body(12)] * 3)
    return [
        None, "", " \n\t ", "one", "two words", copy, copy, near, near + " tail", long, lines, "🙂 naïve  double  spaces \n\n end ",
        "a" * 5000, "### $$$ " * 40, body(60), body(25), copy.upper(), "\x00 \x1c odd \x85 controls", copy,
    ]


def documents(spark):
    """Texts with repeated and null ids and a column whose name may clash."""
    rows = [(None if i == 4 else i // 2 * 2 if i > 15 else i, t, "en", "a" if i % 3 else None, "kept") for i, t in enumerate(texts())]
    rows.append(rows[5])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, label string")
