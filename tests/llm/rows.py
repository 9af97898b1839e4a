"""Small tables that the tests of the corpus operators build; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n string, ids string, part string"


def prose(words: int, seed: int) -> str:
    """Invented words, different for each seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words))


def table(spark, texts):
    """Documents with extra columns whose names the operators also use inside."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "n", "ids", "part") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    base = prose(120, 1).split()
    near = [*base[:60], "changed", *base[61:]]
    return [None, "", " \n\t ", "one", "One two", " ".join(base), " ".join(base), " ".join(near), prose(300, 2), prose(6000, 3),
            "12 3.4 %%% ###", "Émile's café n° 7 Σας 日本語", "the " * 200, prose(80, 4) + " " + " ".join(base[:70]) + " " + prose(80, 5)]
