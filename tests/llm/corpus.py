"""Small corpora for the tests. All texts, credentials included, are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that a corpus may have anyway, named like ones that the operators add.
CLASHING = "size string, kept string, score string, stretches string, copies string, licence string"


def documents(spark: SparkSession, texts: dict | list, source: str | None = "web") -> DataFrame:
    """Rows from texts, by id or as (id, text) pairs, with extra columns whose names clash."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(i, t, "en", source, len(t or "")) + ("own",) * 6 for i, t in pairs]
    return spark.createDataFrame(rows, f"{COLUMNS}, {CLASHING}")


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Words of different lengths, some beyond ASCII."""
    return " ".join("wörd"[: rng.randint(1, 4)] + str(int(vocabulary * rng.random() ** 2)) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """NULL, empty, blank and very long texts, ties, a repeated row and one without an id."""
    long = prose(random.Random(5), 60_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, "same text here"), (6, "same text here"),
            (6, "same text here"), (None, "no id at all"), (7, "\x00   é́ 😀")]
