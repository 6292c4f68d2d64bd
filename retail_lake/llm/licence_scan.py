"""Licence scanning by digests of canonical texts.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the
copyright line, but not in their canonical form. A document is a licence if the
digest of its whole canonical text is known, and it carries a licence notice if
that holds for one of its lines.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.tables import read_table

TEXTS = Path(__file__).with_name("licence_texts")
# Long texts speak of copyright, and have items (c), where a line may happen to begin.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:<program>\s+)?(copyright\b(?!\W*(?:holders?|owners?|ownership|notices?|and|laws?|permission|on|licen[sc]e|"
                  r"interest|disclaimer|treaty|statement|if|doctrines|are|patent|the software|also|those|like|line)\b)"
                  r"|\(c\)(?!\s*(?:you|under)\b)|©)[^\n]*$")
# What follows it, how to apply the licence, is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Spellings that mean the same, in canonical text.
EQUIVALENT = (
    (r"\blicence", "license"),
    (r"\bsub\s+license", "sublicense"),
    (r"\bnon\s+infring", "noninfring"),
    (r"\bcopyright(\s+)owner", "copyright$1holder"),
    (r"\b(un|re)?recognise", "$1recognize"),
    (r"\bhttp\b", "https"),
)
# Notices start in many ways, all of which mean "licensed under".
NOTICE_START = (r"^(?:(?:this|the) (?:work|file|software|project|program|code|document) is )?"
                r"(?:released|distributed|published|available|made available|licensed) under (?:the )?(?:terms of the )?")
# Names under which notices refer to a licence, in canonical text.
NOTICE_NAMES = {
    "MIT": ("mit license", "mit"),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0"),
    "GPL-2.0": ("gnu general public license version 2", "gnu gpl version 2", "gpl v2", "gplv2"),
    "GPL-3.0": ("gnu general public license version 3", "gnu gpl version 3", "gpl v3", "gplv3"),
    "LGPL-3.0": ("gnu lesser general public license version 3", "lgpl v3", "lgplv3"),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0 international license"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"),
    "CC0-1.0": ("cc0 1 0", "cc0"),
}


def canonical_lines(text: Column) -> Column:
    """Lower-case words with one space between, line by line, without copyright lines."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in EQUIVALENT:
        text = F.regexp_replace(text, spelling, usual)
    return text


def text_digest(lines: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(lines, r"\s+", " ")), 256)


def notice_digests(lines: Column) -> Column:
    """Digests of the lines that say what something is licensed under."""
    stated = F.filter(F.split(lines, "\n"), lambda line: F.contains(line, F.lit(" under ")))
    return F.transform(stated, lambda line: F.sha2(F.regexp_replace(F.trim(line), NOTICE_START, "licensed under "), 256))


def known_texts(spark: SparkSession) -> DataFrame:
    """Digests and name of each licence whose text comes with the library, with and without what follows its terms."""
    texts = []
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        texts += [(path.stem, part) for part in ([text, terms, terms + end] if end else [text])]
    return spark.createDataFrame(texts, "licence string, text string") \
                .select(text_digest(canonical_lines(F.col("text"))).alias("_known"), F.col("licence").alias("_licence"))


def known_notices() -> Column:
    """Map from the digests of known notices to licences."""
    return F.create_map(*[part for licence, names in NOTICE_NAMES.items() for name in names
                          for part in (F.sha2(F.lit(f"licensed under {name}"), 256), F.lit(licence))])


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` with ``digest`` of the canonical text, ``licence`` if that is a known one, and ``notices``.

    ``known`` has unique digests ``_known`` and names ``_licence``; it is broadcast,
    as there are only some hundred licences. Needs ``text``; columns named like the
    added ones are replaced. A NULL text counts as empty. Repeated rows are alike.
    """
    lines = canonical_lines(F.coalesce(F.col("text"), F.lit("")))
    notices = F.transform(notice_digests(F.col("_lines")), lambda digest: F.element_at(known_notices(), digest))
    return (docs.withColumn("_lines", lines)
                .withColumn("digest", text_digest(F.col("_lines")))
                .withColumn("notices", F.array_sort(F.array_distinct(F.array_compact(notices)))).drop("_lines")
                .join(F.broadcast(known), F.col("digest") == F.col("_known"), "left")
                .withColumn("licence", F.col("_licence")).drop("_known", "_licence"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that every document is, if any, and those that its notices name."""
    return find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"), known_texts(spark)).drop("text")
