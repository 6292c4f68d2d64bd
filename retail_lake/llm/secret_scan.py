"""Secret scanning: credential patterns and high-entropy strings.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. On top, strings of one character class are measured by the Shannon
entropy of a window that slides over them; strings that people or tools write
for other ends (the allow-list) are left alone. Everything is built from Spark
SQL functions, row by row, so there is no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.tables import read_table

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_CHARS = 12
# A run of these characters counts from its first possible start to its end, so
# asking for the least length in the pattern finds the same runs as asking later.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_STRING = r"[0-9a-f]{16,}"

WINDOW = 24
# Character classes: alphabet, pattern of a candidate string, least bits per character in some window.
CHARACTER_CLASSES = (
    ("0123456789ABCDEFabcdef", r"(?<![A-Za-z0-9+/_=-])[0-9A-Fa-f]{24,}(?![A-Za-z0-9+/_=-])", 3.0),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", r"[A-Za-z0-9+/_=-]{24,}", 4.0),
)
# Candidates that are no secrets: plain numbers, words and hyphenated names, runs
# of the alphabet or digits, and placeholders.
ALLOWED = (
    r"^[0-9_=+/-]+$",
    r"^(?!.*[A-Za-z][A-Z])[A-Za-z]?[a-z][A-Za-z_/-]*$",
    r"^[A-Z][A-Z_/-]*$",
    r"(?i)abcdefgh|01234567|12345678|qwertyui",
    r"(?i)example|placeholder|changeme|dummy|sample",
)
# Strings with such a part are left out only where a pattern above reports all of them.
REPORTED = r"[0-9a-f]{16}|AKIA[A-Z0-9]{14}"
KINDS = ("assign", "access", "hex", "entropy")
SPAN = "array<struct<start:int,kind:int,end:int>>"
MATCH = "array<struct<start:int,end:int,string:string>>"
MASK = "[secret]"
_BLOCK = 256
_TEXT_BLOCK = 1024


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, and not again for every element of a lambda in ``use``."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """``merge`` of all values up to each position, in blocks so that long arrays stay cheap."""
    append = lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x)))
    cut = lambda all: F.transform(F.sequence(F.lit(0), F.floor(F.size(all) / _BLOCK).cast("int")),
                                  lambda b: F.slice(all, b * _BLOCK + 1, _BLOCK))
    before = lambda blocks: F.aggregate(F.transform(blocks, lambda b: F.aggregate(b, start, merge)), F.array(start), append)
    joined = lambda blocks, before: F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda b, first: F.slice(
        F.aggregate(b, F.array(first), append), 2, _BLOCK)))
    return bound(values, lambda all: bound(cut(all), lambda blocks: joined(blocks, before(blocks))))


def matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``string`` of every match, from the lengths of matches and of the text between."""
    step = lambda m, between: F.struct(m.alias("string"), (F.length(between) + F.length(m)).alias("step"))
    steps = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), step)
    # The text after the last match has no match beside it.
    found = lambda steps: F.zip_with(
        steps, running(F.transform(steps, lambda s: s["step"]), F.lit(0), lambda a, b: a + b),
        lambda s, end: F.struct((end - F.length(s["string"])).alias("start"), end.alias("end"), s["string"].alias("string")))
    return F.when(F.regexp_like(text, F.lit(pattern)), bound(F.filter(steps, lambda s: s["string"].isNotNull()), found)) \
            .otherwise(F.array().cast(MATCH))


def as_spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def peak_entropy(string: Column, alphabet: str, enough: float = math.inf) -> Column:
    """Highest entropy, in bits per character, of any window of ``string``; of those up to the first with ``enough``.

    The window keeps a count per character. One step changes at most two counts:
    the character that enters and the one that leaves.
    """
    part = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    steps = lambda codes: F.slice(F.arrays_zip(
        codes.alias("enters"), F.concat(F.array_repeat(F.lit(-1), WINDOW), codes).alias("leaves"),
        F.sequence(F.lit(1), F.size(codes)).alias("n")), 1, F.length(string))
    zero = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                    F.lit(0.0).alias("peak"))

    def step(state: Column, at: Column) -> Column:
        enters, leaves = at["enters"], at["leaves"]
        more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        total = F.when(enters == leaves, state["sum"]).otherwise(
            state["sum"] + F.get(part, more + 1) - F.get(part, more)
            + F.coalesce(F.get(part, less - 1) - F.get(part, less), F.lit(0.0)))
        counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
        bits = F.when(at["n"] >= WINDOW, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(0.0)
        moved = F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(state["peak"], bits).alias("peak"))
        return F.when(state["peak"] >= enough, state).otherwise(moved)

    return F.aggregate(bound(codes, steps), zero, step, lambda state: state["peak"])


def is_random(string: Column, alphabet: str, bits: float) -> Column:
    """Whether ``string`` is not allow-listed and reaches ``bits`` in some window."""
    allowed = reduce(or_, [F.regexp_like(string, F.lit(harmless)) for harmless in ALLOWED])
    return F.when(allowed, False).otherwise(peak_entropy(string, alphabet, bits) >= bits)


def not_reported(found: Column, base: Column) -> Column:
    """Matches without those that are ``REPORTED`` strings and lie in one of the ``base`` spans.

    In the order of their starts, a match lies in a span if the furthest end so far isn't before its own.
    """
    known = F.transform(base, lambda s: F.struct(s["start"].alias("start"), F.lit(False).alias("new"), s["end"].alias("end"),
                                                 F.lit("").alias("string")))
    new = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(True).alias("new"), m["end"].alias("end"),
                                                m["string"].alias("string")))
    reach = lambda rows: running(F.transform(rows, lambda r: F.when(r["new"], 0).otherwise(r["end"])), F.lit(0),
                                 lambda a, b: F.greatest(a, b))
    told = lambda rows: F.zip_with(rows, reach(rows), lambda r, end: F.struct(
        r["start"].alias("start"), r["end"].alias("end"), r["string"].alias("string"),
        (r["new"] & ~((end >= r["end"]) & F.regexp_like(r["string"], F.lit(REPORTED)))).alias("open")))
    return F.filter(bound(F.array_sort(F.concat(known, new)), told), lambda r: r["open"])


def entropy_spans(text: Column, base: Column) -> Column:
    """Spans of the candidate strings of every character class that look random, beyond the ``base`` spans."""
    found = []
    for alphabet, pattern, bits in CHARACTER_CLASSES:
        random = F.filter(not_reported(matches(text, pattern), base), lambda m: is_random(m["string"], alphabet, bits))
        found.append(F.when(F.regexp_like(text, F.lit(pattern)), as_spans(random, KINDS.index("entropy"))).otherwise(F.array().cast(SPAN)))
    return F.array_distinct(F.concat(*found))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base_spans`` (pattern matches) and ``secret_spans`` (these and the entropy ones).

    A span has start, kind (place in ``KINDS``) and end, in characters, sorted.
    Needs ``text``; columns named like the added ones are replaced. A NULL text
    counts as empty and has no spans. Repeated rows are scanned alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))
    assigned = F.zip_with(as_spans(matches(text, ASSIGNMENT), 0), values, lambda s, value: F.when(F.length(value) >= ASSIGNED_CHARS, s))
    base = F.concat(F.filter(assigned, lambda s: s.isNotNull()),
                    as_spans(matches(text, ACCESS_KEY), 1), as_spans(matches(text, HEX_STRING), 2))
    return (docs.withColumn("base_spans", F.array_sort(base))
                .withColumn("secret_spans", F.array_sort(F.concat("base_spans", entropy_spans(text, F.col("base_spans"))))))


def mask_secrets(found: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each stretch of text covered by ``secret_spans`` with ``mask``; a NULL text stays NULL."""
    spans, text = F.col("secret_spans"), F.col("text")
    # Pieces are read from blocks of the text, as finding a place in a text takes longer the later it is.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_BLOCK}}}"), F.lit(0))
    block = lambda place: F.floor(place / _TEXT_BLOCK).cast("int")
    piece = lambda blocks, a, b: F.substring(F.array_join(F.slice(blocks, block(a) + 1, block(b) - block(a) + 1), ""),
                                             a % _TEXT_BLOCK + 1, b - a)
    covered = F.concat(F.array(F.lit(0)), running(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda a, b: F.greatest(a, b)))
    kept = lambda blocks: F.zip_with(spans, F.slice(covered, 1, F.size(spans)), lambda s, done: F.when(
        s["start"] < done, "").otherwise(F.concat(piece(blocks, done, s["start"]), F.lit(mask))))
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    masked = F.concat(F.array_join(bound(blocks, kept), ""), rest)
    return found.withColumn("text", F.when(F.size(spans) == 0, text).otherwise(masked))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts per pattern."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(spans_text(F.col("base_spans")), 256).alias("base_sha256"),
                        spans_text(F.col("secret_spans")).alias("spans"))
