"""Secrets in texts: known forms by pattern, unknown ones by the entropy of sliding windows.

Everything is a SQL expression. Places are code points; an end is exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Assignments of a value to a telling name, access key ids, and long hexadecimal strings.
ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
MIN_VALUE = 6
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
PIECE = 1000      # characters of a long string that are looked at in one go
BLOCK = 300       # matches whose places are worked out in one go
# Bits per character that some window must reach, by the characters a string has:
# (pattern, bits). The first class that matches counts; none means no secret. About
# one in a hundred random keys of the window's length stays below the limit of its
# class. Words joined by marks get close to random keys in one case, hence the last.
CLASSES = (
    (r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]+$", 2.9),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.6),
    (r"^(?=.*[0-9].*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+$", 3.4),
    (r"^(?=.*[0-9].*[0-9])(?=.*[A-Za-z])", 3.7),
)
MARKS = r"[^A-Za-z0-9]"
# What looks random and is no secret: UUIDs, dates, keys from manuals, placeholders, plain
# parts of paths. Only these characters are passed over, not what is joined to them.
ALLOWED = "|".join((
    r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])",
    r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{30}EXAMPLEKEY",
    r"(?i:example|placeholder|xxxx|0123456789)",
    # possessive, so that a path of any length takes one pass and no recursion
    r"/(?:[A-Za-z]++/){2,}+",
))


def matches(text: Column, pattern: str) -> Column:
    """All non-overlapping matches as array<struct<start, end, value>>.

    The lengths of the matches and of the text between them give the places.
    Matches are added up in blocks, since every addition copies what it adds to.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)),
                       lambda v, g: F.struct(v.alias("value"), g.alias("gap")))

    def add_block(whole: Column, state: Column, first: Column) -> Column:
        block = F.aggregate(F.slice(whole, first, BLOCK), F.struct(state["at"].alias("at"), F.slice(state["out"], 1, 0).alias("out")), add)
        return F.struct(block["at"].alias("at"), F.concat(state["out"], block["out"]).alias("out"))

    def places(whole: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK)), start, lambda s, first: add_block(whole, s, first),
                           lambda s: s["out"])

    # the one-element array gives the pairs a name, so that they are made once
    return (F.when(text.rlike(pattern), F.get(F.transform(F.array(pairs), places), F.lit(0)))
            .otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>")))


def _blank(text: Column, pattern: str, chosen=lambda value: F.lit(True)) -> Column:
    """The text with spaces in place of the chosen matches, so that all places stay."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.concat(gap, F.when(value.isNull(), "").when(
                           chosen(value), F.repeat(F.lit(" "), F.length(value))).otherwise(value)))
    return F.when(text.rlike(pattern), F.array_join(parts, "")).otherwise(text)


def _long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, ASSIGNMENT, 2)) >= MIN_VALUE


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of a string.

    A long string is cut into overlapping pieces that hold every window, because a
    character is found by counting from the start.
    """
    step = PIECE - window + 1
    pieces = F.transform(F.sequence(F.lit(0), F.greatest(F.length(value) - window, F.lit(0)), F.lit(step)),
                         lambda at: F.substring(value, at + 1, F.lit(PIECE)))
    return F.when(F.length(value) <= PIECE, _piece_entropy(value, window)).otherwise(
        F.array_max(F.transform(pieces, lambda piece: _piece_entropy(piece, window))))


def _piece_entropy(value: Column, window: int) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of a string.

    The entropy of a window is log2(window) - s / window, where s sums
    n * log2(n) over the counts n of its characters. A step to the right changes
    two counts only, so s follows from its last value. A string shorter than the
    window has no entropy of its own: 0.
    """
    grown = [(n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0.0) for n in range(window)]

    def growth(character: Column, rest: Column) -> Column:
        """What one more of the character adds to the sum over the rest of the window."""
        return F.get(F.lit(grown), F.length(rest) - F.length(F.replace(rest, character, F.lit(""))))

    def step(state: Column, i: Column) -> Column:
        rest = F.substring(value, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        leaving = F.when(i > window, growth(F.substring(value, i - window, F.lit(1)), rest)).otherwise(0.0)
        return F.struct((state["s"] + growth(F.substring(value, i, F.lit(1)), rest) - leaving).alias("s"),
                        F.when(i > window, F.least(state["least"], state["s"])).otherwise(state["least"]).alias("least"))

    start = F.struct(F.lit(0.0).alias("s"), F.lit(math.inf).alias("least"))
    return F.when(F.length(value) >= window, F.aggregate(
        F.sequence(F.lit(1), F.length(value)), start, step,
        lambda state: math.log2(window) - F.least(state["least"], state["s"]) / window)).otherwise(0.0)


def _random(value: Column) -> Column:
    bits = F.lit(None).cast("double")
    for pattern, least in reversed(CLASSES):
        bits = F.when(value.rlike(pattern), least).otherwise(bits)
    # Entropy comes last: most candidates are long words, which have no class.
    return F.when(bits.isNull(), False).otherwise(highest_entropy(value) >= bits)


def looks_secret(value: Column) -> Column:
    """Whether a string, or a part of it between marks, reaches the entropy of its character class."""
    parts = F.filter(F.split(value, MARKS), lambda part: F.length(part) >= WINDOW)
    return _random(value) | F.when(value.rlike(MARKS), F.exists(parts, _random)).otherwise(False)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: array<struct<start, kind, end>>, by start and then in the order of ``KINDS``.

    Kinds 0 to 2 are matches of the known patterns, each searched for on its own.
    Kind 3 are strings that look random in what the known ones and the allow-list
    leave of the text. Null and empty texts have no secrets. A column named ``secrets`` is
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(matches(text, ASSIGNMENT), lambda m: _long_value(m["value"]))

    def of_kind(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"),
                                                     m["end"].alias("end")))

    known = F.concat(of_kind(assigned, 0), of_kind(matches(text, ACCESS_KEY), 1),
                     of_kind(matches(text, HEXADECIMAL), 2))
    step = docs.drop("secrets").withColumn("_known", known).withColumn("_rest", F.when(text.rlike(CANDIDATE), text))
    for pattern, chosen in ((ASSIGNMENT, _long_value), (ACCESS_KEY, None), (HEXADECIMAL, None), (ALLOWED, None)):
        step = step.withColumn("_rest", _blank(F.col("_rest"), pattern, *[chosen] * (chosen is not None)))
    fresh = F.filter(matches(F.coalesce("_rest", F.lit("")), CANDIDATE), lambda m: looks_secret(m["value"]))
    return (step.withColumn("_random", fresh)
            .withColumn("secrets", F.array_sort(F.concat("_known", of_kind(F.col("_random"), 3))))
            .drop("_known", "_rest", "_random"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask(docs: DataFrame, text_col: str = "text", by: str = "[secret]") -> DataFrame:
    """Replace every secret in the text column; overlapping ones together. A null text stays null."""
    found = find_secrets(docs.withColumnRenamed("secrets", "_own") if "secrets" in docs.columns else docs, text_col)
    text = F.col(text_col)
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.concat(state["out"], before, F.when(span["start"] >= state["at"], by).otherwise("")).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    masked = F.aggregate("secrets", start, add, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    out = found.withColumn(text_col, F.when(F.size("secrets") > 0, masked).otherwise(text)).drop("secrets")
    return out.withColumnRenamed("_own", "secrets").select(*docs.columns)
