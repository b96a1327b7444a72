"""Fill-in-the-middle training texts: each document with its middle moved to the end.

A text is a run of units, a word of letters or one other character each. Two
cuts between units split it into prefix, middle and suffix. One regular
expression per row, with the two unit counts as possessive quantifiers, finds
all three parts in a single match, and the replacement puts them in their new
order. Possessive groups keep no way back, so texts of any length match in one
forward pass without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "[A-Za-z]++|[^A-Za-z]"
MARKS = ("<P>", "<S>", "<M>")   # open the prefix, suffix and middle

# Java replacements and patterns; groups are prefix, middle and suffix in a text, and in order of place in an output.
_ARRANGE = {"psm": "<P>$1<S>$3<M>$2", "spm": "<S>$3<P>$1<M>$2"}
_RESTORE = {"psm": ("(?s)^<P>(.*)<S>(.*)<M>(.*)$", "$1$3$2"), "spm": ("(?s)^<S>(.*)<P>(.*)<M>(.*)$", "$2$3$1")}


def _draws(key: Column, epoch: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the document and the epoch alone."""
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def transform(docs: DataFrame, key: str = "doc_id", text_col: str = "text", epoch: int = 1, plain_percent: int = 10,
              suffix_first_percent: int = 20) -> DataFrame:
    """Add ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, where the output is the text itself and both lengths are null.
    Plain are ``plain_percent`` of the documents, empty texts, and texts that
    contain a mark already. Cuts and form follow from the key and ``epoch``, so a
    rerun gives the same rows and another epoch other cuts. A null text counts as
    empty and a null key as an empty one; repeated rows are transformed alike; an
    empty table gives an empty one. Input columns with an added name are replaced.
    """
    cut_one, cut_two, plain, order = _draws(F.col(key), epoch)
    text = F.coalesce(F.col(text_col), F.lit(""))
    added = ["n", "form", "prefix_chars", "middle_chars", "output"]
    names = [c for c in docs.columns if c not in added]
    others = [F.col(c) for c in names]
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains(text, F.lit(mark))
    shape = (F.when((text == "") | marked | (plain % 100 >= 100 - plain_percent), "plain")
             .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    # The row's own columns travel in one struct, so that no name can clash with the working columns.
    step = docs.select(F.struct(F.lit(0), *others).alias("row"), text.alias("text"), shape.alias("form"), cut_one.alias("one"),
                       cut_two.alias("two"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"))
    one, two = (F.col(c) % (F.col("n") + 1) for c in ("one", "two"))
    first, second = F.least(one, two), F.greatest(one, two)
    pattern = F.concat(F.lit(f"(?s)^((?:{UNIT}){{"), first, F.lit(f"}}+)((?:{UNIT}){{"), second - first, F.lit("}+)(.*)$"))
    form = F.col("form")
    output = F.when(form == "plain", F.col("text"))
    for name, arranged in _ARRANGE.items():
        output = output.when(form == name, F.regexp_replace("text", pattern, F.lit(arranged)))
    step = step.select("row", "n", "form", output.alias("output"))
    # Marks occur once each, so their places give the lengths of the parts between them.
    place = {mark: F.instr("output", F.lit(mark)) for mark in MARKS}
    prefix = F.when(form == "psm", place["<S>"] - 4).when(form == "spm", place["<M>"] - place["<P>"] - 3)
    middle = F.when(form != "plain", F.length("output") - place["<M>"] - 2)
    return step.select(*[F.col("row")[c].alias(c) for c in names], "n", "form", prefix.cast("long").alias("prefix_chars"),
                       middle.cast("long").alias("middle_chars"), "output")


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    text = F.when(form == "plain", output)
    for name, (pattern, order) in _RESTORE.items():
        text = text.when(form == name, F.regexp_replace(output, F.lit(pattern), F.lit(order)))
    return text
