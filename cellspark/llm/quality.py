"""Document quality by weak supervision: rules vote, and their accuracies are learned.

No rule decides alone. Each one votes that a document is good or bad, or
abstains; expectation-maximisation finds how often each rule is right from how
the rules agree over the whole corpus, and a document is kept if it is probably
good given all its votes. Everything runs as SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellspark.session import shared_dir

SPACES = " \t\n\x0b\f\r"
SPLIT_SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!\"'()+,-./:;=?@[\\]^_`{}~"
MIN_WORDS = 50
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Rule: (measure, good up to, bad from). Between the two, the rule abstains.
SHARES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.2),
    "symbol_words": ("n_symbol_words / n_words", 0.02, 0.2),
    "punctuation": ("n_marks / word_chars", 0.06, 0.11),
    "repeats": ("n_repeat_words / n_words", 0.15, 0.4),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.1, 0.3),
    "word_length": ("abs(word_chars / n_words - 5.5)", 2.5, 5.0),
    "digits": ("n_digits / word_chars", 0.05, 0.2),
    "capitals": ("n_capitals / word_chars", 0.1, 0.3),
    "sentences": ("abs(ln((n_stops + 0.5) / n_words) + 2.3)", 1.3, 2.5),
}


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, line and repetition counts of each whole text.

    ``n_repeat_words`` counts words that lie in a run of three words found at
    least twice in the text. To find those, the runs' hashes are sorted together
    with their places, which share a long: as many low bits as the text's length
    needs hold the place. A null or empty text has 0 everywhere.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPLIT_SPACES))
    step = docs.select(
        "*", words.alias("_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"), lines.alias("_lines"), _count(text, "0123456789").alias("n_digits"),
        _count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"), _count(text, ".!?").alias("n_stops"),
        _count(text, MARKS).alias("n_marks"))
    step = step.select(
        *[c for c in step.columns if c not in ("_words", "_lines")],
        F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: F.contains(F.lit(SYMBOLS), F.right(w, F.lit(1))))).cast("long")
        .alias("n_symbol_words"),
        F.expr("shiftleft(1L, int(ceil(log2(size(_words) + 1))))").alias("_room"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    step = step.select(
        *[c for c in step.columns if c not in ("_hashes", "_room")], "_room",
        F.sort_array(F.expr("""transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)), (h, i) ->
            (xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2)) & -_room) | i)""")).alias("_runs"))
    step = step.select(
        *[c for c in step.columns if c not in ("_runs", "_room")],
        F.sort_array(F.expr("""transform(filter(_runs, (r, i) ->
            coalesce((r & -_room) = (get(_runs, i - 1) & -_room), false)
            OR coalesce((r & -_room) = (get(_runs, i + 1) & -_room), false)), r -> r & (_room - 1))""")).alias("_at"))
    covered = F.expr("""aggregate(_at, named_struct('n', 0L, 'end', 0L),
        (s, a) -> named_struct('n', s.n + a + 3 - greatest(a, s.end), 'end', a + 3), s -> s.n)""")
    return step.select(*[c for c in step.columns if c != "_at"], covered.alias("n_repeat_words"))


def votes() -> dict[str, Column]:
    """Each rule's vote over the columns of ``text_statistics``: 1 good, 0 bad, -1 abstains."""
    return {rule: F.when(F.col("n_words") == 0, -1).when(F.expr(measure) <= good, 1)
            .when(F.expr(measure) >= bad, 0).otherwise(-1)
            for rule, (measure, good, bad) in SHARES.items()}


def fit_label_model(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict]]:
    """Expectation-maximisation over distinct vote patterns and their counts.

    Returns the share of good documents and, for each rule, the log-odds that
    each of its votes adds. Rules start out right in 80 of 100 cases, which also
    tells which of the two classes is the good one.
    """
    if not patterns:
        return 0.5, []
    rules = len(patterns[0][0])
    share, chance = 0.7, [{0: (0.8, 0.2), 1: (0.2, 0.8)} for _ in range(rules)]
    for _ in range(rounds):
        total, right = [1.0, 1.0], [{0: [1.6, 0.4], 1: [0.4, 1.6]} for _ in range(rules)]
        for pattern, count in patterns:
            odds = math.log(share / (1 - share)) + sum(math.log(chance[r][v][1] / chance[r][v][0])
                                                       for r, v in enumerate(pattern) if v >= 0)
            good = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            for y, weight in ((0, count * (1 - good)), (1, count * good)):
                total[y] += weight
                for r, v in enumerate(pattern):
                    if v >= 0:
                        right[r][v][y] += weight
        share = total[1] / sum(total)
        for r in range(rules):
            for y in (0, 1):
                votes_of = right[r][0][y] + right[r][1][y]
                for v in (0, 1):
                    old = list(chance[r][v])
                    old[y] = right[r][v][y] / votes_of
                    chance[r][v] = tuple(old)
    return share, [{v: math.log(c[v][1] / c[v][0]) for v in (0, 1)} for c in chance]


def judge(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Statistics, ``base_failed``, each document's ``quality`` (0 to 1) and whether it is ``kept``.

    The text itself is not returned. Documents of fewer than 50 words, or with
    more than half of their words in repeated runs, fail outright; the others are
    kept from a quality of ``threshold``. Null and empty texts fail. Repeated rows
    are judged alike; an empty table gives an empty one. Other columns stay unless
    a new one takes their name.
    """
    rules = votes()
    new = [*STATISTICS, "n_lines", "n_digits", "n_capitals", "n_stops", "n_marks", "n_symbol_words",
           "base_failed", "quality", "kept", *rules]
    kept = [c for c in docs.columns if c not in new or c == text_col]
    shared_dir(docs.sparkSession)
    # Both the model and the result need the statistics, so they are stored once.
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    measured = (text_statistics(docs.select(*kept), text_col).drop(text_col)
                .withColumns({"base_failed": failed, **rules}).checkpoint())
    # The rules judge what passed, so that is what they learn from. There are at most 3 votes a rule.
    patterns = measured.where("NOT base_failed").groupBy(*rules).count()
    counts = [(tuple(row[:-1]), row[-1]) for row in patterns.collect()]
    share, odds = fit_label_model(sorted(counts))
    total = F.lit(math.log(share / (1 - share)))
    for rule, own in zip(rules, odds):
        total = total + F.when(F.col(rule) == 1, own[1]).when(F.col(rule) == 0, own[0]).otherwise(0.0)
    return (measured.withColumn("quality", 1 / (1 + F.exp(-total)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
