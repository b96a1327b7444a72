"""Toxicity as a weighted grammar over clauses.

A lexicon turns words into symbols: insults, threatening verbs, people spoken to
or about, negations, and verbs that report speech. Small machines read a
clause's symbols, one each for insults, threats, targets, negation and reported
speech; composed into one machine they tell which pattern the clause forms. A
clause weighs what its insult weighs, times what its pattern does. Both weights,
and the insults themselves, are learned from labelled documents.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.samples import bounded
from cellspark.llm.text import LETTERS, Words, byte_table, mix, words_of
from cellspark.session import ship_package

SAMPLE_DOCS = 20_000
STEM_BYTES = range(3, 13)
MIN_DOCS = 4
MIN_PLACES = 4
MIN_SHARE = 0.7
# Log-likelihood by which a stem must beat the overall share of toxic texts;
# among a million stems, chance alone hardly gets there.
MIN_EVIDENCE = 15.0

# Words of the closed classes, in English, German, French and Spanish.
TARGETS = ("you your yours yourself he him she her they them du dich dir ihr euch tu te toi vous "
           "usted ustedes vosotros").split()
THREATS = "kill hurt destroy beat burn shoot stab töten umbringen tuer frapper matar golpear".split()
NEGATIONS = "not never no nobody isn aren nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says wrote writes called quoted sagte schrieb nannte dit écrit dijo escribió llamó".split()

_CLAUSE_END = byte_table(b".!?;\n")
_CONTINUATION = ~byte_table(range(0x80, 0xC0))

# Each machine: (state, symbol) -> next state; a symbol without an arc keeps the state.
INSULT = {(0, "insult"): 1}
THREAT = {(0, "threat"): 1}
TARGET = {(0, "target"): 1}
# A negation holds for the next two words.
NEGATION = ({(s, "negation"): 1 for s in (0, 1, 2)} | {(1, x): 2 for x in ("other", "target", "report")}
            | {(2, x): 0 for x in ("other", "target", "report")}
            | {(s, x): 3 for s in (1, 2) for x in ("insult", "threat")})
REPORT = {(0, "report"): 1}
SYMBOLS = ("other", "insult", "threat", "target", "negation", "report")


def compose(*machines: dict) -> dict:
    """One machine that runs all of them: its states are tuples of theirs."""
    start = (0,) * len(machines)
    arcs, waiting, seen = {}, [start], {start}
    while waiting:
        state = waiting.pop()
        for symbol in SYMBOLS:
            following = tuple(m.get((s, symbol), s) for m, s in zip(machines, state))
            arcs[state, symbol] = following
            if following not in seen:
                seen.add(following)
                waiting.append(following)
    return arcs


GRAMMAR = compose(INSULT, THREAT, TARGET, NEGATION, REPORT)
# How toxic each pattern is before any label is seen, and for how many clauses that counts.
PRIOR = {"insult": 0.9, "targeted insult": 0.95, "threat": 0.9, "negated": 0.3, "reported": 0.3}
PRIOR_WEIGHT = 4


def pattern(symbols: list[str]) -> str | None:
    """The pattern that a clause's symbols form, or None if it is harmless."""
    state = (0,) * 5
    for symbol in symbols:
        state = GRAMMAR[state, symbol]
    insult, threat, target, negation, report = state
    if not insult and not (threat and target):
        return None
    if negation == 3:
        return "negated"
    if report:
        return "reported"
    return ("targeted insult" if target else "insult") if insult else "threat"


@dataclass
class Grammar:
    """Insult stems with their weights, and the weight of each clause pattern."""

    stems: dict[bytes, float]
    patterns: dict[str, float] = field(default_factory=lambda: dict(PRIOR))
    base: float = 0.01

    def __post_init__(self):
        self.classes = {w.encode(): s for s, words in (("target", TARGETS), ("threat", THREATS),
                                                       ("negation", NEGATIONS), ("report", REPORTS)) for w in words}
        self.lengths = sorted({len(s) for s in self.stems}, reverse=True)
        self.heads = np.zeros(1 << 16, bool)
        for word in [*self.stems, *(w.encode() for w in THREATS)]:
            self.heads[_head(np.frombuffer(word, np.uint8), np.zeros(1, np.int64))] = True

    def insult(self, word: bytes) -> float:
        """Weight of the longest insult stem that the word begins with, or 0."""
        return next((self.stems[word[:n]] for n in self.lengths if word[:n] in self.stems), 0.0)

    def clauses(self, words: Words) -> list[list[tuple[str, str, float]]]:
        """(text, pattern, insult weight) of the matched clauses of each text, however long they are."""
        found = [[] for _ in range(len(words.bounds) - 1)]
        long = np.flatnonzero(words.ends - words.starts >= 3)
        likely = long[self.heads[_head(words.data, words.starts[long])]]
        texts = np.searchsorted(words.bounds, likely, "right") - 1
        starts, ends, done = words.starts, words.ends, 0
        marks = np.flatnonzero(_CLAUSE_END[words.data])
        edges, clause = np.concatenate([[-1], marks, [len(words.data)]]), np.searchsorted(marks, starts[likely])
        firsts = np.maximum(words.bounds[texts], np.searchsorted(starts, edges[clause]))
        stops = np.minimum(words.bounds[texts + 1], np.searchsorted(starts, edges[clause + 1]))
        for at, text, first, stop in zip(likely.tolist(), texts.tolist(), firsts.tolist(), stops.tolist()):
            word = words.data[starts[at]:ends[at]].tobytes()
            if at < done or not self.insult(word) and self.classes.get(word) != "threat":
                continue
            done = stop
            own = [words.data[a:b].tobytes() for a, b in zip(starts[first:stop], ends[first:stop])]
            weights = [self.insult(w) for w in own]
            form = pattern(["insult" if x else self.classes.get(w, "other") for w, x in zip(own, weights)])
            if form:
                found[text].append((b" ".join(own).decode(errors="replace"), form, max(weights) or 1.0))
        return found

    def score(self, clauses: list[tuple[str, str, float]]) -> float:
        """Chance that at least one of the clauses makes the text toxic."""
        harmless = 1 - self.base
        for _, form, weight in clauses:
            harmless *= 1 - weight * self.patterns[form]
        return 1 - harmless


def _head(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 16-bit key of the three bytes at each start."""
    first, second, third = (data[starts + k].astype(np.int64) for k in range(3))
    return (first * 1021 + second * 31 + third * 7919) & 0xFFFF


def _stems(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, stem) pairs: text, stem hash, an example's start, and length."""
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    size, parts = words.ends - words.starts, []
    for n in STEM_BYTES:
        at = np.flatnonzero(size >= n)
        whole = (size[at] == n) | _CONTINUATION[words.data[np.minimum(words.starts[at] + n, len(words.data) - 1)]]
        at = at[whole]
        own = Words(words.data, words.starts[at], words.ends[at], words.bounds, words.sums)
        parts.append((owner[at], own.hashes(n), words.starts[at], np.full(len(at), n)))
    text, stem, start, length = (np.concatenate(x) for x in zip(*parts))
    _, first = np.unique(mix(stem + text.astype(np.uint64)), return_index=True)
    return text[first], stem[first], start[first], length[first]


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
          sample_docs: int = SAMPLE_DOCS) -> Grammar:
    """Learn insults and pattern weights from about ``sample_docs`` distinct labelled texts.

    Insults are word beginnings that occur nearly only in toxic texts, and there
    between different neighbours: the other words of copied or similar toxic
    texts keep theirs, and are not mistaken for insults. Rows without a text or a label are passed over; without labels, the
    grammar knows threats only.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col(label_col).isNotNull() & (F.length(text_col) > 0))
    sample = (bounded(known, sample_docs, id_col)
              .select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
              .dropDuplicates(["text"]))

    def count(batches):
        for batch in batches:
            toxic = np.array(batch["toxic"].to_pylist())
            for first, last, words in words_of(batch["text"], LETTERS):
                text, stem, _, _ = _stems(words)
                stems, inverse = np.unique(stem, return_inverse=True)
                hits = np.bincount(inverse, toxic[first:last][text], len(stems)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(stems.view(np.int64)), pa.array(hits),
                                                  pa.array(np.bincount(inverse, minlength=len(stems)))],
                                                 names=["stem", "toxic", "docs"])

    counts = (sample.mapInArrow(count, "stem long, toxic long, docs long").groupBy("stem")
              .agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
              .where((F.col("toxic") >= MIN_DOCS) & (F.col("toxic") >= F.col("docs") * MIN_SHARE)).collect())
    usual = sample.agg(F.avg("toxic")).first()[0] or 0.0
    shares = {r.stem: (r.toxic + 0.5) / (r.docs + 1) for r in counts if _evidence(r.toxic, r.docs, usual) > MIN_EVIDENCE}
    wanted = np.array(sorted(shares), np.int64)

    def place(batches):
        for batch in batches:
            for _, _, words in words_of(batch["text"], LETTERS):
                _, stem, start, length = _stems(words)
                own = np.flatnonzero(np.isin(stem.view(np.int64), wanted))
                hashes, at = words.hashes().view(np.int64), np.searchsorted(words.starts, start[own])
                yield pa.RecordBatch.from_arrays([
                    pa.array(stem[own].view(np.int64)),
                    pa.array(hashes[np.maximum(at - 1, 0)] ^ hashes[np.minimum(at + 1, len(hashes) - 1)]),
                    pa.array([words.data[a:a + n].tobytes() for a, n in zip(start[own], length[own])], pa.binary())],
                    names=["stem", "context", "spelling"])

    spelling, contexts = {}, defaultdict(set)
    toxic = sample.where("toxic = 1").select("text")
    for r in toxic.mapInArrow(place, "stem long, context long, spelling binary").collect() if shares else []:
        spelling[r.stem] = bytes(r.spelling)
        contexts[r.stem].add(r.context)
    grammar = Grammar(_select(contexts, spelling, shares))
    return _weigh(grammar, sample)


def _evidence(toxic: int, docs: int, usual: float) -> float:
    """Log-likelihood ratio of a stem's own share of toxic texts against the usual one."""
    clean = docs - toxic
    return (toxic * np.log(toxic / docs / usual)
            + (clean * np.log(clean / docs / (1 - usual)) if clean and usual < 1 else 0.0))


def _select(contexts: dict, spelling: dict, shares: dict) -> dict[bytes, float]:
    """Stems seen in enough different places; of nested ones, the longest that lose next to nothing."""
    places = {spelling[s]: len(own) for s, own in contexts.items() if len(own) >= MIN_PLACES}
    chances = {spelling[s]: shares[s] for s in contexts}
    stems = {}
    for stem in sorted(places, key=len):
        if any(stem[:n] in stems for n in STEM_BYTES if n < len(stem)):
            continue
        longer = [x for x in places if x.startswith(stem) and places[x] >= 0.97 * places[stem]]
        stem = max(longer, key=len)
        stems[stem] = chances[stem] ** 5
    return stems


def _weigh(grammar: Grammar, sample: DataFrame) -> Grammar:
    """Set pattern weights from texts whose clauses all form one pattern, and the rate of the rest."""
    def forms(batches):
        for batch in batches:
            found = [c for _, _, words in words_of(batch["text"], LETTERS) for c in grammar.clauses(words)]
            kinds = [{form for _, form, _ in clauses} for clauses in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(iter(k)) if len(k) == 1 else "none" if not k else "mixed" for k in kinds]),
                 batch["toxic"]], names=["form", "toxic"])

    seen = {r.form: (r.toxic, r.docs) for r in sample.mapInArrow(forms, "form string, toxic int").groupBy("form")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs")).collect()}
    for form, prior in PRIOR.items():
        toxic, docs = seen.get(form, (0, 0))
        grammar.patterns[form] = (toxic + prior * PRIOR_WEIGHT) / (docs + PRIOR_WEIGHT)
    toxic, docs = seen.get("none", (0, 0))
    grammar.base = min(0.4, (toxic + 0.5) / (docs + 50))
    return grammar


def score(docs: DataFrame, grammar: Grammar, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and the matched ``clauses`` to every row.

    The whole text counts. Null and empty texts have no clauses and get the
    lowest score. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("score", "predicted", "clauses")
    clause = pa.list_(pa.struct([("text", pa.string()), ("pattern", pa.string()), ("weight", pa.float64())]))
    schema = kept.selectExpr("*", "0D AS score", "0 AS predicted",
                             "array(named_struct('text', '', 'pattern', '', 'weight', 0D)) AS clauses").schema

    def run(batches):
        for batch in batches:
            found = [c for _, _, words in words_of(batch[text_col], LETTERS) for c in grammar.clauses(words)]
            scores = np.array([grammar.score(c) for c in found], np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                 pa.array([[dict(zip(("text", "pattern", "weight"), c)) for c in own] for own in found], clause)],
                names=[*batch.schema.names, "score", "predicted", "clauses"])

    return kept.mapInArrow(run, schema)
