"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows; each
filter keeps its strongest response in a window, and a softmax layer turns those
into language probabilities. Since the input is one byte out of 256 at each
place, a filter is a sum of table rows; for prediction, the rows of two
neighbouring bytes are added up beforehand. The network is trained in numpy on a
bounded sample of labelled windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.samples import bounded
from cellspark.llm.text import text_buffer
from cellspark.session import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_DOCS = 6000
WINDOWS_PER_DOC = 4
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")


def windows(data: np.ndarray, length: int = WINDOW) -> np.ndarray:
    """A text's bytes as rows of ``length``; the last row is filled up with spaces."""
    rows = max(1, -(-len(data) // length))
    out = np.full(rows * length, 0x20, np.uint8)
    out[:len(data)] = data
    return out.reshape(rows, length)


class ByteNetwork:
    """Multi-width byte filters, max pooling over a window, and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)
        self.pairs = None

    def _pool(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        best, places = [], []
        for table in self.filters:
            width = len(table)
            span = x.shape[1] - width + 1
            response = table[0][x[:, :span]]
            for k in range(1, width):
                response += table[k][x[:, k:k + span]]
            place = response.argmax(1)
            places.append(place)
            best.append(np.take_along_axis(response, place[:, None], 1)[:, 0])
        return np.concatenate(best, 1), places

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01,
            seed: int = 7) -> ByteNetwork:
        """Minimise cross-entropy with Adam over shuffled mini-batches."""
        random = np.random.default_rng(seed)
        weights = [*self.filters, self.dense, self.bias]
        first = [np.zeros_like(w) for w in weights]
        second = [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(x))
            for at in range(0, len(x), batch):
                rows = order[at:at + batch]
                pooled, places = self._pool(x[rows])
                active = np.maximum(pooled, 0)
                error = _softmax(active @ self.dense + self.bias)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.dense.T) * (pooled > 0)
                gradients = []
                for i, table in enumerate(self.filters):
                    gradient = np.zeros_like(table)
                    own = back[:, i * FILTERS:(i + 1) * FILTERS]
                    for k in range(len(table)):
                        seen = np.take_along_axis(x[rows], places[i] + k, 1)
                        np.add.at(gradient[k], (seen, np.arange(FILTERS)), own)
                    gradients.append(gradient)
                gradients += [active.T @ error, error.sum(0)]
                step += 1
                for w, g, a, b in zip(weights, gradients, first, second):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
        self.pairs = [(t[0][:, None] + t[1][None]).reshape(-1, FILTERS) for t in self.filters]
        self.tails = [(t[2][:, None] + t[3][None]).reshape(-1, FILTERS) if len(t) == 4 else t[2] if len(t) == 3
                      else None for t in self.filters]
        return self

    def log_probabilities(self, x: np.ndarray, batch: int = 32) -> np.ndarray:
        """Log-probability of each language for each window."""
        out = np.empty((len(x), len(self.languages)), np.float32)
        for at in range(0, len(x), batch):
            rows = x[at:at + batch].astype(np.int32)
            two, pooled = (rows[:, :-1] << 8) | rows[:, 1:], []
            for table, head, tail in zip(self.filters, self.pairs, self.tails):
                span = x.shape[1] - len(table) + 1
                response = head.take(two[:, :span], 0)
                if tail is not None:
                    response += tail.take((two if len(table) == 4 else rows)[:, 2:2 + span], 0)
                pooled.append(response.max(1))
            chance = _softmax(np.maximum(np.concatenate(pooled, 1), 0) @ self.dense + self.bias)
            out[at:at + batch] = np.log(np.maximum(chance, 1e-6))
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sample_docs: int = SAMPLE_DOCS) -> ByteNetwork | None:
    """Fit a network on about ``sample_docs`` labelled texts, from up to four windows spread over each.

    Rows without a text or a language are passed over; None if no row is left.
    """
    ship_package(labelled.sparkSession)
    rows = bounded(labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)), sample_docs, id_col)

    def cut(batches):
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for lang, a, b in zip(batch["lang"].to_pylist(), offsets[:-1], offsets[1:]):
                own = windows(data[a:b])
                own = own[np.unique(np.linspace(0, len(own) - 1, WINDOWS_PER_DOC).astype(int))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(own)), pa.array([w.tobytes() for w in own], pa.binary())],
                    names=["lang", "bytes"])

    sample = (rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
              .mapInArrow(cut, "lang string, bytes binary").orderBy("lang", "bytes").collect())
    if not sample:
        return None
    languages = sorted({r.lang for r in sample})
    x = np.frombuffer(b"".join(r.bytes for r in sample), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork(languages).fit(x, np.array([languages.index(r.lang) for r in sample]))


def identify(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, to every row.

    All windows of the whole text count, each with its log-probabilities. A text
    that is null or has no letter is ``und`` with score 0, and so is every text
    if there is no network. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("lang_pred", "score")
    model = docs.sparkSession.sparkContext.broadcast(network)

    def label(data: np.ndarray) -> tuple[str, float]:
        if model.value is None or not _LETTER.search(data.tobytes().decode()):
            return UNDETERMINED, 0.0
        total = np.zeros(len(model.value.languages))
        own = windows(data)
        for at in range(0, len(own), 4096):
            total += model.value.log_probabilities(own[at:at + 4096]).sum(0)
        chance = _softmax(total[None] / len(own))[0]
        return model.value.languages[int(chance.argmax())], float(chance.max())

    def run(batches):
        for batch in batches:
            data, offsets = text_buffer(batch[text_col])
            labels = [label(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in labels], pa.string()),
                 pa.array([y for _, y in labels], pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, kept.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema)
