"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window; the highest response
of each filter feeds a softmax over the languages.  The network is trained in
numpy on a bounded sample of labelled texts.  A text is judged by all of its
windows: their mean log-probabilities decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.sampling import labelled_sample

#: Filters of each width, in bytes.
WIDTHS = {2: 8, 3: 12, 4: 12}
WIDEST = max(WIDTHS)
EMBEDDING = 8
#: Places of a filter in a window, a power of two.
PLACES = 256
WINDOW = PLACES + WIDEST - 1
#: Windows in one matrix product.
BATCH = 64


class ByteNetwork:
    """Embedding, filters with max pooling, softmax."""

    def __init__(self, languages: list[str], seed: int = 5):
        draw = np.random.default_rng(seed)
        widths = np.repeat(list(WIDTHS), list(WIDTHS.values()))
        #: All filters have the widest shape; the bytes beyond their own width weigh nothing.
        self.used = (np.arange(WIDEST * EMBEDDING)[:, None] < widths * EMBEDDING).astype(np.float32)
        filters = draw.normal(0, 1, self.used.shape) * self.used / np.sqrt(widths * EMBEDDING)
        output = draw.normal(0, len(widths) ** -0.5, (len(widths), len(languages)))
        parts = (draw.normal(0, 1, (256, EMBEDDING)), filters, output, np.zeros(len(languages)))
        self.languages = languages
        self.weights = [part.astype(np.float32) for part in parts]

    @staticmethod
    def windows(text: bytes) -> np.ndarray:
        """All bytes of a text in rows of ``WINDOW``; the last row is filled up with spaces."""
        rows = max(1, -(-len(text) // WINDOW))
        return np.frombuffer(text.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)

    def _inputs(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes under a filter, for each of its places."""
        embedded = self.weights[0][windows]
        shape = (len(windows), PLACES, WIDEST * EMBEDDING)
        return np.lib.stride_tricks.as_strided(embedded, shape, embedded.strides)

    def _softmax(self, highest: np.ndarray) -> np.ndarray:
        scores = np.maximum(highest, 0) @ self.weights[2] + self.weights[3]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        found = []
        for start in range(0, len(windows), BATCH):
            inputs = self._inputs(windows[start : start + BATCH])
            response = (inputs.reshape(-1, inputs.shape[2]) @ self.weights[1]).reshape(*inputs.shape[:2], -1)
            while response.shape[1] > 1:
                half = response.shape[1] // 2
                response = np.maximum(response[:, :half], response[:, half:])
            found.append(response[:, 0])
        return self._softmax(np.concatenate(found))

    def _gradients(self, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        table, filters, output, _ = self.weights
        inputs = self._inputs(windows)
        response = inputs @ filters
        places, highest = response.argmax(axis=1), response.max(axis=1)
        error = np.exp(self._softmax(highest))
        error[np.arange(len(windows)), wanted] -= 1
        error /= len(windows)
        back = (error @ output.T) * (highest > 0)
        # Only the place of a filter's highest response passes the error on.
        rows = np.arange(len(windows))[:, None]
        by_filter = np.einsum("nfi,nf->if", inputs[rows, places], back) * self.used
        to_bytes = (back[:, :, None] * filters.T).reshape(-1, EMBEDDING)
        under = windows[rows[:, :, None], places[:, :, None] + np.arange(WIDEST)].ravel()
        embedding = np.stack([np.bincount(under, column, 256) for column in to_bytes.T], axis=1)
        return [embedding, by_filter, np.maximum(highest, 0).T @ error, error.sum(axis=0)]

    def train(self, windows: np.ndarray, wanted: np.ndarray, order: np.ndarray, steps: int, rate: float = 0.01) -> ByteNetwork:
        """Learns from the windows that ``order`` lists, drawn at random."""
        draw = np.random.default_rng(6)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            some = order[draw.integers(0, len(order), 128)]
            for w, g, a, b in zip(self.weights, self._gradients(windows[some], wanted[some]), first, second):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= rate * (1 - step / (steps + 1)) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
        return self


def fit_language(rows: DataFrame, per_language: int = 400, texts: int = 20_000) -> ByteNetwork | None:
    """A network for the ``lang`` values of ``rows``; None without labelled text.

    It learns every language, from the whole of about ``per_language`` texts of each, or
    fewer where that would make more than ``texts``.
    """
    labelled = rows.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
    sample = labelled_sample(labelled, "lang", per_language, texts).select("lang", "text").toLocalIterator()
    sample = [(row.lang, ByteNetwork.windows(bytes(row.text))) for row in sample if row.text]
    if not sample:
        return None
    names = sorted({lang for lang, _ in sample})
    place = {lang: k for k, lang in enumerate(names)}
    wanted = np.repeat([place[lang] for lang, _ in sample], [len(w) for _, w in sample])
    windows = np.concatenate([w for _, w in sample])
    # Languages weigh the same, however many texts they have.
    draw = np.random.default_rng(7)
    size = 4 * WINDOW
    even = np.concatenate([draw.choice(np.flatnonzero(wanted == k), size) for k in range(len(names))])
    return ByteNetwork(names).train(windows, wanted, even, steps=max(600, 3 * len(names)))


def predict_language(documents: DataFrame, network: ByteNetwork | None, columns: dict[str, Column]) -> DataFrame:
    """``columns``, then ``lang_pred`` and ``score``, from the whole of every ``text``.

    NULL texts and texts without a letter are ``und`` with a score of 0, as are all
    texts if there is no network.  The score is the language's probability.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text"):
                text = text.as_py()
                if text is None or network is None:
                    names.append("und")
                    scores.append(0.0)
                    continue
                total, rows = np.zeros(len(network.languages)), 0
                for start in range(0, max(1, len(text)), BATCH * WINDOW):
                    logs = network.log_probabilities(network.windows(text[start : start + BATCH * WINDOW]))
                    total += logs.sum(axis=0)
                    rows += len(logs)
                odds = np.exp((total - total.max()) / rows)
                names.append(network.languages[int(odds.argmax())])
                scores.append(float(odds.max() / odds.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["row", "lang_pred", "score"],
            )

    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    rows = documents.select(F.struct(*(c.alias(name) for name, c in columns.items())).alias("row"), text.alias("text"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(predict, schema).select("row.*", "lang_pred", "score")
