"""Language identification with a small convolutional network over bytes.

A text is read in windows of fixed length.  Filters of several widths slide over the bytes of a window, each filter keeps
its largest response, and a softmax layer turns these into the probability of each language.  The input is one byte of
256, so a filter is a table of weights for each byte and position, and only the bytes at its largest response get a
gradient.  A network starts from a few windows of each language; then the tasks learn from all windows of every labelled
text, and their weights are averaged.  Prediction runs over all windows of every text, too.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import flat_bytes, release_memory, small_batches, with_columns

UNKNOWN = "und"
WINDOW = 128
SPACE = 32


@dataclass
class ByteNetwork:
    """Filters (one table a width: position, byte, filter) and the output layer."""

    languages: list[str]
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    seed: int = 1
    tables: list[np.ndarray] = field(init=False)
    output: np.ndarray = field(init=False)
    squares: list[np.ndarray] = field(init=False)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.tables = [rng.normal(0, 0.3, (w, 256, self.filters)).astype(np.float32) for w in self.widths]
        self.output = rng.normal(0, 0.1, (self.filters * len(self.widths) + 1, len(self.languages))).astype(np.float32)
        self.squares = [np.full_like(t, 1e-3) for t in [*self.tables, self.output]]

    def responses(self, windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Of each filter at each position: windows x positions x filters."""
        size = windows.shape[1] - len(table) + 1
        found = table[0].take(windows[:, :size], axis=0)
        for j in range(1, len(table)):
            found += table[j].take(windows[:, j : j + size], axis=0)
        return found

    def largest(self, windows: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each filter, where it responds most and how much; numpy finds the place faster than the largest value."""
        found = self.responses(windows, table)
        places = found.argmax(axis=1)
        return places, np.take_along_axis(found, places[:, None], 1)[:, 0]

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([*(self.largest(windows, t)[1] for t in self.tables), np.ones((len(windows), 1), np.float32)], axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.pooled(windows) @ self.output)

    def fit(self, windows: np.ndarray, labels: np.ndarray, shares: np.ndarray | None = None, epochs: int = 4, batch: int = 64, rate: float = 0.05) -> None:
        """Stochastic gradient descent with a step size for each weight (Adagrad), which later calls go on with.

        ``shares`` say how much each window counts.
        """
        rng = np.random.default_rng(self.seed)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for rows in np.split(order, range(batch, len(order), batch)):
                part = windows[rows]
                places, largest = zip(*(self.largest(part, table) for table in self.tables))
                features = np.concatenate([*largest, np.ones((len(rows), 1), np.float32)], axis=1)
                error = softmax(features @ self.output)
                error[np.arange(len(rows)), labels[rows]] -= 1
                if shares is not None:
                    error *= shares[rows, None]
                error /= len(rows)
                back = (error @ self.output.T)[:, :-1]
                steps = [np.zeros_like(t) for t in self.tables]
                for k, (step, place) in enumerate(zip(steps, places)):
                    own = back[:, k * self.filters : (k + 1) * self.filters]
                    for j in range(len(step)):
                        np.add.at(step[j], (np.take_along_axis(part, place + j, 1), np.arange(self.filters)), own)
                steps.append(features.T @ error)
                for weights, step, square in zip([*self.tables, self.output], steps, self.squares):
                    square += step * step
                    weights -= rate * step / np.sqrt(square)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, padded with spaces; the text of each and how many of its bytes are text."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    owners = np.repeat(np.arange(len(lengths)), counts)
    starts = (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    filled = np.minimum(lengths[owners] - starts, WINDOW)
    padded = np.concatenate((data, np.full(WINDOW, SPACE, np.uint8)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[offsets[owners] + starts].copy()
    windows[np.arange(WINDOW) >= filled[:, None]] = SPACE
    return windows, owners, filled


def train(labelled: DataFrame) -> ByteNetwork | None:
    """A network that has learned from every window of all ``labelled`` texts (doc_id, text, lang).

    Rows without a language or a letter are left out; without any rows there is no network.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    network = first_network(usable)
    return network and learn_all(network, usable)


def first_network(usable: DataFrame, rows_per_language: int = 1500, windows_per_text: int = 4) -> ByteNetwork | None:
    """Where the tasks of ``learn_all`` start from: filters that differ from task to task could not be averaged.

    It is fitted to up to ``rows_per_language`` texts, chosen by a hash of doc_id, with ``windows_per_text`` windows from
    all over each.
    """
    room = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    cuts = [F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(i)), room).cast("int") + 1, F.lit(WINDOW)) for i in range(windows_per_text)]
    pieces = usable.select("lang", F.xxhash64("doc_id", F.lit("sample")).alias("place"), F.array(*[F.lower(c) for c in cuts]).alias("pieces"))
    pieces = pieces.selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY place, pieces) AS n").where(F.col("n") <= rows_per_language)
    sample = sorted((r.lang, r.place, piece) for r in pieces.select("lang", "place", "pieces").collect() for piece in r.pieces)
    if not sample:
        return None
    network = ByteNetwork(sorted({lang for lang, _, _ in sample}))
    windows, owners, _ = windows_of(*flat_bytes(pa.array([text for _, _, text in sample])))
    first = np.concatenate(([True], owners[1:] != owners[:-1]))
    labels = np.array([network.languages.index(lang) for lang, _, _ in sample])
    network.fit(windows[first], labels[owners[first]])
    return network


def learn_all(network: ByteNetwork, usable: DataFrame) -> ByteNetwork:
    """``network`` after each task went on with all windows of its texts; a task's weights count by its bytes."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, learned, languages = copy.deepcopy(network), 0, pa.array(network.languages)
        for batch in small_batches(batches):
            labels = pc.index_in(batch.column("lang"), languages).to_numpy(zero_copy_only=False)
            windows, owners, filled = windows_of(*flat_bytes(pc.utf8_lower(batch.column("text"))))
            own.fit(windows, labels[owners], (filled / WINDOW).astype(np.float32), epochs=1)
            learned += int(filled.sum())
        if learned:
            weights = np.concatenate([w.ravel() for w in (*own.tables, own.output)])
            yield pa.RecordBatch.from_pydict({"bytes": [learned], "weights": [weights.tobytes()]})
        release_memory()

    found = usable.select("lang", "text").mapInArrow(learn, "bytes long, weights binary").collect()
    mean = np.average([np.frombuffer(r.weights, np.float32) for r in found], axis=0, weights=[r.bytes for r in found]).astype(np.float32)
    result, at = copy.deepcopy(network), 0
    for weights in (*result.tables, result.output):
        weights[...] = mean[at : at + weights.size].reshape(weights.shape)
        at += weights.size
    return result


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's mean probability over all windows, weighted by their bytes.

    A null text, a text without a letter, and any text without a network get ``und`` and score 0.  Columns named like the
    new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pc.fill_null(batch.column("text"), "")
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if network and letters.any():
                data, offsets = flat_bytes(pc.utf8_lower(texts))
                means = mean_probabilities(network, data, offsets)
                names[letters] = np.array(network.languages, object)[means.argmax(axis=1)][letters]
                scores[letters] = np.clip(means.max(axis=1), 0, 1)[letters]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"])
        release_memory()

    return docs.mapInArrow(label, with_columns(docs, "lang_pred string, score double"))


def least_score(judged: DataFrame, languages: int) -> float:
    """The score below which a text is in none of the ``languages`` that a network knows.

    It lies halfway between an even guess and the least score of a labelled text in ``judged`` (lang, lang_pred, score)
    whose language is told right, as other clean texts can score a little less than that one.
    """
    least = judged.where("lang = lang_pred").agg(F.min("score")).first()[0]
    return (1 / languages + least) / 2 if least and languages > 1 else 0.0


def mean_probabilities(network: ByteNetwork, data: np.ndarray, offsets: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """Of each text, over its windows; computed in blocks of about ``block`` bytes that stay in the processor's cache."""
    sums, filled = np.zeros((len(offsets) - 1, len(network.languages))), np.zeros(len(offsets) - 1)
    windows, owners, sizes = windows_of(data, offsets)
    step = block // WINDOW
    for at in range(0, len(windows), step):
        found = network.probabilities(windows[at : at + step]) * sizes[at : at + step, None]
        np.add.at(sums, owners[at : at + step], found)
    np.add.at(filled, owners, sizes)
    return sums / np.maximum(filled, 1)[:, None]
