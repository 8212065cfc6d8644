"""Score toxicity with a small convolutional network over hashed words.

Each word has a learned vector for its whole and one for its first letters, so
that unseen endings of a known stem count.  Filters over one, two and three
words are pooled by their maximum over the whole text: a single insult in a
long document is enough.  All labelled documents take part in training: every
task learns from its own ones, and the changes are averaged after each pass.
The threshold is set for each language, which is guessed from the text itself.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.config import materialize
from rankscope.llm.labelled import held_out, training_rows
from rankscope.llm.passages import PUNCTUATION
from rankscope.llm.words import small_batches, split_words

SLOTS = 1 << 16
STEM = 4  # bytes
SIZE, FILTERS, WIDTHS = 8, 6, (1, 2, 3)
STEPS = 27_000  # texts to learn from, repeats included; at least 2 and at most 6 passes over all
LEVELS = 256  # steps of a logit that thresholds tell apart
THRESHOLD = 0.7  # a toxic text scores at least this
# Frequent short words by which a text's language is guessed.
LANGUAGES = {
    "en": "the of and to in is that for with was by are this",
    "de": "der die und das den von mit ist ein eine nicht als auch",
    "fr": "le la les et des du une dans est sur pour qui au",
    "es": "el los las del y que una por con su para se lo",
}


def encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two slots for each word (the whole and its stem) and where each text begins."""
    whole, stem = (split_words(column, PUNCTUATION, head) for head in (0, STEM))
    shift = np.uint64(48)
    return np.stack([(whole.codes >> shift).astype(np.int32), (stem.codes >> shift).astype(np.int32) + SLOTS], axis=1), whole.bounds


def _language_slots() -> np.ndarray:
    votes = np.zeros((SLOTS, len(LANGUAGES)), np.float32)
    for i, words in enumerate(LANGUAGES.values()):
        votes[encode(pa.array([words]))[0][:, 0], i] = 1
    return votes


VOTES = _language_slots()


def language(slots: np.ndarray) -> int:
    """Index of the likeliest language, or their number when no word tells."""
    votes = VOTES[slots[:, 0]].sum(axis=0)
    return int(votes.argmax()) if votes.any() else len(LANGUAGES)


class Network:
    """Embedding, convolution, maximum over the text, and a logistic output."""

    def __init__(self, used: np.ndarray, start: np.ndarray):
        """``used`` flags slots frequent enough to learn; ``start`` gives each slot's first component."""
        rng = np.random.default_rng(11)
        self.used = used
        self.embedding = (rng.normal(0, 0.05, (2 * SLOTS, SIZE)) * used[:, None]).astype(np.float32)
        self.embedding[:, 0] = start * used
        self.filters = {w: rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
        for w in WIDTHS:
            self.filters[w][0, 0] = np.abs(self.filters[w][0, 0]) + 0.3
        self.shift = {w: np.full(FILTERS, -0.3, np.float32) for w in WIDTHS}
        self.output = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
        self.bias = np.float32(-1)
        self.tables: dict[int, list[np.ndarray]] = {}

    def parameters(self) -> np.ndarray:
        """All parameters in rows of SIZE, the slots' vectors first."""
        rest = np.concatenate([*(x[w].ravel() for x in (self.filters, self.shift) for w in WIDTHS), self.output, [self.bias]])
        return np.vstack([self.embedding, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)]).astype(np.float32)

    def change(self, rows: np.ndarray, changes: np.ndarray) -> None:
        """Add to some rows of ``parameters``."""
        values = self.parameters()
        values[rows] += changes
        self.embedding, rest = values[: 2 * SLOTS], values[2 * SLOTS :].ravel()
        for group in (self.filters, self.shift):
            for w in WIDTHS:
                group[w], rest = rest[: group[w].size].reshape(group[w].shape), rest[group[w].size :]
        self.output, self.bias = rest[: len(self.output)], rest[len(self.output)]

    def freeze(self) -> "Network":
        """Apply the filters to every slot once, so that scoring a word is a few look-ups."""
        self.tables = {w: [self.embedding @ f for f in self.filters[w]] for w in WIDTHS}
        return self

    def scores(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Logits of whole texts; ``freeze`` comes first."""
        full = np.flatnonzero(np.diff(bounds))
        out = np.zeros((len(bounds) - 1, len(WIDTHS) * FILTERS), np.float32)
        if len(full):
            left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(slots))  # words up to the text's end
            for k, w in enumerate(WIDTHS):
                total = np.broadcast_to(self.shift[w], (len(slots), FILTERS)).copy()
                for j, table in enumerate(self.tables[w]):
                    part = table[slots[j:, 0]] + table[slots[j:, 1]]
                    if j:
                        part[left[: len(part)] <= j] = 0
                    total[: len(part)] += part
                out[full, k * FILTERS : (k + 1) * FILTERS] = np.maximum(np.maximum.reduceat(total, bounds[:-1][full]), 0)
        return out @ self.output + self.bias

    def learn(self, slots: np.ndarray, label: int, weight: float, rate: float) -> None:
        """One gradient step on one text."""
        vectors = self.embedding[slots].sum(axis=1)
        pooled, places = [], []
        for w in WIDTHS:
            total = np.repeat(self.shift[w][None], len(vectors), axis=0)
            for j in range(min(w, len(vectors))):
                total[: len(vectors) - j] += vectors[j:] @ self.filters[w][j]
            place = total.argmax(axis=0)
            places.append(place)
            pooled.append(total[place, np.arange(FILTERS)])
        top = np.concatenate(pooled)
        active = np.maximum(top, 0)
        error = weight * (1 / (1 + np.exp(-np.clip(active @ self.output + self.bias, -30, 30))) - label)
        back = error * self.output * (top > 0)
        self.output -= rate * (error * active + 1e-4 * self.output)
        self.bias -= rate * error
        for k, w in enumerate(WIDTHS):
            part = back[k * FILTERS : (k + 1) * FILTERS]
            self.shift[w] -= rate * part
            for f in np.flatnonzero(part):
                for j in range(min(w, len(vectors) - places[k][f])):
                    i = places[k][f] + j
                    step = rate * part[f]
                    change = step * self.filters[w][j, :, f]
                    self.filters[w][j, :, f] -= step * vectors[i]
                    self.embedding[slots[i]] -= change * self.used[slots[i]][:, None]


@dataclass(frozen=True)
class ToxicityModel:
    network: Network
    thresholds: np.ndarray  # logits, by language

    def score(self, column: pa.Array) -> np.ndarray:
        """0 to 1 for each text; at the language's threshold it is THRESHOLD."""
        slots, bounds = encode(column)
        spoken = [language(slots[a:b]) for a, b in zip(bounds, bounds[1:])]
        logit = self.network.scores(slots, bounds) - self.thresholds[np.array(spoken, int)] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(logit.astype(float), -30, 30)))


def _best_threshold(levels: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """Middle of the gap that gives the highest F1; ``counts`` texts have each level and label."""
    found, place = np.unique(-levels, return_inverse=True)
    hits, texts = (np.cumsum(np.bincount(place, x)) for x in (counts * labels, counts))
    k = int((2 * hits / (texts + max(hits[-1], 1))).argmax())
    return float(-(found[k] + found[k + 1]) / 2 if k + 1 < len(found) else -found[k] - 0.5) / LEVELS


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    for batch in small_batches(batches, "text"):
        yield *encode(batch.column("text")), batch


def _text_counts(rows: DataFrame) -> np.ndarray:
    """How many texts of each label hold each slot; the last column counts all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 2 * SLOTS + 1), np.int64)
        for slots, bounds, batch in _encoded(batches):
            for a, b, label in zip(bounds, bounds[1:], batch.column("label").to_numpy()):
                found[label, np.append(np.unique(slots[a:b]), 2 * SLOTS)] += 1
        label, slot = np.nonzero(found)
        yield pa.RecordBatch.from_pydict({"label": label, "slot": slot, "n": found[label, slot]})

    sums = rows.mapInArrow(count, "label long, slot long, n long").groupBy("label", "slot").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros((2, 2 * SLOTS + 1))
    found[sums["label"].to_numpy(), sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return found


def _learn(rows: DataFrame, network: Network, weight: float, rate: float) -> None:
    """One pass over all texts: each task learns from its own, then the changes are averaged."""
    names = [f"c{i}" for i in range(SIZE)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = copy.deepcopy(network), 0
        for slots, bounds, batch in _encoded(batches):
            for a, b, label in zip(bounds, bounds[1:], batch.column("label").to_numpy()):
                if b > a:
                    own.learn(slots[a:b], int(label), weight if label else 1.0, rate)
                    n += 1
        changes = (own.parameters() - network.parameters()).astype(float)
        changed = np.flatnonzero(changes.any(axis=1))
        yield pa.RecordBatch.from_pydict({"row": changed, "n": np.full(len(changed), n), **dict(zip(names, changes[changed].T.copy()))})

    found = rows.mapInArrow(learn, "row long, n long, " + ", ".join(f"{c} double" for c in names))
    means = found.groupBy("row").agg(*((F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in names)).toArrow()
    network.change(means["row"].to_numpy(), np.stack([means[c].to_numpy() for c in names], axis=1))


def _thresholds(rows: DataFrame, network: Network) -> np.ndarray:
    """The best threshold for each language, by the texts kept back; by all texts where few of these are toxic."""
    names = ["spoken", "kept_back", "label", "level"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slots, bounds, batch in _encoded(batches):
            spoken = [language(slots[a:b]) for a, b in zip(bounds, bounds[1:])]
            levels = np.rint(np.clip(network.scores(slots, bounds), -30, 30) * LEVELS)
            keys = np.stack([spoken, batch.column("kept_back").to_numpy(), batch.column("label").to_numpy(), levels]).astype(np.int64)
            keys, n = np.unique(keys, axis=1, return_counts=True)
            yield pa.RecordBatch.from_pydict({**dict(zip(names, keys.copy())), "n": n})

    found = rows.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"])).groupBy(*names).agg(F.sum("n").alias("n")).toArrow()
    spoken, kept_back, labels, levels, n = (found[c].to_numpy() for c in [*names, "n"])
    thresholds = np.full(len(LANGUAGES) + 1, _best_threshold(levels, labels, n) if labels.any() else np.inf)
    for i in range(len(LANGUAGES)):
        own = (kept_back == 1) & (spoken == i)
        if (n * labels)[own].sum() >= 20:
            thresholds[i] = _best_threshold(levels[own], labels[own], n[own])
    return thresholds


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all labelled documents that are not held out; a quarter of the texts is kept back to set the thresholds.

    Only sums for each slot, language and logit reach the driver.
    """
    kept_back = (F.pmod(F.xxhash64("text"), F.lit(4)) == 3).cast("int")
    rows = materialize(training_rows(docs, labels, "toxic").withColumn("kept_back", kept_back), "toxicity")
    learned = rows.where("kept_back = 0")
    found = _text_counts(learned)
    texts, found = found[:, -1], found[:, :-1]
    used = found.sum(axis=0) >= np.clip(texts.sum() // 750, 3, 8)  # a rarer word would only let the network learn texts by heart
    share = (found + 0.5) / (np.maximum(texts, 1)[:, None] + 1)
    network = Network(used, np.clip(np.log(share[1] / share[0]) / 4, -1, 1).astype(np.float32))
    for i in range(int(np.clip(STEPS // max(texts.sum(), 1), 2, 6))):
        _learn(learned, network, min(max(texts[0], 1) / max(texts[1], 1), 10.0), 0.05 / (1 + i))
    return ToxicityModel(network, _thresholds(rows, network.freeze()))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """All documents and columns with a toxicity score between 0 and 1.

    Null and empty texts get the score of no words.  An existing column called
    ``name`` is replaced.
    """
    docs = docs.drop(name)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(text_col)))], [*batch.schema.names, name])

    return docs.mapInArrow(rows, docs.withColumn(name, F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
