"""Toxicity scores from a small bidirectional recurrent network with attention pooling.

A text is read as overlapping windows of words.  Every word enters the network
as a learned vector of its own plus the mean of the learned vectors of its
three-character pieces, so that altered and inflected insults are seen too.
A gated recurrent unit reads the window in either direction, attention weighs
its states, and a text is as toxic as its most toxic window.

The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import pickle
import sys
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillwatch.llm.texts import Lookup, as_uri, documents, held_in_worker
from fillwatch.session import work_dir

WINDOW, STRIDE = 32, 24  # words
HIDDEN = 8
GATES = 3 * HIDDEN
WORDS, PIECES = 1 << 16, 1 << 15  # rows of the hashed embedding tables
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalpha())
_BATCH = 1024  # windows scored at a time


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def word_features(chunk: str) -> tuple[int, list[int]]:
    """Table rows of a word and of its three-character pieces; letters only, in lower case."""
    word = "".join(filter(str.isalpha, chunk)).lower()
    marked = f"<{word}>".encode()
    return zlib.crc32(marked) % WORDS, [zlib.crc32(marked[i:i + 4]) % PIECES for i in range(max(1, len(marked) - 3))]


def split_words(text: str) -> list[str]:
    """Words in lower case, freed of the ASCII digits and signs in and around them."""
    return text.encode(errors="replace").translate(None, _SIGNS).decode().lower().split()


def windows(n_words: int) -> list[int]:
    """Starts of the windows that cover a text; a text without words has one empty window."""
    return list(range(0, max(1, n_words - WINDOW + STRIDE), STRIDE))


class Recurrence:
    """One direction of the recurrent layer.  ``inputs`` hold each step's gate inputs: keep, reset, candidate."""

    @staticmethod
    def forward(inputs: np.ndarray, mask: np.ndarray, weights: np.ndarray, backward: bool, learn: bool) -> tuple[np.ndarray, list]:
        """States of all steps and, to ``learn`` from, what their gradients need."""
        h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states, trace = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
        for t in reversed(range(len(inputs))) if backward else range(len(inputs)):
            product = h @ weights
            gates = _sigmoid(inputs[t, :, :2 * HIDDEN] + product[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(inputs[t, :, 2 * HIDDEN:] + reset * product[:, 2 * HIDDEN:])
            if learn:
                trace.append((t, h, gates, new, product[:, 2 * HIDDEN:]))
            h = h + mask[t] * (1 - keep) * (new - h)
            states[t] = h
        return states, trace

    @staticmethod
    def gradients(d_states: np.ndarray, mask: np.ndarray, weights: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
        d_inputs = np.empty((*d_states.shape[:2], GATES), np.float32)
        d_weights, d_h = np.zeros_like(weights), np.zeros_like(d_states[0])
        for t, h, gates, new, candidate in reversed(trace):
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            d_h = d_h + d_states[t]
            moved = mask[t] * d_h
            d_new = moved * (1 - keep) * (1 - new**2)
            d_keep = moved * (h - new) * keep * (1 - keep)
            d_reset = d_new * candidate * reset * (1 - reset)
            d_inputs[t] = np.concatenate((d_keep, d_reset, d_new), 1)
            d_product = np.concatenate((d_keep, d_reset, d_new * reset), 1)
            d_weights += h.T @ d_product
            d_h = d_h - moved * (1 - keep) + d_product @ weights.T
        return d_inputs, d_weights


@dataclass
class ToxicityModel:
    """Parameters by name; the embeddings hold the gate inputs of both directions."""

    seed: int = 5
    parameters: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if not self.parameters:
            draw = np.random.default_rng(self.seed).normal
            shapes = {
                "words": (WORDS, 2 * GATES), "pieces": (PIECES, 2 * GATES), "bias": (2 * GATES,), "ahead": (HIDDEN, GATES),
                "back": (HIDDEN, GATES), "attention": (2 * HIDDEN,), "output": (2 * HIDDEN,), "offset": (1,),
            }
            self.parameters = {k: draw(0, 0.05 if k in ("words", "pieces") else 0.3, s).astype(np.float32) for k, s in shapes.items()}

    def inputs(self, features: list[tuple[int, list[int]]]) -> np.ndarray:
        """Gate inputs of words given by their features."""
        p = self.parameters
        if not features:
            return np.zeros((0, 2 * GATES), np.float32)
        counts = np.array([len(pieces) for _, pieces in features])
        rows = np.fromiter((i for _, pieces in features for i in pieces), np.int64, counts.sum())
        means = np.add.reduceat(p["pieces"][rows], np.cumsum(counts) - counts) / counts[:, None].astype(np.float32)
        return p["words"][[word for word, _ in features]] + means + p["bias"]

    def forward(self, inputs: np.ndarray, mask: np.ndarray, learn: bool = True) -> tuple[np.ndarray, tuple]:
        """Logits of windows; ``inputs`` is (word, window, gate) and ``mask`` (word, window, 1)."""
        p = self.parameters
        ahead, ahead_trace = Recurrence.forward(inputs[..., :GATES], mask, p["ahead"], False, learn)
        back, back_trace = Recurrence.forward(inputs[..., GATES:], mask, p["back"], True, learn)
        states = np.concatenate((ahead, back), 2)
        energy = np.where(mask[..., 0] > 0, states @ p["attention"], -30)
        share = np.exp(energy - energy.max(0))
        share /= share.sum(0)
        pooled = (share[..., None] * states).sum(0)
        return pooled @ p["output"] + p["offset"][0], (states, share, pooled, ahead_trace, back_trace)

    def gradients(self, d_logits: np.ndarray, mask: np.ndarray, kept: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the dense parameters and of the inputs."""
        p, (states, share, pooled, ahead_trace, back_trace) = self.parameters, kept
        d_pooled = d_logits[:, None] * p["output"]
        d_energy = share * ((states - pooled) * d_pooled).sum(2)
        d_states = share[..., None] * d_pooled + d_energy[..., None] * p["attention"]
        d_ahead, d_ahead_weights = Recurrence.gradients(d_states[..., :HIDDEN], mask, p["ahead"], ahead_trace)
        d_back, d_back_weights = Recurrence.gradients(d_states[..., HIDDEN:], mask, p["back"], back_trace)
        dense = {
            "ahead": d_ahead_weights, "back": d_back_weights, "attention": (d_energy[..., None] * states).sum((0, 1)),
            "output": d_logits @ pooled, "offset": d_logits.sum(keepdims=True),
        }
        return dense, np.concatenate((d_ahead, d_back), 2)


class WindowScorer:
    """Scores texts window by window; the gate inputs of each distinct word are worked out once."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._new: list[str] = []
        self._table = np.zeros((1, 2 * GATES), np.float32)  # row 0 pads short windows
        self._rows = Lookup(self._number, 150_000)

    def _number(self, chunk: str) -> int:
        self._new.append(chunk)
        return len(self._rows) + 1

    def _fill_table(self) -> None:
        if self._new:
            added = self._model.inputs([word_features(c) for c in self._new])
            first = len(self._rows) - len(self._new) + 1
            if first + len(added) > len(self._table):
                self._table = np.concatenate((self._table[:first], np.zeros((len(added) + first // 4, 2 * GATES), np.float32)))
            self._table[first:first + len(added)] = added
            self._new.clear()

    def _logits(self, spans: list[np.ndarray]) -> np.ndarray:
        rows = np.zeros((len(spans), WINDOW), np.int64)
        for i, span in enumerate(spans):
            rows[i, :len(span)] = span
        rows = rows.T.copy()
        return self._model.forward(self._table[rows], (rows > 0)[..., None].astype(np.float32), learn=False)[0]

    def __call__(self, texts: Iterator[str]) -> Iterator[np.ndarray]:
        """Per text the logits of all its windows."""
        counts: list[int] = []
        spans: list[np.ndarray] = []
        logits: list[np.ndarray] = []

        def flush() -> None:
            self._fill_table()
            logits.extend(self._logits(spans[i:i + _BATCH]) for i in range(0, len(spans), _BATCH))
            spans.clear()

        def finished() -> Iterator[np.ndarray]:
            flush()
            yield from np.split(np.concatenate(logits), np.cumsum(counts)[:-1])
            counts.clear()
            logits.clear()
            self._rows.trim()

        for text in texts:
            chunks = split_words(text)
            rows = np.fromiter(map(self._rows.__getitem__, chunks), np.int64, len(chunks))
            starts = windows(len(rows))
            spans.extend(rows[s:s + WINDOW] for s in starts)
            counts.append(len(starts))
            if len(spans) >= _BATCH:
                yield from finished()
        if counts:
            yield from finished()


def _typical(held: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """How much more often toxic than clean texts hold each feature, in logarithms, drawn to 0 where few texts hold it."""
    odds = np.log((held[1] + 0.5) / (n_toxic + 1)) - np.log((held[0] + 0.5) / (n_clean + 1))
    return odds * held.sum(0) / (held.sum(0) + 3)


def _start_from_counts(model: ToxicityModel, chunks: list[list[str]], toxic: np.ndarray, known: Lookup) -> None:
    """Let the first unit of either direction respond to words and pieces that are typical of toxic texts."""
    held = {"words": np.zeros((2, WORDS)), "pieces": np.zeros((2, PIECES))}
    for words, label in zip(chunks, toxic):
        features = [known[c] for c in set(words)]
        held["words"][int(label), list({word for word, _ in features})] += 1
        held["pieces"][int(label), list({i for _, pieces in features for i in pieces})] += 1
        known.trim()
    p = model.parameters
    for name, counts in held.items():
        for direction in (0, GATES):
            p[name][:, direction + 2 * HIDDEN] += _typical(counts, int((1 - toxic).sum()), int(toxic.sum()))
    for unit in (0, HIDDEN):
        p["attention"][unit], p["output"][unit] = 3, 2
    p["bias"][[2 * HIDDEN, GATES + 2 * HIDDEN]] -= 2


def _by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of a table and the sum of the gradients of each."""
    order = np.argsort(rows, kind="stable")
    distinct, starts = np.unique(rows[order], return_index=True)
    return distinct, np.add.reduceat(values[order], starts)


def train(texts: list[str], toxic: list[int], rounds: int = 4, least_steps: int = 300, batch: int = 128, rate: float = 0.005) -> ToxicityModel:
    """Fit the network on labelled texts.

    The network starts from word and piece counts.  Each round trains on every text's most toxic window as the network then
    sees it and, for clean texts, on one more at random.  Clean texts weigh
    twice as much in total, as a wrong rejection costs more than a miss.  Without both kinds of text the network
    stays as drawn, with an output that follows the only label.
    """
    n_empty = len(texts) // 50 if 0 in toxic else 0  # the network should know that an empty text is clean
    texts, toxic = [*texts, *[""] * n_empty], [*toxic, *[0] * n_empty]
    model, labels = ToxicityModel(), np.array(toxic, np.float32)
    p = model.parameters
    if not len(labels) or labels.min() == labels.max():
        p["output"][:] = 0
        p["offset"][:] = 3.0 if len(labels) and labels[0] else -3.0
        return model
    random = np.random.default_rng(model.seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    weight = np.where(labels > 0, 1 / labels.mean(), 2 / (1 - labels.mean())) / 3
    chunks = [list(map(sys.intern, split_words(text))) for text in texts]  # one object per distinct word
    known = Lookup(word_features, 50_000)  # the features of a word are held once, however many windows it is in
    _start_from_counts(model, chunks, labels, known)
    step = 0
    for _ in range(rounds):
        best = [int(x.argmax()) for x in WindowScorer(model)(texts)]
        picks = [(i, w) for i, w in enumerate(best)]
        picks += [(i, int(random.integers(len(windows(len(chunks[i])))))) for i in np.flatnonzero(labels == 0)]
        owner = np.array([i for i, _ in picks])
        steps = max(least_steps // rounds, len(picks) // batch)
        for _ in range(steps):
            step += 1
            chosen = random.integers(len(picks), size=min(batch, len(picks)))
            spans = [chunks[i][w * STRIDE:w * STRIDE + WINDOW] for i, w in (picks[k] for k in chosen)]
            known.trim()
            flat = [known[c] for span in spans for c in span]
            lengths = np.array([len(span) for span in spans])
            mask = (np.arange(WINDOW)[:, None] < lengths).astype(np.float32)[..., None]
            inputs = np.zeros((len(chosen), WINDOW, 2 * GATES), np.float32)
            inputs[mask[..., 0].T > 0] = model.inputs(flat)
            logits, kept = model.forward(inputs.transpose(1, 0, 2), mask)
            d_logits = ((_sigmoid(logits) - labels[owner[chosen]]) * weight[owner[chosen]] / len(chosen)).astype(np.float32)
            grads, d_inputs = model.gradients(d_logits, mask, kept)
            d_flat = d_inputs.transpose(1, 0, 2)[mask[..., 0].T > 0]
            updates = {name: (slice(None), grad) for name, grad in (grads | {"bias": d_flat.sum(0)}).items()}
            if flat:
                counts = np.array([len(pieces) for _, pieces in flat])
                updates["words"] = _by_row(np.array([word for word, _ in flat]), d_flat)
                updates["pieces"] = _by_row(np.array([i for _, pieces in flat for i in pieces]), np.repeat(d_flat / counts[:, None].astype(np.float32), counts, 0))
            for name, (rows, grad) in updates.items():  # Adam, for the rows of the tables that the batch holds
                first, second = moments[name]
                first[rows] += 0.1 * (grad - first[rows])
                second[rows] += 0.001 * (grad**2 - second[rows])
                p[name][rows] -= rate * (first[rows] / (1 - 0.9**step)) / (np.sqrt(second[rows] / (1 - 0.999**step)) + 1e-7)
    return model


def _sample(docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int) -> DataFrame:
    """The documents to train on, in one partition: ``doc_id, text, toxic``."""
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, max_docs / max(max_docs, sizes.get(1, 0))).otherwise(max_docs / max(max_docs, sizes.get(0, 0)))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < share * (1 << 20))
    # The sample's bound makes it safe to broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= max_chars).select("doc_id", "text", "toxic")
    return rows.repartition(1)


def store_toxicity_model(docs: DataFrame, labels: DataFrame, max_docs: int = 3000, max_chars: int = 20_000) -> str:
    """Train on ``docs(doc_id, text)`` marked by ``labels(doc_id, toxic)`` and return the path of the model's file.

    The sample is bounded: about ``max_docs`` toxic and as many clean
    documents, chosen by a hash of their id, without texts over ``max_chars``
    characters.  Null labels are passed over; of several, the highest counts.
    One task trains on it and leaves the model in the shared work folder, where
    the tasks that score find it, so that the calling process never holds it.
    """
    folder = as_uri(work_dir(docs.sparkSession, "toxicity-model"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        if sample:
            model = train([text for _, text, _ in sample], [int(toxic == 1) for _, _, toxic in sample])
            yield pa.RecordBatch.from_pydict({"path": [_write_model(model, folder)]})

    fitted = _sample(docs, labels, max_docs, max_chars).mapInArrow(fit, "path string").first()
    return fitted.path if fitted else _write_model(train([], []), folder)


def _write_model(model: ToxicityModel, folder: str) -> str:
    """Each attempt writes a file of its own."""
    store, path = arrow_fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.pickle"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(pickle.dumps(model))
    return f"{folder}/{name}"


def read_toxicity_model(path: str) -> ToxicityModel:
    store, name = arrow_fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as source:
        return pickle.loads(source.read())


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_docs: int = 3000, max_chars: int = 20_000) -> ToxicityModel:
    """The model of ``store_toxicity_model`` itself, to look at or keep."""
    return read_toxicity_model(store_toxicity_model(docs, labels, max_docs, max_chars))


def score_toxicity(docs: DataFrame, model: ToxicityModel | str, keep: str = "doc_id") -> DataFrame:
    """Toxicity from 0 to 1 of every row of ``docs``, over all windows of its whole ``text``: ``keep, score``.

    ``model`` is a model or the path of a stored one.  A null or empty text is
    one empty window.  Every row gives a row, with its column ``keep``; other
    columns play no part.
    """
    path = model if isinstance(model, str) else _write_model(model, as_uri(work_dir(docs.sparkSession, "toxicity-model")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = held_in_worker(path, lambda: WindowScorer(read_toxicity_model(path)))
        for batch in batches:
            top = [float(x.max()) for x in scorer(value.as_py() or "" for value in batch.column("text"))]
            yield pa.RecordBatch.from_pydict({keep: batch.column(keep), "score": pa.array(_sigmoid(np.array(top, np.float64)), pa.float64())})

    rows = docs.select(keep, "text")
    return rows.mapInArrow(score, StructType([rows.schema[keep]]).add("score", "double"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs = documents(spark, tables_dir)
    held_out = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, false)"
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(f"not {held_out}")
    scored = score_toxicity(docs, store_toxicity_model(docs, labels))
    return scored.selectExpr("doc_id", f"{held_out} as held_out", "score", "cast(score >= 0.5 as int) as predicted")
