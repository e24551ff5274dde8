"""Language identification by words first, backing off to shorter and shorter character n-grams.

A word that the training texts hold scores its log frequency in each
language.  For any other word, the longest n-grams with a known one among
them decide; if no n-gram of it is known, the word says nothing.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillwatch.llm.texts import Lookup, documents, held_in_worker

UNDETERMINED = "und"
_WORDS = re.compile(r"[^\W\d_]+")
_TO_SPACE = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))  # ASCII characters between words


def _log_rates(counts: dict[str, Counter], languages: list[str], keys: list[str]) -> np.ndarray:
    """Per key, its smoothed log frequency in each language."""
    table = np.array([[counts[lang][k] for lang in languages] for k in keys], np.float64).reshape(len(keys), len(languages))
    return np.log((table + 0.5) / (table.sum(0) + 0.5 * max(1, len(keys))))


@dataclass
class LanguageModel:
    """Log frequencies of words and of 1- to ``longest``-character n-grams, one column per language."""

    languages: list[str]
    words: dict[str, int]
    word_rates: np.ndarray
    grams: list[dict[str, int]]
    gram_rates: list[np.ndarray]

    def word_score(self, word: str) -> np.ndarray | float:
        row = self.words.get(word)
        if row is not None:
            return self.word_rates[row]
        marked = f"<{word}>"
        for n in range(len(self.grams), 0, -1):
            known = self.grams[n - 1]
            rows = [known[g] for g in (marked[i:i + n] for i in range(len(marked) - n + 1)) if g in known]
            if rows:
                return self.gram_rates[n - 1][rows].mean(0)
        return 0.0


def fit_language_model(
    labelled: DataFrame, max_docs: int = 20_000, max_words: int = 20_000, longest: int = 5, max_grams: int = 20_000
) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``; rows without a language or text are passed over.

    The model is fitted on a bounded sample: about ``max_docs`` documents of
    each language, chosen by a hash of their id (all of them, if there are no
    more, so that rare languages are learned from large tables too), and each
    language's ``max_words`` most frequent words and ``max_grams`` most
    frequent n-grams of each length.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    shares = usable.groupBy("lang").agg((max_docs / F.count("*")).alias("share"))
    sample = usable.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    counted = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    top = counted.selectExpr("*", "row_number() over (partition by lang order by n desc, word) as place").where(F.col("place") <= max_words)
    word_counts: dict[str, Counter] = defaultdict(Counter)
    gram_counts: list[dict[str, Counter]] = [defaultdict(Counter) for _ in range(longest)]
    for row in top.select("lang", "word", "n").toLocalIterator():
        word_counts[row.lang][row.word] = row.n
        marked = f"<{row.word}>"
        for n in range(1, longest + 1):
            counts = gram_counts[n - 1][row.lang]
            for i in range(len(marked) - n + 1):
                counts[marked[i:i + n]] += row.n
    languages = sorted(word_counts)
    gram_counts = [{lang: Counter(dict(c[lang].most_common(max_grams))) for lang in languages} for c in gram_counts]
    words_known = sorted({w for c in word_counts.values() for w in c})
    grams_known = [sorted({g for c in by_lang.values() for g in c}) for by_lang in gram_counts]
    return LanguageModel(
        languages, {w: i for i, w in enumerate(words_known)}, _log_rates(word_counts, languages, words_known),
        [{g: i for i, g in enumerate(keys)} for keys in grams_known],
        [_log_rates(c, languages, keys) for c, keys in zip(gram_counts, grams_known)],
    )


class TextScorer:
    """Language and probability of texts; a chunk between white space is scored once, as the sum over its words."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._scores = np.zeros((1 << 16, len(model.languages)))
        self._rows = Lookup(self._score)

    def _score(self, chunk: str) -> int:
        row = len(self._rows)
        if row == len(self._scores):
            self._scores = np.concatenate((self._scores, np.zeros_like(self._scores)))
        self._scores[row] = sum((self._model.word_score(w) for w in _WORDS.findall(chunk)), 0.0)
        return row

    def __call__(self, text: str) -> tuple[str, float]:
        if not self._model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        self._rows.trim()
        chunks = text.encode(errors="replace").translate(_TO_SPACE).decode().lower().split()
        rows = np.fromiter(map(self._rows.__getitem__, chunks), np.int64, len(chunks))
        total = self._scores[rows].sum(0)
        best = int(total.argmax())
        return self._model.languages[best], float(1 / np.exp(np.clip(total - total[best], -700, 0)).sum())


def identify_languages(docs: DataFrame, model: LanguageModel, keep: str = "doc_id") -> DataFrame:
    """Predict the language of every row of ``docs`` from its whole ``text``: ``keep, lang_pred, score``.

    ``score`` is the probability of the predicted language among the learned
    ones.  A text that is null or has no letter is ``und`` with score 0, and
    so is every text if the model has learned nothing.  Ties go to the first
    language by name.  Repeated ids give a row each; other columns play no part.
    """
    shared, job = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = held_in_worker(job, lambda: TextScorer(shared.value))
        for batch in batches:
            found = [scorer(value.as_py() or "") for value in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                keep: batch.column(keep), "lang_pred": pa.array([lang for lang, _ in found], pa.string()), "score": pa.array([s for _, s in found], pa.float64()),
            })

    rows = docs.select(keep, "text")
    return rows.mapInArrow(identify, StructType([rows.schema[keep]]).add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = documents(spark, tables_dir)
    held_out = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, false)"
    model = fit_language_model(docs.where(f"not {held_out}"))
    found = identify_languages(docs, model)
    return found.selectExpr("doc_id", f"{held_out} as held_out", "lang_pred", "score")
