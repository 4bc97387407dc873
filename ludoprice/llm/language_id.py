"""Language identification with a string kernel.

Two texts are as alike as the character n-grams of one to three characters they
share (a blended spectrum of presences, not counts).  The kernel is
approximated by its values at a few landmark texts (Nyström's method), and one
ridge regression per language is fitted on top.  Texts are scored in batches: a
matrix of n-gram presences times the landmarks' matrix gives the kernel values,
and those times the fitted weights give the scores.

Letters are lower-cased; all other characters count as one blank.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import share_package

#: Labelled texts used for fitting, per language, and the longest text among them.
TEXTS_PER_LANGUAGE = 400
TRAINING_CHARS = 100_000
LANDMARKS = 256
RIDGE = 1e-3
#: N-grams are told apart by a hash below this prime number, so that letters of all scripts count alike.
GRAMS = 2_097_143
UNKNOWN = "und"
_BATCH = 128


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point, with one blank in place of all that are no letters."""
    return np.array([code if chr(code).isalpha() else 32 for code in range(sys.maxunicode + 1)], np.uint64)


@dataclass
class StringKernel:
    """N-gram presences over the n-grams of the landmarks."""

    columns: np.ndarray
    size: int

    @classmethod
    def of(cls, landmarks: list[str]) -> StringKernel:
        seen = np.unique(np.concatenate([cls.grams(text) for text in landmarks]))
        columns = np.zeros(GRAMS, np.int32)
        columns[seen] = np.arange(1, len(seen) + 1)
        return cls(columns, len(seen) + 1)

    @staticmethod
    def grams(text: str) -> np.ndarray:
        """A number below ``GRAMS`` for each n-gram of one, two and three characters."""
        one = _letters()[_codes(text)]
        two = (one[:-1] * np.uint64(1_114_111) + one[1:]) % np.uint64(GRAMS)
        three = (two[:-1] * np.uint64(1_114_111) + one[2:]) % np.uint64(GRAMS)
        return np.concatenate([one, two, three])

    def presences(self, texts: list[str]) -> np.ndarray:
        """One row per text, of length one; column 0 takes the n-grams that no landmark has and is emptied."""
        rows = np.zeros((len(texts), self.size), np.float32)
        for row, text in zip(rows, texts):
            row[self.columns[self.grams(text)]] = 1
        rows[:, 0] = 0
        return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """A fitted classifier; ``languages`` is empty if there was nothing to learn from."""

    languages: list[str]
    kernel: StringKernel | None = None
    landmarks: np.ndarray | None = None
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], n_landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
        languages = sorted(set(labels))
        if not languages:
            return cls([])
        places = {name: [i for i, label in enumerate(labels) if label == name] for name in languages}
        share = max(1, n_landmarks // len(languages))
        chosen = [texts[i] for name in languages for i in places[name][:share]]
        kernel = StringKernel.of(chosen)
        landmarks = kernel.presences(chosen).T.copy()
        values, vectors = np.linalg.eigh(landmarks.T.astype(float) @ landmarks)
        kept = values > 1e-6 * values[-1]
        root = vectors[:, kept] / np.sqrt(values[kept])
        features = np.concatenate([kernel.presences(texts[i:i + _BATCH]) @ landmarks
                                   for i in range(0, len(texts), _BATCH)]) @ root
        targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
        gram = features.T @ features + ridge * len(texts) * np.eye(features.shape[1])
        return cls(languages, kernel, landmarks, (root @ np.linalg.solve(gram, features.T @ targets)).astype(np.float32))

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The best language of each text and its score: the fitted value, -1 to 1, brought to 0 to 1."""
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        fitted = self.kernel.presences(texts) @ self.landmarks @ self.weights
        best = fitted.argmax(1)
        scores = np.clip((1 + fitted[np.arange(len(texts)), best]) / 2, 0, 1)
        clear = [any(map(str.isalpha, text)) for text in texts]
        return ([self.languages[b] if c else UNKNOWN for b, c in zip(best, clear)],
                [float(s) if c else 0.0 for s, c in zip(scores, clear)])


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language, drawn by a hash of ``key`` from all labelled rows.

    Rows without a label or a letter, and texts over ``TRAINING_CHARS``, are not drawn.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}") & (F.length(text) <= TRAINING_CHARS))
    counts = {r[0]: r[1] for r in labelled.where(F.col(lang).isNotNull()).groupBy(lang).count().collect()}
    if not counts:
        return LanguageModel([])
    draw: Column = F.pmod(F.xxhash64(F.col(key), F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_language / n))))
    drawn = usable.where(draw < share[F.col(lang)]).select(text, lang, F.xxhash64(key, text).alias("order"))
    rows = drawn.orderBy("order", text).limit(2 * per_language * len(counts)).collect()
    return LanguageModel.fit([r[0] for r in rows], [r[1] for r in rows])


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add ``into``: ``lang_pred`` and ``score``; ``und`` and 0 for null texts and texts without a letter.

    Only the text is looked at.  A column already named ``into`` is replaced.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for start in range(0, len(batch), _BATCH):
                found = model.predict([t or "" for t in batch[start:start + _BATCH].to_pylist()])
                names += found[0]
                scores += found[1]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    share_package()
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(run, "struct<lang_pred: string, score: double>").asNondeterministic()
    return docs.withColumn(into, udf(F.col(text)))
