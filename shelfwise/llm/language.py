"""Language identification with sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams: the share that an
n-gram has among a text's n-grams, times its inverse document frequency over
all training texts.  The weights are learned one document at a time by
follow-the-regularised-leader with L1 and L2 penalties, which leaves most of
them at zero, and a temperature fitted on documents kept aside turns the scores
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Characters hashed at a time, so that a text of any length takes bounded memory.
STRETCH = 1 << 20
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def ngrams(text: str, longest: int, features: int) -> Iterator[np.ndarray]:
    """Hashed n-grams of 1 to ``longest`` characters of the lower-cased text, a stretch at a time."""
    text = f" {text.lower()} "
    for begin in range(0, len(text), STRETCH):
        letters = np.frombuffer(text[begin : begin + STRETCH + longest - 1].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        for n in range(1, longest + 1):
            size = min(STRETCH, len(letters) - n + 1)
            if size > 0:
                mixed = sum(letters[k : k + size] * MIXERS[k] for k in range(n)) + np.uint64(n)
                yield ((mixed * MIXERS[0]) >> np.uint64(40)).astype(np.int64) % features


def counts(text: str, longest: int, features: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and how often each occurs."""
    total = np.zeros(features, np.int64)
    for hashed in ngrams(text, longest, features):
        total += np.bincount(hashed, minlength=features)
    found = np.flatnonzero(total)
    return found, total[found]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """What ``fit`` learned; ``weights`` has a row for each n-gram and a column for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    longest: int

    def probabilities(self, text: str) -> np.ndarray:
        total, n = self.bias.astype(np.float64), 0
        sums = np.zeros(len(self.languages))
        for hashed in ngrams(text, self.longest, len(self.weights)):
            sums += self.weights[hashed].sum(0, dtype=np.float64)
            n += len(hashed)
        return softmax((total + sums / max(n, 1)) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


class Vectors(Sequence):
    """Feature vectors of documents, each worked out from its n-gram counts whenever it is asked for.

    A vector takes several times the memory of the counts, which stay in the
    Arrow columns ``at`` and ``n`` they came in.  The last feature is the bias.
    """

    def __init__(self, at: pa.ChunkedArray, n: pa.ChunkedArray, rows: np.ndarray, idf: np.ndarray) -> None:
        self.at, self.n, self.rows, self.idf = at, n, rows, idf

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        at, n = (column[int(self.rows[i])].values.to_numpy() for column in (self.at, self.n))
        return np.append(at, len(self.idf)), np.append(n / n.sum() * self.idf[at] * SCALE, 1.0)


def follow_the_leader(rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, features: int, l1: float, l2: float, rate: float, passes: int) -> np.ndarray:
    """Weights (``features`` + 1 rows, the last one the bias) by per-coordinate FTRL-proximal."""
    z, n = np.zeros((features + 1, classes)), np.zeros((features + 1, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(passes):
        for (at, x), label in zip(rows, labels):
            w = weights(z[at], n[at])
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            squares = gradient**2
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / rate * w
            n[at] += squares
    return weights(z, n)


def fit(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    sample_per_language: int = 1500,
    longest: int = 3,
    features: int = 1 << 16,
    l1: float = 1e-3,
    l2: float = 1e-3,
    rate: float = 0.5,
    passes: int = 4,
) -> LanguageModel | None:
    """Learn the languages of ``labelled``; None when no row has both a language and a text with letters.

    Document frequencies cover all of ``labelled``.  The weights are learned
    from about ``sample_per_language`` documents of each language (all, where
    there are fewer), picked by a hash of ``key``, which has no other use.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features + 1, np.int64)
        for batch in batches:
            for x in batch["text"]:
                seen = np.zeros(features, bool)
                for hashed in ngrams(x.as_py(), longest, features):
                    seen[hashed] = True
                total[:-1] += seen
                total[-1] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["feature", "n"])

    per_language = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not per_language:
        return None
    found = rows.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(features + 1)
    frequency[found["feature"].to_numpy()] = found["n"].to_numpy()
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(k, g, *(x.astype(np.int32) for x in counts(t, longest, features))) for k, t, g in zip(batch["order"].to_pylist(), batch["text"].to_pylist(), batch["lang"].to_pylist()) if has_letter(t)]
            yield pa.RecordBatch.from_pydict({"order": [x[0] for x in kept], "lang": [x[1] for x in kept], "at": [x[2] for x in kept], "n": [x[3] for x in kept]}, schema=schema)

    schema = pa.schema([("order", pa.int64()), ("lang", pa.string()), ("at", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))])
    # A share of each language's rows by hash: no sort, and no language gathered in one place.
    order = F.xxhash64(F.col("key").cast("string"))
    limits = [F.when(F.col("lang") == g, F.lit(min(1.0, sample_per_language / n))) for g, n in per_language.items()]
    sample = rows.withColumn("order", order).where(F.pmod("order", F.lit(1_000_000)) < F.coalesce(*limits) * 1_000_000)
    drawn = sample.select("order", "text", "lang").mapInArrow(features_of, "order long, lang string, at array<int>, n array<int>").toArrow()
    if not drawn.num_rows:
        return None
    by_order = pc.sort_indices(drawn["order"]).to_numpy()
    named = drawn["lang"].take(by_order).to_pylist()
    languages = sorted(set(named))
    labels = np.array([languages.index(x) for x in named])
    aside = np.arange(len(labels)) % 5 == 4
    taught, tested = (Vectors(drawn["at"], drawn["n"], by_order[part], idf) for part in (~aside, aside))
    learned = follow_the_leader(taught, labels[~aside], len(languages), features, l1, l2, rate, passes)
    temperature = 1.0
    if aside.any():
        scores = np.array([x @ learned[at] for at, x in tested])
        loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(scores)), labels[aside]] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.5, 20, 121), key=loss))
    return LanguageModel(languages, (learned[:-1] * idf[:, None] * SCALE).astype(np.float32), learned[-1], temperature, longest)


#: Shares of single n-grams are small; this brings a typical feature near one.
SCALE = 20.0


def predict(text: Column, model: LanguageModel | None) -> Column:
    """``struct(lang, score)`` for each whole text: the likeliest language and its probability.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text where there is no model.
    """

    shared = None if model is None else model

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        out = []
        for x in texts:
            if shared is None or not has_letter(x):
                out.append((UNKNOWN, 0.0))
                continue
            p = shared.probabilities(x)
            out.append((shared.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(out, columns=["lang", "score"])

    return predicted(text)
