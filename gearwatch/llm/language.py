"""Language identification in two steps: family, then language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Languages by family (ISO 639-1 codes). A language that is not listed is a
# family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indo-aryan": "hi bn mr ne ur",
    "semitic": "ar he",
}
UNDETERMINED = "und"
FEATURES = 4096
BLOCK = 1 << 20
LETTER = regex.compile(r"\p{L}")


def text_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and triples in the whole
    lower-cased text, as a unit vector; zeros if the text has no letter."""
    counts = np.zeros(FEATURES)
    if not text or not LETTER.search(text):
        return counts.astype(np.float32)
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", dtype=np.uint8)
    for begin in range(0, len(data), BLOCK):
        codes = data[begin:begin + BLOCK + 2].astype(np.uint32)
        pairs = codes[:-1] * np.uint32(257) + codes[1:]
        triples = pairs[:-1] * np.uint32(257) + codes[2:]
        for grams in (pairs[:BLOCK], triples):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def fit_linear_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 120) -> np.ndarray:
    """Weights (the last one is the bias) of a linear support vector machine
    with squared hinge loss, by accelerated gradient descent. Both classes
    weigh the same however many rows they have."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    rate = 1 / (4 + penalty)  # rows have length sqrt(2), so this bounds the curvature
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * sign * slack))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass(frozen=True)
class LanguageModel:
    """One machine per family, and within a family one per pair of languages. With
    one class there is nothing to tell apart and its weights stay unused."""

    families: tuple[str, ...]
    family_weights: np.ndarray
    languages: dict[str, tuple[str, ...]]
    language_weights: dict[str, np.ndarray]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text; ``und`` and 0 for a
        text that is null or has no letter, or if nothing was learned."""
        x = np.stack([text_features(t) for t in texts]) if texts else np.zeros((0, FEATURES), dtype=np.float32)
        known = x.any(axis=1) & bool(self.families)
        names, scores = np.full(len(x), UNDETERMINED, dtype=object), np.zeros(len(x))
        if known.any():
            family, scores[known] = _choose(self.families, self.family_weights, x[known])
            names[known] = family
            for name in self.families:
                rows = np.flatnonzero(known & (names == name))
                if len(rows):
                    names[rows], within = choose_by_votes(self.languages[name], self.language_weights[name], x[rows])
                    scores[rows] *= within
        return names.tolist(), scores


def _choose(classes: tuple[str, ...], weights: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(classes) == 1:
        return np.full(len(x), classes[0], dtype=object), np.ones(len(x))
    margins = x.astype(np.float64) @ weights[:, :-1].T + weights[:, -1]
    best = margins.argmax(axis=1)
    return np.array(classes, dtype=object)[best], 1 / (1 + np.exp(-4 * margins[np.arange(len(x)), best]))


def _one_versus_rest(x: np.ndarray, labels: np.ndarray) -> tuple[tuple[str, ...], np.ndarray]:
    classes = tuple(sorted(set(labels)))
    if len(classes) < 2:
        return classes, np.zeros((len(classes), FEATURES + 1), dtype=np.float32)
    return classes, np.stack([fit_linear_svm(x, labels == c) for c in classes])


def one_versus_one(x: np.ndarray, labels: np.ndarray) -> tuple[tuple[str, ...], np.ndarray]:
    """The classes in order, and a machine for each pair of them that tells the
    first from the second."""
    classes = tuple(sorted(set(labels)))
    machines = [fit_linear_svm(x[(labels == a) | (labels == b)], labels[(labels == a) | (labels == b)] == a)
                for a, b in combinations(classes, 2)]
    return classes, np.stack(machines) if machines else np.zeros((0, x.shape[1] + 1), dtype=np.float32)


def choose_by_votes(classes: tuple[str, ...], weights: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most pairs, for each row; of equals the one with the
    largest sum of margins. The confidence follows from its mean margin."""
    if len(classes) == 1:
        return np.full(len(x), classes[0], dtype=object), np.ones(len(x))
    votes, sums = np.zeros((2, len(x), len(classes)))
    margins = x.astype(np.float64) @ weights[:, :-1].T + weights[:, -1]
    for (a, b), margin in zip(combinations(range(len(classes)), 2), margins.T):
        votes[:, a] += margin >= 0
        votes[:, b] += margin < 0
        sums[:, a] += margin
        sums[:, b] -= margin
    best = np.where(votes == votes.max(axis=1, keepdims=True), sums, -np.inf).argmax(axis=1)
    mean = sums[np.arange(len(x)), best] / (len(classes) - 1)
    return np.array(classes, dtype=object)[best], 1 / (1 + np.exp(-4 * mean))


def fit_language_model(docs: DataFrame, max_rows: int = 4000) -> LanguageModel:
    """Learn from the labelled rows of ``docs`` (doc_id, text, lang).

    At most ``max_rows`` rows are used, shared evenly among the languages and
    chosen by a hash of the id. The executors send their features, not their
    texts, so the driver receives at most 8 kB per row. Rows whose text or
    language is null, or whose text has no letter, teach nothing.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "lang")
    languages = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_rows).collect()
    each = max_rows // max(1, len(languages))
    # Only ids with a low hash can be among the chosen ones, so a common language
    # sends about twice the rows it needs to its task, however large the corpus.
    below = [(r["lang"], 2.0**64 * (2 * each + 100) / r["count"] - 2.0**63) for r in languages]
    limits = docs.sparkSession.createDataFrame(below, "lang string, below double")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.join(F.broadcast(limits), "lang").where(F.xxhash64("doc_id").cast("double") < F.col("below"))
              .withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= each).select("doc_id", "lang"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [text_features(t).astype(np.float16).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "vector": vectors})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")
            .mapInPandas(features, "lang string, vector binary").limit(max_rows).collect())
    x = np.frombuffer(b"".join(r["vector"] for r in rows), dtype=np.float16).reshape(-1, FEATURES).astype(np.float32)
    names = np.array([r["lang"] for r in rows], dtype=object)
    names, x = names[x.any(axis=1)], x[x.any(axis=1)]
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
    kin = np.array([family_of.get(n, n) for n in names], dtype=object)
    families, weights = _one_versus_rest(x, kin)
    within = {f: one_versus_one(x[kin == f], names[kin == f]) for f in families}
    return LanguageModel(families, weights, {f: w[0] for f, w in within.items()}, {f: w[1] for f, w in within.items()})


def identify_language(docs: DataFrame, model: LanguageModel, text: Column | str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, predicted from the whole text alone.
    Columns of these names in ``docs`` are replaced."""
    kept = docs.drop("lang_pred", "score")
    column = F.col(text) if isinstance(text, str) else text

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for begin in range(0, len(texts), 256):
            some, confidence = model.predict([t if isinstance(t, str) else None for t in texts.iloc[begin:begin + 256]])
            names += some
            scores += confidence.tolist()
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # A filter on the result would otherwise predict every text once more, in further Python workers.
    told = predict.asNondeterministic()(column)
    return kept.select(F.struct("*").alias("row"), told.alias("told")).select("row.*", "told.lang_pred", "told.score")
