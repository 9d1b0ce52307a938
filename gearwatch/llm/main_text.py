"""The main text of web pages, by a conditional random field over their blocks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.page_blocks import Block, describe, leaf_blocks
from gearwatch.llm.page_samples import labelled_page


@dataclass(frozen=True)
class ChainModel:
    """Scores of (other, article) for each feature, and of each label after
    another. The score of a page's labels is their sum along the page."""

    features: dict[str, tuple[float, float]]
    follows: tuple[tuple[float, float], tuple[float, float]]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The labels with the highest score for the whole page (Viterbi)."""
        if not blocks:
            return []
        other, article, came_from = 0.0, 0.0, []
        (stay_other, enter), (leave, stay_article) = self.follows
        for i, block in enumerate(blocks):
            known = [self.features[f] for f in describe(block) if f in self.features]
            if i:
                came_from.append((article + leave > other + stay_other, article + stay_article >= other + enter))
                other, article = max(other + stay_other, article + leave), max(other + enter, article + stay_article)
            other += sum(k[0] for k in known)
            article += sum(k[1] for k in known)
        labels = [article > other]
        for step in reversed(came_from):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit_chain_model(pages: list[tuple[list[Block], list[bool]]], steps: int = 200, penalty: float = 0.0003) -> ChainModel:
    """Fit the labels of ``pages`` by maximum likelihood with a quadratic
    penalty. All pages advance through the forward and backward sums together."""
    names = {f: i for i, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in describe(b)}))}
    longest = max(len(blocks) for blocks, _ in pages)
    x = np.zeros((len(pages), longest, len(names)), dtype=np.float32)
    y, real = np.zeros((len(pages), longest), dtype=int), np.zeros((len(pages), longest), dtype=bool)
    for i, (blocks, labels) in enumerate(pages):
        for j, block in enumerate(blocks):
            x[i, j, [names[f] for f in describe(block)]] = 1
        y[i, :len(blocks)], real[i, :len(blocks)] = labels, True
    truth = np.eye(2)[y] * real[..., None]
    both = real[:, 1:] & real[:, :-1]
    pair_truth = np.einsum("pti,ptj,pt->ij", truth[:, :-1], truth[:, 1:], both)
    flat, total = x.reshape(-1, len(names)), real.sum()
    weights, follows = np.zeros((len(names), 2)), np.zeros((2, 2))
    moments = [np.zeros_like(weights), np.zeros_like(follows), np.zeros_like(weights), np.zeros_like(follows)]
    for step in range(1, steps + 1):
        emit = np.exp((flat @ weights).reshape(*real.shape, 2).clip(-30, 30))
        emit[~real] = 1
        move = np.exp(follows)
        ahead, back = np.ones_like(emit), np.ones_like(emit)
        for t in range(longest):
            ahead[:, t] = emit[:, t] * (ahead[:, t - 1] @ move if t else 1)
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            onward = (emit[:, t + 1] * back[:, t + 1]) @ move.T
            back[:, t] = np.where(both[:, t, None], onward / onward.sum(axis=1, keepdims=True), 1)
        single = ahead * back
        single *= real[..., None] / single.sum(axis=2, keepdims=True)
        pair = ahead[:, :-1, :, None] * move * (emit[:, 1:] * back[:, 1:])[:, :, None]
        pair *= both[..., None, None] / pair.sum(axis=(2, 3), keepdims=True)
        slopes = [flat.T @ (truth - single).reshape(-1, 2) / total - penalty * weights,
                  (pair_truth - pair.sum(axis=(0, 1))) / total - penalty * follows]
        for i, (value, slope) in enumerate(zip((weights, follows), slopes)):
            moments[i] = 0.9 * moments[i] + 0.1 * slope
            moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * slope**2
            value += 0.1 * moments[i] / (1 - 0.9**step) / (np.sqrt(moments[i + 2] / (1 - 0.99**step)) + 1e-8)
    return ChainModel({f: (float(weights[i, 0]), float(weights[i, 1])) for f, i in names.items()},
                      tuple(tuple(map(float, row)) for row in follows))


def sample_pages(seeds: range) -> list[tuple[list[Block], list[bool]]]:
    """Blocks and labels of made-up pages. Their pieces are cut together, as on a
    real page, and counted one by one to carry the labels over."""
    pages = []
    for seed in seeds:
        pieces = labelled_page(seed)
        labels = [label for html, label in pieces for _ in leaf_blocks(html)]
        pages.append((leaf_blocks("".join(html for html, _ in pieces)), labels))
    return pages


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    """The model learned from 400 labelled sample pages."""
    return fit_chain_model(sample_pages(range(400)))


def main_text(html: str | None, model: ChainModel) -> str:
    """The page's article text, its blocks joined by an empty line; empty for a
    null or empty page or one without article text."""
    blocks = leaf_blocks(html) if html else []
    return "\n\n".join(b.text for b, keep in zip(blocks, model.label(blocks)) if keep)


def extract_main_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """``pages`` (html and any other columns) with text, the main text of the
    whole page, in place of html. A column text is replaced. All rows are kept,
    and each page is handled by itself."""
    fitted = model or default_model()

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, fitted) for h in html], dtype=object)

    return pages.drop("text").withColumn("text", extract("html")).drop("html")
