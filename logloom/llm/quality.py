"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few figures, such as the share of distinct words.
For each figure the model has a lookup table over value bins, and for a few
pairs of figures a table over pairs of bins.  The tables are learned by
boosting shallow trees on one figure after the other, round by round.  A score
is the sum of the table entries, so it shows what each figure adds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import text_or_empty

FIGURES = ("log_bytes", "bytes_per_word", "distinct_words", "commonest_word", "words_per_line", "distinct_lines",
           "upper_case", "digits", "full_stops", "commas", "brackets", "other_marks", "beyond_ascii", "white_space")
_BINS, _PAIR_BINS, _PAIRS = 48, 12, 6
_ROUNDS, _PAIR_ROUNDS, _RATE, _LEAF_ROWS = 80, 40, 0.25, 5
_UPPER, _DIGITS, _WHITE = slice(65, 91), slice(48, 58), [9, 10, 11, 12, 13, 32]
_BRACKETS = [ord(c) for c in "()[]{}<>"]
_OTHER = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "()[]{}<>.,"]


def figures_of(text: str) -> tuple[float, ...]:
    """The figures of a text, in the order of ``FIGURES``; all 0 for an empty text."""
    if not text:
        return (0.0,) * len(FIGURES)
    data = text.encode("utf-8", "replace")
    seen, size = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256), len(data)
    words, lines = text.split(), text.split("\n")
    counted = Counter(words)
    n = max(len(words), 1)
    return (
        math.log1p(size), size / n, len(counted) / n, max(counted.values(), default=0) / n, n / len(lines),
        len(set(lines)) / len(lines), seen[_UPPER].sum() / size, seen[_DIGITS].sum() / size, seen[46] / n,
        seen[44] / n, seen[_BRACKETS].sum() / size, seen[_OTHER].sum() / size, seen[128:].sum() / size,
        seen[_WHITE].sum() / size,
    )


def _grow(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """A shallow tree over a grid of bins: its value in each bin, and its gain.

    Each step cuts the grid once, along the axis and at the place that gain
    most, if both sides keep enough rows.
    """
    total = slope.sum() ** 2 / (weight.sum() + 1.0)
    best = None
    if depth:
        for axis in range(slope.ndim):
            others = tuple(a for a in range(slope.ndim) if a != axis)
            s, w, r = (np.cumsum(grid.sum(axis=others))[:-1] for grid in (slope, weight, rows))
            gain = s ** 2 / (w + 1.0) + (slope.sum() - s) ** 2 / (weight.sum() - w + 1.0) - total
            gain = np.where((r >= _LEAF_ROWS) & (rows.sum() - r >= _LEAF_ROWS), gain, 0.0)
            if gain.size and gain.max() > 1e-9 and (best is None or gain.max() > best[0]):
                best = gain.max(), axis, int(gain.argmax()) + 1
    if best is None:
        return np.full(slope.shape, slope.sum() / (weight.sum() + 1.0)), total
    _, axis, cut = best
    parts = [_grow(*(np.split(grid, [cut], axis=axis)[side] for grid in (slope, weight, rows)), depth - 1)
             for side in (0, 1)]
    return np.concatenate([value for value, _ in parts], axis=axis), sum(gain for _, gain in parts)


@dataclass
class AdditiveModel:
    """Lookup tables per figure and per pair of figures."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, figures: np.ndarray, pairs: bool) -> list[np.ndarray]:
        edges = self.pair_edges if pairs else self.edges
        return [np.searchsorted(e, figures[:, i], side="right") for i, e in enumerate(edges)]

    def scores(self, figures: np.ndarray) -> np.ndarray:
        total = np.full(len(figures), self.base)
        single, paired = self.bins(figures, False), self.bins(figures, True)
        for of, table in self.tables.items():
            total += table[tuple((single if len(of) == 1 else paired)[i] for i in of)]
        return 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30)))


def fit_additive_model(figures: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Learns the tables from one row of figures and one mark (0 or 1) per text.

    With fewer than two kinds of marks the score is the same for all texts.
    """
    share = (good.sum() + 1.0) / (len(good) + 2.0)
    model = AdditiveModel(math.log(share / (1 - share)))
    if len(np.unique(good)) < 2:
        return model
    cuts = lambda n: [np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1])) for column in figures.T]
    model.edges, model.pair_edges = cuts(_BINS), cuts(_PAIR_BINS)
    score = np.full(len(good), model.base)

    def tree(of: tuple[int, ...], bins: list[np.ndarray], depth: int) -> tuple[np.ndarray, float]:
        edges = model.edges if len(of) == 1 else model.pair_edges
        shape = tuple(len(edges[i]) + 1 for i in of)
        at = np.ravel_multi_index(tuple(bins[i] for i in of), shape)
        chance = 1.0 / (1.0 + np.exp(-score))
        grids = (np.bincount(at, weights=w, minlength=math.prod(shape)).reshape(shape)
                 for w in (good - chance, chance * (1 - chance), np.ones(len(good))))
        return _grow(*grids, depth)

    def boost(terms: list[tuple[int, ...]], bins: list[np.ndarray], rounds: int, depth: int) -> None:
        for _ in range(rounds):
            for of in terms:
                step = _RATE * tree(of, bins, depth)[0]
                model.tables[of] = model.tables.get(of, 0.0) + step
                score[:] += step[tuple(bins[i] for i in of)]

    boost([(i,) for i in range(figures.shape[1])], model.bins(figures, False), _ROUNDS, 2)
    paired = model.bins(figures, True)
    gains = {pair: tree(pair, paired, 3)[1] for pair in combinations(range(figures.shape[1]), 2)}
    boost(sorted(gains, key=gains.get, reverse=True)[:_PAIRS], paired, _PAIR_ROUNDS, 3)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_column: str = "doc_id",
                        text_column: str = "text", label_column: str = "quality") -> AdditiveModel:
    """Learns text quality from labelled documents.

    At most ``max_rows`` labels are used, chosen by a hash of their id; only
    their figures leave the executors.  Null ids and labels are ignored; a
    document labelled more than once has the majority's label.
    """
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("good")).dropna()
    chosen = marks.groupBy("id").agg((F.avg("good") > 0.5).cast("double").alias("good")).orderBy(
        F.xxhash64("id"), "id").limit(max_rows)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "figures": [figures_of(t) for t in batch["text"]]})

    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("good", "text").mapInPandas(
        describe, "good double, figures array<double>").toPandas()
    figures = np.array(rows["figures"].tolist(), dtype=float).reshape(-1, len(FIGURES))
    return fit_additive_model(figures, rows["good"].to_numpy(dtype=float))


def quality_score(model: AdditiveModel, text: str | Column = "text") -> Column:
    """The chance from 0 to 1 that a text is good; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        figures = np.array([figures_of(t) for t in texts], dtype=float).reshape(-1, len(FIGURES))
        return pd.Series(model.scores(figures))

    return score(text_or_empty(text))
