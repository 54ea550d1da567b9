"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  The model of each category sees
the words of a text and the probabilities of all earlier categories.  For
training, those probabilities come from models that have not seen the text
(out-of-fold predictions), so later models learn how far to trust them.

Labels only tell toxic texts from others.  The kinds of abuse before the last
category are learned from the toxic texts: their telling words fall into groups
that tend to stand together.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import text_or_empty

# Words are hashed into so many slots, which bounds the size of the models.
_SLOTS = 1 << 17
_FOLDS = 3
_BLOCK_ROWS = 1000
_RIDGE = 0.3
# A word tells of a category if its texts are marked this many standard deviations more or less often than all.
_TELLING = 3.0
# The kinds of abuse are told apart by so many of the most frequent telling words.
_KIND_WORDS = 256
CATEGORIES = ["abuse_1", "abuse_2", "toxic"]


def word_slots(text: str | Column) -> Column:
    """The slots of the distinct words of a text and of the first letters of each.

    Words are runs of letters in lower case.  The first five letters stand for
    all forms of a word, and count once for each form in the text.
    """
    words = F.array_distinct(F.split(F.lower(text), "[^\\p{L}]+"))
    slot = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(_SLOTS)).cast("int")
    return F.concat(F.transform(words, lambda word: slot(word)),
                    F.transform(words, lambda word: slot(F.lit("starts"), F.substring(word, 1, 5))))


class SparseRows:
    """Rows of slots, each row scaled to length 1, with dense columns beside them.

    Works through blocks of rows, so that little memory is needed besides the
    slots themselves.
    """

    def __init__(self, slots: list[np.ndarray]):
        sizes = np.array([len(s) for s in slots], dtype=np.int64)
        self.slots = np.concatenate(slots).astype(np.int32) if len(slots) else np.zeros(0, np.int32)
        self.ends, self.sizes = np.concatenate([[0], np.cumsum(sizes)]), sizes
        self.scale = 1 / np.sqrt(np.maximum(sizes, 1))
        self.dense = np.ones((len(slots), 1))
        self.kept_blocks = None

    def telling(self, marks: np.ndarray, known: np.ndarray) -> SparseRows:
        """The same rows with only the slots that tell of the marks in the rows where ``known`` is 1.

        Most words are as common in marked texts as in others.  Without them a
        model learns faster and is misled less by chance.  Rows keep their scale.
        """
        seen, marked = np.zeros(_SLOTS), np.zeros(_SLOTS)
        for rows, slots, row in self._blocks():
            seen += np.bincount(slots, known[rows][row], minlength=_SLOTS)
            marked += np.bincount(slots, (known * marks)[rows][row], minlength=_SLOTS)
        share = (known * marks).sum() / max(known.sum(), 1)
        spread = np.sqrt(share * (1 - share) * seen)
        kept = (np.abs(marked - share * seen) >= _TELLING * spread) & (spread > 0)
        few = copy.copy(self)
        few.slots = self.slots[kept[self.slots]]
        few.sizes = np.zeros_like(self.sizes)
        for rows, slots, row in self._blocks():
            few.sizes[rows] = np.bincount(row[kept[slots]], minlength=rows.stop - rows.start)
        few.ends = np.concatenate([[0], np.cumsum(few.sizes)])
        few.kept_blocks = [(block, slots.astype(np.int64), row) for block, slots, row in few._blocks()]
        return few

    def add_column(self, column: np.ndarray) -> None:
        self.dense = np.column_stack([self.dense, column])

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        if self.kept_blocks is not None:
            yield from self.kept_blocks
            return
        for start in range(0, len(self.sizes), _BLOCK_ROWS):
            rows = slice(start, min(start + _BLOCK_ROWS, len(self.sizes)))
            yield (rows, self.slots[self.ends[rows.start]:self.ends[rows.stop]],
                   np.repeat(np.arange(rows.stop - rows.start), self.sizes[rows]))

    def times(self, weights: np.ndarray) -> np.ndarray:
        total = self.dense @ weights[_SLOTS:]
        for rows, slots, row in self._blocks():
            total[rows] += self.scale[rows] * np.bincount(row, weights[slots], minlength=rows.stop - rows.start)
        return total

    def back(self, values: np.ndarray) -> np.ndarray:
        total = np.zeros(_SLOTS)
        for rows, slots, row in self._blocks():
            total += np.bincount(slots, (self.scale[rows] * values[rows])[row], minlength=_SLOTS)
        return np.concatenate([total, self.dense.T @ values])


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_linear(rows: SparseRows, marks: np.ndarray, known: np.ndarray, steps: int = 6, inner: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps, each solved by conjugate gradients.

    Learns only from the rows where ``known`` is 1; it is 0 elsewhere.  A step
    need only be rough while the weights are far off, so its solution stops at
    a tenth of the slope, and all steps stop once the slope is nearly level.
    Slots that do not tell of the marks get no weight.
    """
    rows = rows.telling(marks, known)
    weights, steepest = np.zeros(_SLOTS + rows.dense.shape[1]), 0.0
    for _ in range(steps):
        chance = _chance(rows.times(weights))
        curve = known * (chance * (1 - chance) + 1e-6)
        rest = rows.back(known * (marks - chance)) - _RIDGE * weights
        step, way, size = np.zeros_like(weights), rest.copy(), rest @ rest
        steepest, enough = max(steepest, size), 0.01 * size
        if size <= 1e-6 * steepest:
            break
        for _ in range(inner):
            if size <= enough:
                break
            bent = rows.back(curve * rows.times(way)) + _RIDGE * way
            far = size / (way @ bent)
            step, rest = step + far * way, rest - far * bent
            size, before = rest @ rest, size
            way = rest + size / before * way
        weights += step
    return weights


def best_threshold(chances: np.ndarray, marks: np.ndarray) -> float:
    """The chance from which on texts are best called toxic, by the F1 score on marked texts.

    Lies halfway to the next lower chance; 0.5 if all marks are the same.
    """
    if len(np.unique(marks)) < 2:
        return 0.5
    order = np.argsort(-chances, kind="stable")
    ranked, called = chances[order], np.arange(1, len(marks) + 1)
    last = int((2 * np.cumsum(marks[order]) / (called + marks.sum())).argmax())
    return float(ranked[last] + ranked[min(last + 1, len(ranked) - 1)]) / 2


def kinds_of_abuse(rows: SparseRows, toxic: np.ndarray) -> np.ndarray:
    """One column of marks for each of two kinds of toxic texts.

    The main direction in which the telling words of toxic texts vary puts
    words that stand together on one side; a text is of the kind on whose side
    its words lie.  Without toxic texts that differ, all are of the second kind.
    """
    few, marked = rows.telling(toxic, np.ones(len(toxic))), np.flatnonzero(toxic)
    said = [few.slots[few.ends[row]:few.ends[row + 1]] for row in marked]
    counts = np.bincount(np.concatenate(said), minlength=_SLOTS) if said else np.zeros(_SLOTS)
    chosen = np.argsort(-counts, kind="stable")[:_KIND_WORDS]
    place = np.full(_SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    words = np.zeros((len(marked), len(chosen)))
    for number, slots in enumerate(said):
        words[number, place[slots][place[slots] >= 0]] = 1
    kinds = np.zeros((len(toxic), 2))
    if len(marked):
        apart = words - words.mean(axis=0)
        main = np.linalg.eigh(apart.T @ apart)[1][:, -1]
        # The sign of a direction is arbitrary; the word that tells most is put on the first side.
        side = apart @ main * np.sign(main[np.abs(main).argmax()])
        first = side > 1e-9
        kinds[marked[first], 0], kinds[marked[~first], 1] = 1, 1
    return kinds


class ToxicityChain:
    """The weights of each category's model, in order, and the threshold of the last one."""

    def __init__(self) -> None:
        self.weights, self.threshold = [], 0.5

    def fit(self, slots: list[np.ndarray], toxic: np.ndarray) -> None:
        """Learns from the slots of each text and its mark, 1 if toxic."""
        rows, fold = SparseRows(slots), np.arange(len(slots)) % _FOLDS
        for target in (*kinds_of_abuse(rows, toxic).T, toxic):
            unseen = np.zeros(len(slots))
            self.weights.append(fit_linear(rows, target, np.ones(len(slots))))
            for held in range(_FOLDS):
                weights = fit_linear(rows, target, (fold != held).astype(float))
                unseen[fold == held] = _chance(rows.times(weights))[fold == held]
            rows.add_column(unseen)
        self.threshold = best_threshold(unseen, target)

    def chances(self, slots: list[np.ndarray]) -> np.ndarray:
        """One column of probabilities per category."""
        rows = SparseRows(slots)
        for weights in self.weights:
            rows.add_column(_chance(rows.times(weights)))
        return rows.dense[:, 1:]


def train_toxicity_chain(texts: DataFrame, marks: DataFrame, max_rows: int = 20_000) -> ToxicityChain:
    """Trains a chain on texts (doc_id, text) and marks (doc_id, mark: 1 toxic, 0 not; one row per id).

    At most ``max_rows`` marks are used, chosen by a hash of their id before
    any text is read; only hashed words leave the executors.  Of several texts
    with one id, one is used.
    """
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    found = texts.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.struct(word_slots("text").alias("slots"), "mark").alias("row"))
    rows = found.groupBy("doc_id").agg(F.min("row").alias("row")).select("row.*").toArrow()
    # As Arrow arrays the slots take four bytes each, not a Python object.
    slots = rows.column("slots").combine_chunks()
    ends = np.cumsum(slots.value_lengths().to_numpy(zero_copy_only=False))[:-1].astype(np.int64)
    chain = ToxicityChain()
    chain.fit(np.split(slots.flatten().to_numpy(), ends) if len(slots) else [],
              rows.column("mark").to_numpy().astype(float))
    return chain


def toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             label_column: str = "toxic", threshold: float | None = None) -> DataFrame:
    """The chance of each kind of abuse in every document.

    ``labels`` marks some documents as toxic (1) or not (0).  Returns doc_id,
    the chances abuse_1 and abuse_2 of two learned kinds of abuse and toxic of
    any, and is_toxic, by ``threshold`` or else by the chance that parts the
    marked documents best.  Null texts count as empty; an empty table gives no rows;
    null labels and labels without a document are ignored, and without any
    label every chance is one half; repeated rows are returned as often as
    they occur; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    marks = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("mark")).dropna()
    marks = marks.groupBy("doc_id").agg(F.max("mark").alias("mark"))
    chain = train_toxicity_chain(texts, marks)

    @F.pandas_udf(", ".join(f"{category} double" for category in CATEGORIES))
    def score(slots: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.chances(list(slots)), columns=CATEGORIES)

    return texts.select("doc_id", score(word_slots("text")).alias("chance")).select(
        "doc_id", "chance.*", (F.col("chance.toxic") >= (chain.threshold if threshold is None else threshold)).alias("is_toxic"))
