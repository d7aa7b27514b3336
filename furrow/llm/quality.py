"""Text quality as a generalised additive model with pairwise interactions.

Each text is described by a few measures, cut into bins. Boosting goes round the measures in turn
and fits a shallow tree to one of them at a time; the trees of a measure add up to one lookup table,
and those of a pair of measures to a two-way table. A score is then a sum of table entries.
"""

from __future__ import annotations

import itertools
import operator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:?'\"-()"
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
MEASURES = (
    "log_chars", "word_chars", "distinct_words", "repeated_words", "upper", "digits", "stops", "symbols",
    "lone_symbols", "line_chars", "distinct_lines",
)
TRAINING_ROWS = 20_000


def measure_text(text: str | None) -> list[float]:
    """The measures of one text, null like an empty one."""
    text = text or ""
    raw, words, lines = text.encode("utf-8", "replace"), text.split(), text.split("\n")
    size, count = max(1, len(raw)), max(1, len(words))
    share = lambda characters: (len(raw) - len(raw.translate(None, characters))) / size
    distinct = set(words)
    return [
        float(np.log1p(len(text))),
        len(text) / count,
        len(distinct) / count,
        sum(map(operator.eq, words, itertools.islice(words, 1, None))) / count,
        share(UPPER),
        share(DIGITS),
        share(STOPS),
        share(SYMBOLS),
        raw.count(b" | ") / count,
        len(text) / len(lines),
        len(set(lines)) / len(lines),
    ]


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one double column per measure for every document, read as a whole."""
    schema = "doc_id bigint, " + ", ".join(f"{name} double" for name in MEASURES)

    def measure(batches):
        for batch in batches:
            rows = [measure_text(text) for text in batch.column("text").to_pylist()]
            columns = np.array(rows, dtype=float).reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *MEASURES])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(measure, schema)


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """Newton steps per bin of a shallow tree over one measure's bins."""
    def gain(s, c):
        return s * s / (c + smooth)

    if depth and len(slope) > 1:
        s, c = np.cumsum(slope), np.cumsum(curve)
        gains = gain(s[:-1], c[:-1]) + gain(s[-1] - s[:-1], c[-1] - c[:-1]) - gain(s[-1], c[-1])
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > 1e-9:
            return np.concatenate([_tree(slope[:cut], curve[:cut], depth - 1, smooth), _tree(slope[cut:], curve[cut:], depth - 1, smooth)])
    return np.full(len(slope), slope.sum() / (curve.sum() + smooth))


def _quadrants(slope: np.ndarray, curve: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """Gain and Newton steps of the best tree that cuts each of two measures once."""
    s, c = slope.cumsum(0).cumsum(1), curve.cumsum(0).cumsum(1)

    def corners(x):
        a = x[:-1, :-1]
        b, d = x[:-1, -1:] - a, x[-1:, :-1] - a
        return np.stack([a, b, d, x[-1, -1] - a - b - d])

    s4, c4 = corners(s), corners(c)
    if s4.size == 0:
        return 0.0, np.zeros_like(slope)
    gains = (s4**2 / (c4 + smooth)).sum(0)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    steps = s4[:, i, j] / (c4[:, i, j] + smooth)
    table = np.empty_like(slope)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = steps
    return float(gains[i, j] - s[-1, -1] ** 2 / (c[-1, -1] + smooth)), table


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class AdditiveModel:
    """Lookup tables per measure and per pair of measures."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, rows[:, i], side="right") for i, edges in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 per row of measures."""
        if not self.edges:
            return np.full(len(rows), _chance(np.array(self.base)))
        bins = self.bins(rows)
        margin = self.base + sum(table[own] for table, own in zip(self.tables, bins))
        for (i, j), table in self.pairs.items():
            margin = margin + table[bins[i], bins[j]]
        return _chance(margin)


def fit_model(rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 120, pairs: int = 8,
              pair_rounds: int = 40, rate: float = 0.1, smooth: float = 1.0) -> AdditiveModel:
    """Fit by cyclic boosting: single measures first, then the pairs that explain most of the rest.

    Without rows every text scores 0.5; with one label only, near that label.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, cuts)) for column in rows.T]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    own, margin = model.bins(rows), np.full(len(rows), model.base)
    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            chance = _chance(margin)
            slope = np.bincount(own[i], labels - chance, len(table))
            curve = np.bincount(own[i], chance * (1 - chance), len(table))
            step = rate * _tree(slope, curve, 2, smooth)
            table += step
            margin += step[own[i]]

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        chance, cell = _chance(margin), own[i] * shape[1] + own[j]
        slope = np.bincount(cell, labels - chance, shape[0] * shape[1]).reshape(shape)
        curve = np.bincount(cell, chance * (1 - chance), shape[0] * shape[1]).reshape(shape)
        return _quadrants(slope, curve, smooth)

    ranked = sorted(itertools.combinations(range(len(model.tables)), 2), key=lambda pair: -pair_tree(*pair)[0])
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in ranked[:pairs]}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            step = rate * pair_tree(i, j)[1]
            table += step
            margin += step[own[i], own[j]]
    return model


def training_labels(labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``training_rows`` labelled ids at most, chosen by a hash of the ids.

    ``labels`` holds ``doc_id`` and ``quality``; rows whose quality is neither 0 nor 1 are left out.
    """
    known = labels.select(F.col("doc_id").cast("bigint"), "quality").where("quality IN (0, 1)")
    share = min(1.0, training_rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def train_quality(measures: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on the measured documents that ``training_labels`` chose."""
    rows = measures.join(labels, "doc_id").select(*MEASURES, "quality").toPandas().to_numpy(dtype=float)
    return fit_model(rows[:, :-1], rows[:, -1])


def score_quality(measures: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score``, the chance of good quality from 0 to 1, per row of ``measures``."""
    def score(batches):
        for batch in batches:
            rows = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in MEASURES], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))], names=["doc_id", "score"])

    return measures.mapInArrow(score, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, chosen where they lie."""
    def keep(batches):
        for batch in batches:
            rows = np.array([measure_text(text) for text in batch.column("text").to_pylist()], dtype=float).reshape(-1, len(MEASURES))
            yield batch.filter(pa.array(model.score(rows) >= least))

    return docs.mapInArrow(keep, docs.schema)
