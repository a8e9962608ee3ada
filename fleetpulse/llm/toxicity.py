"""Severity of abuse in text by cumulative-link ordinal regression.

One weight per text feature serves all grades; ordered thresholds divide the weighted sum into
grades: P(grade <= k) = logistic(threshold_k - weights . features). The expected grade is the
severity that a document is given.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most.
MAX_LABELLED = 20_000
GRADES = 3
_BUCKETS = 1 << 22
_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[int]:
    """Hashed words and word beginnings of a text, each once, without case."""
    words = set(_WORD.findall((text or "").lower()))
    parts = words | {f"{w[:4]}*" for w in words} | {f"{w[:5]}**" for w in words}
    return {crc32(p.encode("utf-8", "surrogatepass")) % _BUCKETS for p in parts}


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature and the thresholds between grades 0 to `len(thresholds)`."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def at_least(self, text: str | None) -> np.ndarray:
        """Probability of grade 1 and up, 2 and up, and so on."""
        get = self.weights.get
        total = sum(get(x, 0.0) for x in features(text))
        return 1 / (1 + np.exp(np.array(self.thresholds) - total))


def grades_of(flagged: np.ndarray, markers: np.ndarray) -> np.ndarray:
    """Ordered grades from yes-or-no labels: 0 for documents not flagged, the others in thirds by
    how many different marker words they have."""
    grades = np.zeros(len(flagged), dtype=np.int64)
    if flagged.any():
        cuts = np.quantile(markers[flagged], [i / GRADES for i in range(1, GRADES)])
        grades[flagged] = 1 + np.searchsorted(cuts, markers[flagged], side="left")
    return grades


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, steps: int = 400, decay: float = 1e-3):
    """Weights and ordered thresholds of greatest likelihood, given the places of set features."""
    top = int(grades.max())
    weights, free = np.zeros(width), np.concatenate([[2.0], np.zeros(top - 1)])
    moments = [np.zeros(width + top), np.zeros(width + top)]
    n, k = len(grades), np.arange(1, top + 1)
    for step in range(1, steps + 1):
        # Gaps between thresholds are exponentials, so the order can't be lost.
        gaps = np.exp(free[1:])
        thresholds = free[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        total = np.bincount(rows, weights=weights[columns], minlength=n)
        reach = np.ones((n, top + 2))  # P(grade >= k) for k from 0 to top + 1
        reach[:, 1:-1] = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -30, 30)))
        reach[:, -1] = 0
        slope = reach * (1 - reach)
        at = np.arange(n)
        chance = np.maximum(reach[at, grades] - reach[at, grades + 1], 1e-12)
        by_total = (slope[at, grades] - slope[at, grades + 1]) / chance
        by_threshold = (
            -slope[:, 1:-1] * ((grades[:, None] == k).astype(float) - (grades[:, None] == k - 1)) / chance[:, None]
        ).sum(axis=0)
        by_free = np.concatenate([[by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * gaps])
        ascent = np.concatenate([np.bincount(columns, weights=by_total[rows], minlength=width), by_free]) / n
        ascent[:width] -= decay * weights / 10
        moments[0] = 0.9 * moments[0] + 0.1 * ascent
        moments[1] = 0.99 * moments[1] + 0.01 * ascent**2
        move = 0.1 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights += move[:width]
        free += move[width:]
    return weights, free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])


def fit_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, width: int = 2000) -> SeverityModel:
    """A model from documents and labels (`doc_id, toxic`).

    Fits on at most `max_labelled` labels, chosen by a hash of `doc_id`, and on the `width`
    features that tell flagged documents best from others. Labels without value or document
    are left out. Without any flagged document, every text has severity 0.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).dropna()
        .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(max_labelled)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.fromiter(features(x.as_py()), dtype=np.int32) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"])

    # `chosen` has max_labelled rows of two numbers at most.
    labelled = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled"])
    # One text for each label, however many rows repeat its document.
    labelled = labelled.groupBy("labelled", "toxic").agg(F.min_by("text", F.xxhash64("text")).alias("text")).select("toxic", "text")
    table = labelled.mapInArrow(run, "toxic int, features array<int>").toArrow()
    flagged = table["toxic"].to_numpy() > 0
    if not flagged.any():
        return SeverityModel({}, (np.inf,))
    # By batches, so that only the features that tell documents apart are held for all of them.
    bad, every, starts = np.zeros(_BUCKETS, np.int64), np.zeros(_BUCKETS, np.int64), [0]
    for batch in table.to_batches():
        lengths = batch["features"].value_lengths().to_numpy(zero_copy_only=False)
        places = batch["features"].flatten().to_numpy()
        toxic = flagged[starts[-1] : starts[-1] + batch.num_rows]
        bad += np.bincount(places[np.repeat(toxic, lengths)], minlength=_BUCKETS)
        every += np.bincount(places, minlength=_BUCKETS)
        starts.append(starts[-1] + batch.num_rows)
    share = flagged.mean()
    telling = (bad - every * share) / np.sqrt(every * share * (1 - share) + 1)
    best = np.argsort(-np.abs(telling), kind="stable")[:width]
    best = best[every[best] >= 3]
    index = np.full(_BUCKETS, -1, dtype=np.int32)
    index[best] = np.arange(len(best))
    found = []
    for batch, start in zip(table.to_batches(), starts, strict=False):
        lengths = batch["features"].value_lengths().to_numpy(zero_copy_only=False)
        column = index[batch["features"].flatten().to_numpy()]
        row = np.repeat(np.arange(start, start + batch.num_rows, dtype=np.int32), lengths)
        found.append((row[column >= 0], column[column >= 0]))
    rows, columns = (np.concatenate(x) for x in zip(*found, strict=True))
    marks = (bad[best] > 0.5 * every[best]) & (telling[best] > 3)
    grades = grades_of(flagged, np.bincount(rows, weights=marks[columns], minlength=len(flagged)))
    weights, thresholds = fit_ordinal(rows, columns, grades, len(best))
    return SeverityModel(dict(zip(best.tolist(), weights.tolist(), strict=True)), tuple(thresholds.tolist()))


def with_severity(docs: DataFrame, model: SeverityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every document with `severity`, the expected grade, and `toxic`: whether
    a grade above 0 is likelier than not. A null or empty text is scored as one without words."""
    fields = [docs.schema[c] for c in keep]
    schema = type(docs.schema)([*fields]).add("severity", "double").add("toxic", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = [model.at_least(x.as_py()) for x in batch["_scored"]]
            kept = [batch[c] for c in keep]
            scores = [pa.array([float(x.sum()) for x in reach], pa.float64()), pa.array([bool(x[0] > 0.5) for x in reach], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*kept, *scores], [*keep, "severity", "toxic"])

    return docs.select(*keep, F.col("text").alias("_scored")).mapInArrow(run, schema)
