"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled, so the labels of tokens are derived: word beginnings
that occur far more in toxic documents than in others grade every token, and in a toxic
document the tokens of its highest grade count as toxic.  The field learns from these how
much each grade says and how toxic tokens follow each other; its forward-backward marginals
give the toxic spans of any text and, combined, the document's score.

Most tokens have grade 0.  A run of them multiplies the messages by a power of one 2x2
matrix, so the exact marginals cost only as much as a text has graded tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.llm.tables import record_batch, stored

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are counted, besides whole words.
_STARTS = (4, 5, 6, 7)
#: Lower confidence bounds of the log-odds at which the grades 1, 2, ... begin.
_GRADES = (1.8, 2.6, 3.4, 4.2, 5.0)
_REMEMBERED = 700_000


def _features(word: str) -> set[str]:
    """A word and its beginnings; the mark keeps a whole word apart from a beginning."""
    return {word + "$", *(word[:n] for n in _STARTS if len(word) >= n)}


@dataclass
class Field:
    """Grades of features, and the log weights of a toxic token: by grade, and for starting,
    ending and continuing a toxic span."""

    grades: dict[str, int]
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.known: dict[str, int] = {}

    def grade(self, chunk: str) -> int:
        """The highest grade among the words of a lower-cased stretch without blanks."""
        found = self.known.get(chunk)
        if found is None:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            found = max((self.grades.get(f, 0) for w in _WORD.findall(chunk) for f in _features(w)), default=0)
            if len(chunk) < 64:
                self.known[chunk] = found
        return found

    def graded(self, text: str | None) -> tuple[int, list[tuple[int, int]]]:
        """The number of tokens, and (place, grade) of those with a grade over 0."""
        chunks, known = (text or "").lower().split(), self.known.get
        grades = [known(c) for c in chunks]
        if None in grades:
            grades = [self.grade(c) if g is None else g for c, g in zip(chunks, grades, strict=True)]
        return len(chunks), [(i, g) for i, g in enumerate(grades) if g] if any(grades) else []


def _messages(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transition matrix, token weights by grade, and the background step (transition and
    token of grade 0)."""
    grade, (start, end, stay) = np.exp(weights[:-3]), np.exp(weights[-3:])
    moves = np.array([[1.0, start], [end, stay]])
    return moves, grade, moves * np.array([1.0, grade[0]])


def _powers(step: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``step`` to each power, divided by its largest eigenvalue's power, and the log of
    that factor."""
    values, vectors = np.linalg.eig(step)
    order = np.argsort(-values.real)
    values, vectors = values.real[order], vectors.real[:, order]
    inverse = np.linalg.inv(vectors)
    shrunk = np.stack([np.ones(len(gaps)), (values[1] / values[0]) ** gaps], 1)
    return np.einsum("ij,nj,jk->nik", vectors, shrunk, inverse), gaps * np.log(values[0])


def marginals(weights: np.ndarray, length: int, events: list[tuple[int, int]]) -> tuple[np.ndarray, float]:
    """The probability that each graded token is toxic, and the log of the partition sum
    (in which the path without toxic tokens weighs 1)."""
    moves, grade, background = _messages(weights)
    places = np.array([-1, *(p for p, _ in events), length])
    gaps, logs = _powers(background, np.diff(places) - 1)
    steps = [gap @ moves * np.array([1.0, grade[g]]) for gap, (_, g) in zip(gaps, events, strict=False)]
    forward, total = [np.array([1.0, 0.0])], float(logs.sum())
    for step in steps:
        message = forward[-1] @ step
        total += np.log(message.sum())
        forward.append(message / message.sum())
    backward = gaps[-1].sum(1)
    total += np.log(forward[-1] @ backward)
    toxic = np.empty(len(events))
    for i in range(len(events) - 1, -1, -1):
        both = forward[i + 1] * backward
        toxic[i] = both[1] / both.sum()
        backward = steps[i] @ backward
        backward = backward / backward.sum()
    return toxic, total


class Sample:
    """Documents with derived token labels, each given as (tokens, graded tokens, lowest
    grade that counts as toxic, 0 for none).

    ``gap`` and ``kind`` hold, document by document, how many background tokens come before
    each graded token, and its grade; a last entry of kind -1 holds those after it.
    ``uses`` counts how often each weight applies to a document's labels.
    """

    def __init__(self, documents: list[tuple[int, list[tuple[int, int]], int]]):
        gaps, kinds, owners = [], [], []
        self.uses = np.zeros((len(documents), len(_GRADES) + 4))
        for i, (length, events, least) in enumerate(documents):
            places = np.array([-1, *(p for p, _ in events), length])
            grades = np.array([g for _, g in events], dtype=int)
            toxic = (grades >= least) & (least > 0)
            # A toxic token starts a span unless the token just before it is toxic too.
            follows = toxic[1:] & toxic[:-1] & (np.diff(places[1:-1]) == 1)
            stays, last = int(follows.sum()), bool(len(events) and toxic[-1] and places[-2] == length - 1)
            self.uses[i, : len(_GRADES) + 1] = np.bincount(grades[toxic], minlength=len(_GRADES) + 1)
            self.uses[i, -3:] = toxic.sum() - stays, toxic.sum() - stays - last, stays
            gaps.append(np.diff(places) - 1)
            kinds.append(np.append(grades, -1))
            owners.append(np.full(len(events) + 1, i))
        self.gap, self.kind, self.owner = (np.concatenate([*parts, np.zeros(0, int)]) for parts in (gaps, kinds, owners))


def _partition_logs(steps: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """The log of the partition sum of each document, from its 2x2 steps in order.
    Neighbouring steps are multiplied until each document has one left."""
    logs = np.zeros(count)
    while True:
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        size = steps.sum((1, 2))
        logs += np.bincount(owner, np.log(size), count)
        steps = steps / size[:, None, None]
        if len(first) == len(owner):
            return logs + np.log(steps[:, 0].sum(1))
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        left = np.flatnonzero(place % 2 == 0)
        paired = np.r_[place, 0][left + 1] % 2 == 1
        joined = steps[left]
        joined[paired] = joined[paired] @ steps[left[paired] + 1]
        steps, owner = joined, owner[left]


def _loss(weights: np.ndarray, sample: Sample, ridge: float = 0.01) -> float:
    """Mean negative log-likelihood of the derived token labels."""
    moves, grade, background = _messages(weights)
    gaps, of = np.unique(sample.gap, return_inverse=True)
    powers, logs = _powers(background, gaps)
    after = np.stack([np.eye(2), *(moves * np.array([1.0, g]) for g in grade)])
    total = _partition_logs(powers[of] @ after[sample.kind + 1], sample.owner, len(sample.uses))
    total += np.bincount(sample.owner, logs[of], len(sample.uses))
    return float((total - sample.uses @ weights).mean() + ridge * (weights**2).mean())


def _minimised(loss, weights: np.ndarray, steps: int = 60) -> np.ndarray:
    """Quasi-Newton descent (BFGS) with difference quotients; there are nine weights."""

    def slope(w: np.ndarray) -> np.ndarray:
        return np.array([(loss(w + d) - loss(w - d)) / 2e-4 for d in 1e-4 * np.eye(len(w))])

    curve, value, grad = np.eye(len(weights)), loss(weights), slope(weights)
    for _ in range(steps):
        move, size = -curve @ grad, 1.0
        move *= min(1.0, 2.0 / (np.abs(move).max() + 1e-12))
        while (new := loss(weights + size * move)) > value + 1e-4 * size * (grad @ move) and size > 1e-4:
            size /= 2
        if value - new < 1e-7:
            break
        moved, old = size * move, grad
        weights, value, grad = weights + moved, new, slope(weights + moved)
        turned = grad - old
        if (scale := turned @ moved) > 1e-12:
            left = np.eye(len(weights)) - np.outer(moved, turned) / scale
            curve = left @ curve @ left.T + np.outer(moved, moved) / scale
    return weights


def fit(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, fitted_rows: int = 1500, least: int = 3
) -> Field:
    """A field from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``sample_rows`` labelled documents are read, of which up to ``fitted_rows`` fit
    the weights, all with their whole texts.  Copies count once, as toxic if any of them is
    labelled so.  A feature needs ``least`` toxic documents.  Without toxic or without other
    documents nothing is graded and every score is 0.
    """
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    rows = stored(labelled.where("text is not null").groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        size = [0, 0]
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(_WORD.findall(text.lower()))
                found[toxic > 0].update({f for w in words for f in _features(w)})
                size[toxic > 0] += 1
        yield record_batch([("", *size), *((f, found[0][f], n) for f, n in found[1].items())], "feature string, other long, toxic long")
        yield record_batch([(f, n, 0) for f, n in found[0].items() if f not in found[1]], "feature string, other long, toxic long")

    counts = (
        rows.mapInArrow(count, "feature string, other long, toxic long")
        .groupBy("feature")
        .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= least) & (F.col("toxic") > F.col("other")) | (F.col("feature") == ""))
        .collect()
    )
    sizes = next(((r["other"], r["toxic"]) for r in counts if r["feature"] == ""), (0, 0))
    grades = {}
    for feature, other, toxic in counts:
        odds = np.log((toxic + 0.5) / (sizes[1] + 1)) - np.log((other + 0.5) / (sizes[0] + 1))
        bound = odds - 1.64 * np.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))
        if feature and (grade := int(np.searchsorted(_GRADES, bound, side="right"))):
            grades[feature] = grade
    start = np.array([-6.0, *([0.0] * len(_GRADES)), -1.0, 0.0, 0.0])
    if not all(sizes) or not grades:
        return Field({}, start)
    field = Field(grades, start)

    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                length, tokens = field.graded(text)
                top = max((g for _, g in tokens), default=0) if toxic > 0 else 0
                found.append((length, " ".join(f"{p}:{g}" for p, g in tokens), top))
            yield record_batch(found, "length long, tokens string, top int")

    sample = [
        (r["length"], [tuple(map(int, t.split(":"))) for t in r["tokens"].split()], r["top"])
        for r in rows.orderBy(F.xxhash64("text")).limit(fitted_rows).mapInArrow(events, "length long, tokens string, top int").collect()
    ]
    field.weights = _minimised(lambda w, arrays=Sample(sample): _loss(w, arrays), start)
    return Field(grades, field.weights)


SCORES = "doc_id long, score double, spans string"


def score_toxicity(docs: DataFrame, field: Field, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` of every row of ``docs``.

    The score is the chance that at least one token is toxic: that of any path but the one
    without toxic tokens, which weighs 1 in the partition sum.
    Spans are ``start:end`` in code points, comma-joined, of tokens at least ``least``
    likely to be toxic.  Null and empty texts score 0 and have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                length, events = model.graded(text)
                if not events:
                    rows.append((doc_id, 0.0, ""))
                    continue
                toxic, log_total = marginals(model.weights, length, events)
                places = {p for (p, _), t in zip(events, toxic, strict=True) if t >= least}
                tokens = enumerate(re.finditer(r"\S+", text)) if places else ()
                spans = ",".join(f"{m.start()}:{m.end()}" for i, m in tokens if i in places)
                rows.append((doc_id, float(-np.expm1(-max(log_total, 0.0))), spans))
            yield record_batch(rows, SCORES)

    return docs.select("doc_id", "text").mapInArrow(score, SCORES)
