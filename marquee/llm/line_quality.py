"""Document quality from a linear-chain conditional random field over lines.

Each line gets features of its own and of the lines beside it. The chain labels every line good or
bad; what it has learned about neighbouring labels lets clear lines decide unclear ones. A document's
score is the mean of its lines' chances of being good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of each kind; a feature is the share of a line that they make up.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~=+_{}[]\\/", b"|", b"!?", b".,;:'\"()-")
N_OWN = len(KINDS) + 6
N_FEATURES = 3 * N_OWN + 1


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and weights of a text's lines; a text without characters is one empty line."""
    lines = text.split(b"\n")
    earlier: set[bytes] = set()
    own = np.zeros((len(lines) + 2, N_OWN), np.float32)
    weights = np.empty(len(lines), np.float32)
    for i, line in enumerate(lines, 1):
        size = len(line)
        weights[i - 1] = size + 1
        if not size:
            own[i, -1] = 1
            continue
        words = line.split()
        count = len(words) or 1
        own[i] = [
            *[(size - len(line.translate(None, kind))) / size for kind in KINDS],
            min(size, 1000) ** 0.5 / 30,
            min(size / count, 30) / 10,
            1 - len(set(words)) / count,
            size > 20 and line in earlier,
            line[-1] in b".!?",
            0,
        ]
        earlier.add(line)
    return np.hstack([own[1:-1], own[:-2], own[2:], np.ones((len(lines), 1), np.float32)]), weights


@dataclass
class LineModel:
    """Weights of the features for 'good' against 'bad', and of the four pairs of neighbours."""

    weights: np.ndarray
    pairs: np.ndarray


class Chains:
    """Several documents' lines, put together by position, so that one step serves all documents."""

    def __init__(self, lengths: np.ndarray):
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        position = np.arange(len(self.doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.active = np.bincount(position)
        self.start = np.append(0, np.cumsum(self.active))
        self.slot = self.start[position] + rank[self.doc]

    def marginals(self, model: LineModel, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance of being good, in line order, and the expected pairs of neighbours."""
        node = np.ones((len(evidence), 2))
        node[self.slot, 1] = np.exp(np.clip(evidence, -30, 30))
        step, start, active = np.exp(model.pairs), self.start, self.active
        forward, backward = node / node.sum(1, keepdims=True), np.ones_like(node)
        for t in range(1, len(active)):
            here, before = slice(start[t], start[t + 1]), slice(start[t - 1], start[t - 1] + active[t])
            reached = forward[before] @ step * node[here]
            forward[here] = reached / reached.sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            here, before = slice(start[t], start[t + 1]), slice(start[t - 1], start[t - 1] + active[t])
            right = node[here] * backward[here]
            both = forward[before][:, :, None] * step * right[:, None, :]
            expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
            left = right @ step.T
            backward[before] = left / left.sum(1, keepdims=True)
        chance = forward * backward
        return (chance[:, 1] / chance.sum(1))[self.slot], expected


def fit(documents: list[tuple[np.ndarray, int]], steps: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Maximum conditional likelihood of lines that carry their document's label (1 good, 0 bad).

    Lines of a document together count as one document, so long documents don't outweigh others.
    Without documents all weights are 0, and every score is 0.5.
    """
    model = LineModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    if not documents:
        return model
    lengths = np.array([len(x) for x, _ in documents])
    labels = np.array([y for _, y in documents], float)
    features = np.vstack([x for x, _ in documents]).astype(float)
    chains = Chains(lengths)
    target = labels[chains.doc]
    share = 1 / np.maximum(lengths, 1)[chains.doc] / len(documents)
    runs = np.zeros((2, 2))
    runs[1, 1], runs[0, 0] = (lengths - 1)[labels == 1].sum(), (lengths - 1)[labels == 0].sum()
    theta = np.zeros(N_FEATURES + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        model = LineModel(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))
        good, expected = chains.marginals(model, features @ model.weights)
        slope = np.concatenate([
            features.T @ ((target - good) * share), ((runs - expected) / max(1, runs.sum())).ravel()
        ]) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> LineModel:
    """Fit the chain on labelled documents: ``labels`` has doc_id and quality (1 or 0, else ignored).

    At most ``max_documents`` labelled ids are used, those with the smallest hash; only their line
    features come to the driver.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")
    ).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_documents)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(text.as_py())[0].tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["doc_id", "quality", "features"])

    # The hint is safe: the labels are limited to max_documents rows of two numbers.
    joined = rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    found = joined.mapInArrow(features, "doc_id long, quality int, features binary").collect()
    found.sort(key=lambda row: (row.doc_id, row.quality, bytes(row.features)))
    return fit([(np.frombuffer(row.features, np.float32).reshape(-1, N_FEATURES), row.quality) for row in found])


def score_texts(model: LineModel, texts: list[bytes]) -> np.ndarray:
    """The length-weighted mean chance of a good line, for each text."""
    found = [line_features(text) for text in texts]
    chains = Chains(np.array([len(weights) for _, weights in found]))
    good, _ = chains.marginals(model, np.vstack([x for x, _ in found]) @ model.weights)
    weights = np.concatenate([w for _, w in found])
    return np.clip(np.bincount(chains.doc, good * weights) / np.bincount(chains.doc, weights), 0, 1)


def score_documents(docs: DataFrame, model: LineModel, chunk: int = 256, column: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and the score (0 to 1, higher is better) as one more ``column``.

    Missing and empty texts are scored as one empty line; repeated rows get equal scores.
    """
    fields = docs.schema.jsonValue()["fields"]
    names = [field["name"] for field in fields]
    if column.lower() in map(str.lower, names):
        raise ValueError(f"the documents already have a column {column}")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk):
                rows = batch.slice(start, chunk)
                scores = score_texts(model, [(text.as_py() or "").encode() for text in rows.column(names.index("text"))])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64())], names=[*names, column])

    return docs.mapInArrow(score, docs.withColumn(column, F.lit(0.0)).schema)


def without_low_quality(docs: DataFrame, model: LineModel, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    column = "quality_score"
    while column in map(str.lower, docs.columns):
        column += "_"
    return score_documents(docs, model, column=column).where(F.col(column) >= least).select(*docs.columns)
