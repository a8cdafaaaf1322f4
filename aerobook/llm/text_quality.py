"""Quality of texts, learned from labels of whole documents by attention over their passages.

A document is a bag of passages. Each passage is encoded from its characters and words; gated
attention, learned with the labels, weighs the passages, and the weighted sum is scored. So a few bad
passages can decide about a long document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.llm.common import arrow_schema, encoded, groups_of_bytes

WORDS_IN_PASSAGE = 40
MOST_TRAINING_DOCS = 6000  # labelled documents that a model is fitted on
HIDDEN = 16
# Characters whose share in a passage is a feature; all others count in the groups below.
MARKS = "|!%#*$&.,?-_:;/<>{}=\"'()[]@+~^\\"
GROUPS = len(MARKS) + 6  # upper, lower, digit, space, line break, not ASCII


def _character_groups() -> np.ndarray:
    group = np.full(256, GROUPS - 1, np.uint8)
    for i in range(128):
        c = chr(i)
        group[i] = (MARKS.index(c) if c in MARKS else len(MARKS) + (0 if c.isupper() else 1 if c.islower() else
                    2 if c.isdigit() else 4 if c == "\n" else 3))
    return group


CHARACTER_GROUP = _character_groups()
BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
FEATURES = GROUPS + 5


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and how many each text has (one at least)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)  # a blank ends each text
    ends = np.cumsum([len(x) + 1 for x in texts])
    blank = BLANK[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    text_of_word = np.searchsorted(ends, starts, side="right")
    words = np.bincount(text_of_word, minlength=len(texts))
    counts = np.maximum(1, -(-words // WORDS_IN_PASSAGE))
    first_word = np.cumsum(words) - words
    place = np.arange(len(starts)) - first_word[text_of_word]
    passage_of_text = np.cumsum(counts) - counts
    of_word = passage_of_text[text_of_word] + place // WORDS_IN_PASSAGE
    total = int(counts.sum())
    opens = np.zeros(len(data), np.int32)
    new = np.flatnonzero(np.diff(of_word, prepend=-1))
    opens[(ends - [len(x) + 1 for x in texts])] = 1
    inner = new[place[new] > 0]
    opens[starts[inner]] = 1
    of_byte = np.cumsum(opens) - 1
    shares = np.bincount(of_byte * GROUPS + CHARACTER_GROUP[data], minlength=total * GROUPS).reshape(total, GROUPS).astype(float)
    size = shares.sum(1)
    n = np.bincount(of_word, minlength=total)
    per_word = np.maximum(n, 1)
    # Equal words are found by the sum of their mixed characters.
    code = np.cumsum((data.astype(np.uint64) + np.uint64(11)) ** np.uint64(5) * ~blank)
    word_ends = np.flatnonzero(blank & np.concatenate([[False], ~blank[:-1]]))
    word = code[word_ends] - np.where(starts > 0, code[starts - 1], 0)
    same = (word[1:] == word[:-1]) & (of_word[1:] == of_word[:-1])
    repeats = np.bincount(of_word[1:][same], minlength=total) / per_word
    capital = (data[starts] >= 65) & (data[starts] <= 90)
    extra = [repeats, np.bincount(of_word, capital, total) / per_word, np.log1p(size / per_word), np.log1p(n), n == 0]
    return np.column_stack([np.sqrt(shares / np.maximum(size, 1)[:, None]), *extra]), counts


class PassageAttention:
    """Gated attention over the passages of a document, and a logistic score of their weighted sum."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: dict[str, np.ndarray]):
        self.mean, self.scale, self.w = mean, scale, weights

    def _forward(self, x: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        h = np.tanh(x @ w["encode"] + w["shift"])
        tanh, gate = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = np.clip((tanh * gate) @ w["attend"], -30, 30)
        e = np.exp(raw)
        share = e / np.repeat(np.add.reduceat(e, begins), counts)
        bag = np.add.reduceat(share[:, None] * h, begins)
        return {"h": h, "tanh": tanh, "gate": gate, "share": share, "bag": bag,
                "score": 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["bias"], -30, 30)))}

    def scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return self._forward(x, np.cumsum(counts) - counts, counts)["score"]

    @classmethod
    def fit(cls, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.02,
            decay: float = 1e-4) -> "PassageAttention":
        """Minimise the log loss by Adam over all training documents at once."""
        random = np.random.default_rng(7)
        scale = features.std(0) + 1e-3
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
        model = cls(features.mean(0), scale, {
            "encode": draw(features.shape[1], HIDDEN), "shift": np.zeros(HIDDEN), "tanh": draw(HIDDEN, HIDDEN),
            "gate": draw(HIDDEN, HIDDEN), "attend": draw(HIDDEN), "score": draw(HIDDEN), "bias": np.zeros(1)})
        x = np.clip((features - model.mean) / scale, -8, 8)
        begins = np.cumsum(counts) - counts
        w = model.w
        slow, fast = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, rounds + 1):
            f = model._forward(x, begins, counts)
            wrong = (f["score"] - labels) / len(labels)
            at_bag = np.repeat(wrong, counts)[:, None] * w["score"]
            worth = (at_bag * f["h"]).sum(1)
            raw = f["share"] * (worth - np.repeat(np.add.reduceat(f["share"] * worth, begins), counts))
            gated = raw[:, None] * w["attend"]
            d_tanh = gated * f["gate"] * (1 - f["tanh"] ** 2)
            d_gate = gated * f["tanh"] * f["gate"] * (1 - f["gate"])
            d_h = (f["share"][:, None] * at_bag + d_tanh @ w["tanh"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
            steps = {"encode": x.T @ d_h, "shift": d_h.sum(0), "tanh": f["h"].T @ d_tanh, "gate": f["h"].T @ d_gate,
                     "attend": (f["tanh"] * f["gate"]).T @ raw, "score": f["bag"].T @ wrong, "bias": wrong.sum(keepdims=True)}
            for k, g in steps.items():
                g = g + decay * w[k]
                slow[k] = 0.9 * slow[k] + 0.1 * g
                fast[k] = 0.99 * fast[k] + 0.01 * g * g
                w[k] = w[k] - rate * (slow[k] / (1 - 0.9 ** step)) / (np.sqrt(fast[k] / (1 - 0.99 ** step)) + 1e-8)
        return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", most: int = MOST_TRAINING_DOCS) -> PassageAttention | None:
    """Fit a model on at most ``most`` labelled documents, drawn by a hash of their id.

    Rows without a label or id are left out; None if there are no labelled documents.
    """
    drawn = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(id_col).agg(F.max(label_col).alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(most))
    schema = arrow_schema(docs.sparkSession, "features binary, passages int, label int")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, counts = passages(encoded(batch.column(0)))
                cut = np.split(x.astype(np.float32), np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in cut], pa.binary()), pa.array(counts, pa.int32()),
                                                  batch.column(1).cast(pa.int32())], schema=schema)

    rows = (docs.select(id_col, text_col).join(F.broadcast(drawn), id_col).select(text_col, "label")
            .mapInArrow(encode, "features binary, passages int, label int").toArrow())
    if not rows.num_rows:
        return None
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, FEATURES).astype(float)
    return PassageAttention.fit(features, rows["passages"].to_numpy().astype(np.int64), rows["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: PassageAttention | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and score, from 0 to 1, higher for better texts. Null and empty texts are one
    empty passage; without a model every score is 1."""
    ddl = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double"
    schema = arrow_schema(docs.sparkSession, ddl)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoded(batch.column(1))
            parts = [model.scores(*passages(texts[i:j])) if model else np.ones(j - i) for i, j in groups_of_bytes(texts, 1 << 22)]
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(parts))], schema=schema)

    return docs.select(id_col, text_col).mapInArrow(score, ddl)
