"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, in segments of 64, and
gives every byte a probability for each language. A document's probabilities are
the means over all its bytes. Training is plain backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

SEGMENT = 64
HIDDEN = 8
SEGMENTS_AT_ONCE = 2048
DOCS_PER_LANGUAGE = 400
SEGMENTS_PER_DOC = 6
EPOCHS = 10
BATCH = 512
STEP = 0.02
UNKNOWN = "und"


def squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: a cheap curve from -1 to 1."""
    x /= np.abs(x) + 1
    return x


class Direction:
    """One direction's gated recurrent layer; parameters are float32 arrays in ``p``."""

    def __init__(self, p: dict[str, np.ndarray]):
        self.p = p

    def states(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """steps: bytes by time and segment. Returns the state after each step, (time, hidden, segment)."""
        inputs, recurrent = self.p["inputs"], self.p["recurrent"]
        width = 2 * HIDDEN
        out = np.empty((len(steps), HIDDEN, steps.shape[1]), np.float32)
        h = np.zeros((HIDDEN, steps.shape[1]), np.float32)
        for t, now in enumerate(steps):
            x = inputs.take(now, axis=1)
            u = recurrent @ h
            gates = squash(x[:width] + u[:width])
            gates += 1
            gates *= 0.5
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = squash(x[width:] + reset * u[width:])
            if keep is not None:
                keep.append((h, update, reset, new, u[width:]))
            h = np.add(new, update * (h - new), out=out[t])
        return out

    def gradients(self, steps: np.ndarray, kept: list, d_out: np.ndarray) -> dict[str, np.ndarray]:
        d_recurrent = np.zeros_like(self.p["recurrent"])
        d_x = np.empty((len(steps), 3 * HIDDEN, steps.shape[1]), np.float32)
        d_h = np.zeros((HIDDEN, steps.shape[1]), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            h, update, reset, new, u_new = kept[t]
            d_h = d_h + d_out[t]
            d_new = d_h * (1 - update) * (1 - np.abs(new)) ** 2
            d_update = d_h * (h - new) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
            d_reset = d_new * u_new * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
            d_x[t] = np.concatenate([d_update, d_reset, d_new])
            d_u = np.concatenate([d_update, d_reset, d_new * reset])
            d_recurrent += d_u @ h.T
            d_h = d_h * update + self.p["recurrent"].T @ d_u
        one_hot = np.zeros((steps.size, 256), np.float32)
        one_hot[np.arange(steps.size), steps.ravel()] = 1
        return {"inputs": d_x.transpose(1, 0, 2).reshape(3 * HIDDEN, -1) @ one_hot, "recurrent": d_recurrent}


class LanguageNetwork:
    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages = languages
        self.directions = [Direction({"inputs": draw(3 * HIDDEN, 256), "recurrent": draw(3 * HIDDEN, HIDDEN)})
                           for _ in range(2)]
        self.out = {"weights": draw(len(languages), 2 * HIDDEN), "bias": np.zeros((len(languages), 1), np.float32)}

    def _states(self, segments: np.ndarray, keep=(None, None)) -> np.ndarray:
        steps = np.ascontiguousarray(segments.T)
        ahead = self.directions[0].states(steps, keep[0])
        back = self.directions[1].states(steps[::-1], keep[1])[::-1]
        return np.concatenate([ahead, back], axis=1)

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        """(time, language, segment)"""
        p = np.exp(np.minimum(self.out["weights"] @ states + self.out["bias"], 60))
        p /= p.sum(axis=1, keepdims=True)
        return p

    def position_probabilities(self, segments: np.ndarray) -> np.ndarray:
        """segments: (segment, byte). Returns (byte, language, segment)."""
        return self._probabilities(self._states(segments))

    def train(self, segments: np.ndarray, labels: np.ndarray, seed: int = 1) -> None:
        """Adam on the mean cross-entropy of all positions."""
        rng = np.random.default_rng(seed)
        parts = [self.directions[0].p, self.directions[1].p, self.out]
        means = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()} for p in parts]
        step = 0
        total = EPOCHS * -(-len(segments) // BATCH)
        for _ in range(EPOCHS):
            order = rng.permutation(len(segments))
            for at in range(0, len(order), BATCH):
                chosen = order[at:at + BATCH]
                step += 1
                for p, mean, grads in zip(parts, means, self._gradients(segments[chosen], labels[chosen])):
                    for k, g in grads.items():
                        m, v = mean[k]
                        m += 0.1 * (g - m)
                        v += 0.01 * (g * g - v)
                        size = STEP * (1 - step / (total + 1)) / (1 - 0.9**step)
                        p[k] -= size * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def _gradients(self, segments: np.ndarray, labels: np.ndarray) -> list[dict[str, np.ndarray]]:
        kept: tuple[list, list] = ([], [])
        states = self._states(segments, kept)
        d = self._probabilities(states)
        d[:, labels, np.arange(len(labels))] -= 1
        d /= segments.size
        steps = np.ascontiguousarray(segments.T)
        d_states = self.out["weights"].T @ d
        return [self.directions[0].gradients(steps, kept[0], d_states[:, :HIDDEN]),
                self.directions[1].gradients(steps[::-1], kept[1], d_states[::-1, HIDDEN:]),
                {"weights": np.einsum("tcb,thb->ch", d, states, optimize=True), "bias": d.sum(axis=(0, 2))[:, None]}]

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Each text's probabilities, (text, language): the means over all its bytes."""
        lengths = np.array([len(t) for t in texts])
        counts = -(-lengths // SEGMENT)
        segments = np.frombuffer(b"".join([t.ljust(-(-len(t) // SEGMENT) * SEGMENT, b"\0") for t in texts]),
                                 np.uint8).reshape(-1, SEGMENT)
        owner = np.repeat(np.arange(len(texts)), counts)
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(segments), SEGMENTS_AT_ONCE):
            part = segments[at:at + SEGMENTS_AT_ONCE]
            held = (part.T != 0).astype(np.float32)
            by_segment = np.einsum("tcb,tb->bc", self.position_probabilities(part), held)
            np.add.at(sums, owner[at:at + SEGMENTS_AT_ONCE], by_segment)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def held_out(doc_id: Column) -> Column:
    """One document in five never teaches: those whose id's checksum is a multiple of five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageNetwork | None:
    """Train on a bounded sample: for each language the documents with the smallest id hashes.

    Only documents with a language that are not held out take part. Up to six
    segments, evenly spread over a document, are used. None if there are no labels.
    """
    labelled = (docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
                .select("doc_id", "lang", F.xxhash64("doc_id").alias("turn")))
    # About twice the rows wanted pass by their hash, so that a language with most documents is not ranked whole.
    share = F.col("turn") / 2.0**64 + 0.5
    counts = labelled.groupBy("lang").agg(F.count("*").alias("documents"))  # one row for each language name
    near = (labelled.join(F.broadcast(counts), "lang")
            .filter(share * F.col("documents") <= 2 * docs_per_language + 20))
    ranked = Window.partitionBy("lang").orderBy("turn", "doc_id")
    chosen = near.select("doc_id", F.row_number().over(ranked).alias("n")).filter(F.col("n") <= docs_per_language)
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]
    if not ids:
        return None
    # Only the segments reach the driver, not the texts.
    data = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    last = F.greatest(F.octet_length(data) - SEGMENT, F.lit(0)).cast("long")
    places = F.array_distinct(F.array(*[F.floor(last * k / (SEGMENTS_PER_DOC - 1)).cast("int") for k in range(SEGMENTS_PER_DOC)]))
    rows = docs.filter(F.col("doc_id").isin(ids) & F.col("lang").isNotNull()).select(
        "doc_id", "lang", F.transform(places, lambda at: F.substring(data, at + 1, F.lit(SEGMENT))).alias("segments"))
    rows = sorted((r.doc_id, r.lang, [bytes(s) for s in r.segments]) for r in rows.collect())
    languages = sorted({lang for _, lang, _ in rows})
    segments = [s.ljust(SEGMENT, b"\0") for _, _, found in rows for s in found]
    labels = [languages.index(lang) for _, lang, found in rows for _ in found]
    network = LanguageNetwork(languages)
    network.train(np.frombuffer(b"".join(segments), np.uint8).reshape(-1, SEGMENT), np.array(labels))
    return network


def label_rows(rows: DataFrame, network: LanguageNetwork | None) -> DataFrame:
    """``row, lang_pred, score`` from ``row, text``; row is a column of any type that is handed through.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text where no language was learned.
    """
    model = rows.sparkSession.sparkContext.broadcast(network)
    schema = StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [t if t and any(map(str.isalpha, t)) else "" for t in part.column(1).to_pylist()]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                known = [i for i, t in enumerate(texts) if t and model.value]
                if known:
                    found = model.value.documents([texts[i].encode() for i in known])
                    for i, p in zip(known, found):
                        names[i], scores[i] = model.value.languages[int(p.argmax())], float(min(1.0, p.max()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 names=["row", "lang_pred", "score"])

    return rows.select("row", "text").mapInArrow(predict, schema)


def predict_languages(docs: DataFrame, network: LanguageNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language of every whole text.

    Rows with a null or repeated doc_id are predicted like any other. Only the text
    is used.
    """
    found = label_rows(docs.select(F.col("doc_id").cast("long").alias("row"), "text"), network)
    return found.select(F.col("row").alias("doc_id"), "lang_pred", "score")
