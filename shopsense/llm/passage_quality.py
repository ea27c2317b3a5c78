"""Quality of documents by gated attention over their passages.

Each passage is described by its characters, by how its words repeat and by how much more often labelled documents of
one kind have its words than those of the other, and encoded by one layer. A gate decides
how much each passage counts, and the weighted passage gives the document's score. Only documents are labelled: the
attention learns by itself which passages tell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsense.llm.words import ALPHANUMERIC, SPACED, pieces, slices, split_words, text_bytes

PASSAGE = 64  # words
SAMPLE_DOCUMENTS = 6000  # labelled documents learnt from, at most about
SAMPLE_BYTES = 32_000_000  # of their texts together, at most about
LONGEST = SAMPLE_BYTES // 32  # bytes of a text learnt from
STEPS = 400
WIDTH = 12
#: One class for each letter in either case, for digits, for bytes beyond ASCII and for 24 groups of other bytes; 60 for upper case besides.
_CLASS = np.array([b - 97 if 97 <= b < 123 else b - 65 if 65 <= b < 91 else 26 if 48 <= b < 58 else 27 if b > 127 else 28 + b % 24 for b in range(256)])
PLAIN = 58  # features that need no labels
FEATURES = PLAIN + 3
WORD_BITS = 18  # of a word's hash
PRIOR = 2.0  # documents that count for each word besides those that have it


def passages(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all passages, where those of each text begin, and the words of each passage.

    An empty text has one passage of zeros. A passage and a word's hash are one number, each pair once, in order.
    """
    data, offsets = text_bytes(texts)
    found, told, bounds = [], [], [0]
    for first, last in slices(offsets):
        part = data[offsets[first] : offsets[last]]
        words = split_words(part, offsets[first : last + 1] - offsets[first], SPACED)
        many = np.maximum(1, -(-words.counts // PASSAGE))
        starts = np.append(0, np.cumsum(many))
        place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)
        of_word = starts[words.text_of()] + place // PASSAGE
        n = int(starts[-1])
        size = words.ends - words.starts
        of_byte = np.repeat(of_word, size)
        at = np.arange(len(of_byte)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(words.starts, size)
        letters = part[at]
        x = np.zeros((n, PLAIN))
        x[:, :52] = np.bincount(of_byte * 52 + _CLASS[letters], minlength=n * 52).reshape(n, 52)
        x[:, 52] = np.bincount(of_byte, (letters >= 65) & (letters < 91), n)
        x[:, :53] /= np.maximum(1, np.bincount(of_byte, minlength=n))[:, None]
        x[:, :53] = np.sqrt(x[:, :53])
        count = np.maximum(1, np.bincount(of_word, minlength=n))
        same = np.append(False, words.hashes[1:] == words.hashes[:-1]) if len(place) else np.zeros(0, bool)
        order = np.lexsort((words.hashes, of_word))
        new = np.append(True, (np.diff(of_word[order]) != 0) | (np.diff(words.hashes[order]) != 0)) if len(order) else np.zeros(0, bool)
        x[:, 53] = np.bincount(of_word, same & (place > 0), n) / count
        x[:, 54] = np.bincount(of_word[order], new, n) / count
        x[:, 55] = np.minimum(np.bincount(of_word, size, n) / count / 10, 3)
        x[:, 56] = np.bincount(of_word, size == 1, n) / count
        x[:, 57] = np.minimum(count / PASSAGE, 1)
        found.append(x)
        plain = split_words(part, offsets[first : last + 1] - offsets[first], ALPHANUMERIC)
        inside = of_word[np.searchsorted(words.starts, plain.starts, "right") - 1] + bounds[-1]
        told.append(np.unique(inside << WORD_BITS | (plain.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)))
        bounds += (starts[1:] + bounds[-1]).tolist()
    return (np.concatenate(found) if found else np.zeros((0, PLAIN))), np.array(bounds), np.concatenate(told) if told else np.zeros(0, np.int64)


def word_odds(words: np.ndarray, document: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each hash, how much the odds of label 1 grow (as a logarithm) when a document has the word."""
    pairs = document[words >> WORD_BITS]
    pairs <<= WORD_BITS
    pairs |= words & ((1 << WORD_BITS) - 1)
    pairs.sort()
    if len(pairs):
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
    word = pairs & ((1 << WORD_BITS) - 1)
    pairs >>= WORD_BITS  # now the document of each word
    share = (y.sum() + 1) / (len(y) + 2)
    have, good = np.bincount(word, minlength=1 << WORD_BITS), np.bincount(word, y[pairs], 1 << WORD_BITS)
    return np.log((good + PRIOR * share) / share * (1 - share) / (have - good + PRIOR * (1 - share))).astype(np.float32)


def evidence(odds: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """The most that a word of each of n passages says for label 1 and against it, and the mean of all its words."""
    found, passage = np.zeros((n, FEATURES - PLAIN)), words >> WORD_BITS
    if len(words):
        first = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        says, at = odds[words & ((1 << WORD_BITS) - 1)], passage[first]
        found[at, 0], found[at, 1] = np.maximum.reduceat(says, first), np.minimum.reduceat(says, first)
        found[at, 2] = np.add.reduceat(says, first) / np.diff(np.append(first, len(words)))
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoding, gated attention and score of bags of passages, learnt by gradient descent."""

    def __init__(self, x: np.ndarray, bounds: np.ndarray, words: np.ndarray, y: np.ndarray, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        document = np.repeat(np.arange(len(y)), np.diff(bounds))
        self.odds = word_odds(words, document, y)
        says, half = np.zeros((len(x), FEATURES - PLAIN)), document % 2
        for own in (0, 1):  # what words say is learnt from the other half, as a document's own label would tell it
            others = word_odds(words[half[words >> WORD_BITS] != own], document, y)
            says[half == own] = evidence(others, words, len(x))[half == own]
        x = np.hstack([x, says])
        self.mean, self.scale = (x.mean(axis=0), x.std(axis=0) + 0.05) if len(x) else (np.zeros(FEATURES), np.ones(FEATURES))
        z = self._scaled(x)
        shapes = {"w": (FEATURES, WIDTH), "b": (WIDTH,), "v": (WIDTH, WIDTH), "u": (WIDTH, WIDTH), "a": (WIDTH,), "c": (WIDTH,), "d": (1,)}
        self.p = {k: rng.normal(0, 0.3 / np.sqrt(s[0]) if len(s) > 1 else 0.1, s) for k, s in shapes.items()}
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, STEPS + 1 if len(y) else 1):
            for k, slope in self._slopes(z, bounds, y).items():
                slope = slope + 1e-4 * self.p[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.p[k] -= 0.02 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        """Features on one scale. They take the place of ``x``, which may be most of the memory in use."""
        x -= self.mean
        x /= self.scale
        return np.clip(x, -5, 5, out=x)

    def _forward(self, z: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        p, start, n = self.p, bounds[:-1], np.diff(bounds)
        h = np.tanh(z @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        e = (t * g) @ p["a"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, start), n))
        weight = e / np.repeat(np.add.reduceat(e, start), n)
        bag = np.add.reduceat(h * weight[:, None], start)
        return h, t, g, weight, bag, _sigmoid(bag @ p["c"] + p["d"][0])

    def _slopes(self, z: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, start, n = self.p, bounds[:-1], np.diff(bounds)
        h, t, g, weight, bag, score = self._forward(z, bounds)
        error = (score - y) / len(y)
        to_bag = np.repeat(error[:, None] * p["c"], n, axis=0)
        gain = (h * to_bag).sum(axis=1)
        to_e = weight * (gain - np.repeat(np.add.reduceat(weight * gain, start), n))
        to_t = to_e[:, None] * p["a"] * g * (1 - t**2)
        to_g = to_e[:, None] * p["a"] * t * g * (1 - g)
        to_h = (to_bag * weight[:, None] + to_t @ p["v"].T + to_g @ p["u"].T) * (1 - h**2)
        return {"w": z.T @ to_h, "b": to_h.sum(axis=0), "v": h.T @ to_t, "u": h.T @ to_g, "a": (t * g).T @ to_e, "c": bag.T @ error, "d": error.sum(keepdims=True)}

    def predict(self, x: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each document."""
        return self._forward(self._scaled(np.hstack([x, evidence(self.odds, words, len(x))])), bounds)[-1] if len(bounds) > 1 else np.zeros(0)


def _described(batches):
    for batch in pieces(batches):
        x, bounds, words = passages(batch["text"])
        rows = [x[a:b].astype(np.float32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        cuts = np.searchsorted(words, bounds << WORD_BITS)
        told = [(words[a:b] - (k << WORD_BITS)).tobytes() for a, b, k in zip(cuts[:-1], cuts[1:], bounds[:-1], strict=True)]
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "label": batch["label"], "x": pa.array(rows, pa.binary()), "words": pa.array(told, pa.binary())})


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """A model from ``labels(doc_id, label)``, of which about ``sample_documents`` are chosen by hash.

    Fewer are chosen when their texts have more than SAMPLE_BYTES together. Texts longer than LONGEST are
    scored like all others, but nothing is learnt from them.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    share = min(1.0, sample_documents / max(1, known.count()))
    sampled = lambda part: F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(part * 1_000_000)
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = documents.select("doc_id", "text").where(size <= LONGEST).join(F.broadcast(known.where(sampled(share))), "doc_id")  # sample_documents rows
    total = rows.agg(F.sum(size)).first()[0] or 0
    if total > SAMPLE_BYTES:
        rows = rows.where(sampled(share * SAMPLE_BYTES / total))
    rows = rows.mapInArrow(_described, "doc_id long, label double, x binary, words binary").orderBy("doc_id", "x").limit(2 * sample_documents)
    return AttentionModel(*_bags(rows.toArrow()))


def _bags(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passages, where those of each document begin, their words, and the labels."""
    bags = [np.frombuffer(x.as_buffer(), np.float32).reshape(-1, PLAIN) for x in rows["x"]]
    bounds = np.append(0, np.cumsum([len(b) for b in bags], dtype=int))
    words = [np.frombuffer(w.as_buffer(), np.int64) + (k << WORD_BITS) for w, k in zip(rows["words"], bounds[:-1].tolist(), strict=True)]
    join = lambda parts, empty: np.concatenate(parts) if parts else empty
    return join(bags, np.zeros((0, PLAIN), np.float32)), bounds, join(words, np.zeros(0, np.int64)), rows["label"].to_numpy()


def score_quality(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Add ``score`` to each row of ``documents``: the chance, from its text alone, that its label is 1.

    ``labels(doc_id, label)`` has 0 or 1 for some documents; null labels and ids are left out, and a
    repeated id counts with its largest label. A null or empty text is one empty passage. Without any
    labels the score carries no information. A column ``score`` of ``documents`` is replaced.
    """
    return add_scores(documents, {"score": train(documents, labels, sample_documents)})


def add_scores(documents: DataFrame, models: dict[str, AttentionModel]) -> DataFrame:
    """Add to each row of ``documents`` the chance of label 1 that each trained model gives its text, by column name.

    All models read the same passages, so each text is taken apart once.
    """
    rows = documents.drop(*models)

    def score(batches):
        for batch in pieces(batches):
            found = passages(batch["text"])
            for name, model in models.items():
                batch = batch.append_column(name, pa.array(model.predict(*found), pa.float64()))
            yield batch

    return rows.mapInArrow(score, rows.withColumns({name: F.lit(0.0) for name in models}).schema)
