"""Toxic spans and document scores from a linear-chain conditional random field.

The field has two states for each word, plain and toxic. Its features are
hashes of the word and of its first letters; its transitions let toxic words
draw on their neighbours. Training words are labelled from labelled documents:
words whose features occur in toxic documents and hardly elsewhere are marked
there. Features and transitions are fitted together, by the gradient of the
likelihood of whole stretches of labelled words. Forward-backward marginals then give every word of a text its
probability, which a small logistic model sums up to the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import read_corpus_table
from churnlens.llm.words import LETTERS, scan_words


@dataclass(frozen=True)
class ToxicityParams:
    """``toxic`` and ``plain`` bound the labelled training documents of either kind.

    ``characters`` bounds the texts of each kind together: no document is added
    once they have so many. A document is taken whole, however long it is.

    A feature marks toxic words if at least ``least_documents`` toxic documents
    hold it and they are ``least_share`` or more of all its documents, each
    kind weighted by its number of documents.

    The field is fitted on stretches of ``stretch`` words: all with a marked
    word or from a toxic document, and every eighth of the others.
    """

    toxic: int = 1000
    plain: int = 2500
    characters: int = 8_000_000
    prefixes: tuple[int, ...] = (4, 5, 6, 7, 8)
    bits: int = 20
    least_documents: int = 5
    least_share: float = 0.97
    epochs: int = 30
    stretch: int = 64
    threshold: float = 0.5


def word_features(part, params: ToxicityParams) -> np.ndarray:
    """Hashed feature numbers of every word: the word itself, then its prefixes."""
    mask = np.uint64((1 << params.bits) - 1)
    rows = [part.hashes] + [part.prefix_hashes(k) + np.uint64(k) for k in params.prefixes]
    return np.stack([(h & mask).astype(np.int32) for h in rows])


def messages(scores: np.ndarray, bounds: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's own odds of the toxic state, and what the words up to it and behind it add.

    ``scores`` are log weights of the toxic state against the plain one;
    ``stay[a, b]`` is the weight of moving from state ``a`` to ``b``. Texts are
    worked through side by side, longest first, so each step is one operation
    over all texts that are still going on.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, ends = bounds[:-1][order], bounds[1:][order]
    going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    local = np.exp(np.clip(scores, -30, 30))
    before, after = np.empty(len(scores)), np.empty(len(scores))
    # Only the ratio of the two states matters, so one number carries each message.
    ratio = np.ones(len(starts))
    for t, n in enumerate(going):
        at = starts[:n] + t
        carried = np.ones(n) if t == 0 else (stay[0, 1] + ratio[:n] * stay[1, 1]) / (stay[0, 0] + ratio[:n] * stay[1, 0])
        ratio[:n] = before[at] = carried * local[at]
    ratio = np.ones(len(starts))
    for t, n in enumerate(going):
        at = ends[:n] - 1 - t
        after[at] = ratio[:n]
        here = ratio[:n] * local[at]
        ratio[:n] = (stay[1, 0] + here * stay[1, 1]) / (stay[0, 0] + here * stay[0, 1])
    return local, before, after


def marginals(scores: np.ndarray, bounds: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for every word of many texts at once."""
    _, before, after = messages(scores, bounds, stay)
    odds = before * after
    return odds / (1 + odds)


def likelihood_slope(marks: np.ndarray, scores: np.ndarray, bounds: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the log likelihood of the marks, by each word's score and by the logarithms of ``stay``.

    It is what the marks hold less what the field expects: toxic words for the
    scores, and moves between each two states for the transitions.
    """
    local, before, after = messages(scores, bounds, stay)
    odds = before * after
    inner = np.ones(len(scores), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    to = np.flatnonzero(inner)
    ahead = local[to] * after[to]
    moves = np.array([[np.full(len(to), stay[0, 0]), stay[0, 1] * ahead], [stay[1, 0] * before[to - 1], stay[1, 1] * before[to - 1] * ahead]])
    expected = (moves / moves.sum((0, 1))).sum(2)
    seen = np.bincount(2 * marks[to - 1].astype(int) + marks[to].astype(int), minlength=4).reshape(2, 2)
    return marks - odds / (1 + odds), seen - expected


def _summary(p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What the document score is made of: highest marginal, expected toxic words, and their share."""
    total = np.r_[0.0, np.cumsum(np.where(p > 0.05, p, 0))]
    expected = total[bounds[1:]] - total[bounds[:-1]]
    words = np.maximum(np.diff(bounds), 1)
    highest = np.array([p[a:b].max(initial=0) for a, b in zip(bounds, bounds[1:])])
    return np.column_stack([highest, np.log1p(expected), np.minimum(100 * expected / words, 5)])


def _fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


@dataclass
class ToxicityModel:
    """Feature weights, transition weights and the document model."""

    params: ToxicityParams
    weights: np.ndarray
    bias: float
    stay: np.ndarray
    document: np.ndarray

    def words(self, part) -> np.ndarray:
        return self.marginals(word_features(part, self.params), part.bounds)

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return marginals(sum(self.weights[row] for row in features) + self.bias, bounds, self.stay)

    def documents(self, p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        x = np.column_stack([_summary(p, bounds), np.ones(len(bounds) - 1)])
        return 1 / (1 + np.exp(-np.clip(x @ self.document, -30, 30)))


def fit_toxicity(texts: list[str], toxic: np.ndarray, params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Fit on a bounded list of labelled texts.

    Without texts of both kinds, or without words, there is nothing to tell apart: then every
    document gets the same score, next to 0, and no word is toxic.
    """
    size = 1 << params.bits
    if toxic.all() or not toxic.any():
        return ToxicityModel(params, np.zeros(size), -4.0, np.ones((2, 2)), np.array([0.0, 0.0, 0.0, -30.0]))
    # Of the words only their features stay in memory.
    parts = [(part.first, part.bounds, word_features(part, params)) for part in scan_words(pa.array(texts, pa.string()), word_bytes=LETTERS)]
    counts = np.zeros((2, size))
    for first, bounds, own in parts:
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            counts[int(toxic[first + i]), np.unique(own[:, a:b])] += 1
    shares = counts / np.maximum([[np.sum(~toxic)], [np.sum(toxic)]], 1)
    telling = (counts[1] >= params.least_documents) & (shares[1] >= params.least_share * shares.sum(0))

    # Word labels: telling words of toxic documents. Plain words repeat the same
    # few patterns, so those of toxic documents and some of the others suffice.
    rows, marks, lengths = [], [], []
    for first, bounds, own in parts:
        if not own.shape[1]:
            continue
        of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        bad, known = toxic[first + of], telling[own].any(0)
        starts = np.flatnonzero((np.arange(len(of)) - bounds[of]) % params.stretch == 0)
        keep = np.logical_or.reduceat(bad | known, starts) | (np.arange(len(starts)) % 8 == 0)
        long = np.diff(np.r_[starts, len(of)])
        words = np.repeat(keep, long)
        rows.append(own[:, words])
        marks.append((known & bad)[words])
        lengths.append(long[keep])
    if not rows:
        return ToxicityModel(params, np.zeros(size), -4.0, np.ones((2, 2)), np.array([0.0, 0.0, 0.0, -30.0]))
    rows, marks, bounds = np.concatenate(rows, 1), np.concatenate(marks).astype(float), np.r_[0, np.cumsum(np.concatenate(lengths))]
    weights, bias, moves = np.zeros(size), -4.0, np.zeros((2, 2))
    squares, bias_square, move_squares = np.full(size, 1e-8), 1e-8, np.full((2, 2), 1e-8)
    for _ in range(params.epochs):
        scores = sum(weights[row] for row in rows) + bias
        gap, move_gap = likelihood_slope(marks, scores, bounds, np.exp(moves))
        slope = sum(np.bincount(row, gap, size) for row in rows) - 0.05 * weights
        move_gap = move_gap - 0.05 * moves
        squares += slope**2
        bias_square += gap.sum() ** 2
        move_squares += move_gap**2
        weights += 0.5 * slope / np.sqrt(squares)
        bias += 0.5 * gap.sum() / np.sqrt(bias_square)
        moves += 0.5 * move_gap / np.sqrt(move_squares)
    stay = np.exp(moves)
    model = ToxicityModel(params, weights, bias, stay, np.zeros(4))
    x = np.concatenate([_summary(model.marginals(own, bounds), bounds) for _, bounds, own in parts])
    model.document = _fit_logistic(x, toxic.astype(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score, spans)`` for every input row; a NULL text counts as empty.

    ``spans`` lists the start and end of each word that is more likely toxic
    than not, in code points of the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            scores, spans = [], []
            for part in scan_words(batch.column(1), word_bytes=LETTERS):
                p = shared.value.words(part)
                scores.append(shared.value.documents(p, part.bounds))
                chars = np.r_[0, np.cumsum((part.data & 0xC0) != 0x80)]
                found = np.flatnonzero(p > 0.5)
                of = np.searchsorted(part.bounds, found, side="right") - 1
                own = [[] for _ in range(len(part.bounds) - 1)]
                for word, i in zip(found, of):
                    origin = chars[part.offsets[i]]
                    own[i].append({"start": chars[part.starts[word]] - origin, "end": chars[part.ends[word]] - origin})
                spans += own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64()), pa.array(spans, kind)],
                ["doc_id", "score", "spans"],
            )

    schema = "doc_id long, score double, spans array<struct<start: long, end: long>>"
    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents that score below the threshold, with all their columns; NULL texts are judged as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            scores = [np.zeros(0)]
            for part in scan_words(batch.column(place), word_bytes=LETTERS):
                scores.append(shared.value.documents(shared.value.words(part), part.bounds))
            yield batch.filter(pa.array(np.concatenate(scores) < shared.value.params.threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_on_corpus(docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Fit on labelled documents that are not held out, a fixed choice within the given bounds.

    Labels other than 0 and 1 are left out; a NULL text counts as empty.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.where("toxic = 1").orderBy(*order).limit(params.toxic).union(
        known.where("toxic = 0").orderBy(*order).limit(params.plain)
    )
    # At most toxic + plain rows of two numbers.
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    earlier = Window.partitionBy("toxic").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0))
    rows = rows.withColumn("taken", taken).where(F.col("taken") < params.characters)
    found = rows.select("doc_id", "text", "toxic").toPandas().sort_values("doc_id")
    return fit_toxicity(found["text"].tolist(), found["toxic"].to_numpy() == 1, params)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out fifth."""
    docs = read_corpus_table(spark, data_dir, "documents")
    params = ToxicityParams()
    model = train_on_corpus(docs, read_corpus_table(spark, data_dir, "labels"), params)
    scored = score_toxicity(docs, model)
    predicted = (F.col("score") >= params.threshold).cast("int")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"), "spans")
