"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's vector is the sum of the vectors in the hash buckets of the word and of its beginnings, so
inflected and unseen forms share what their stems have learned.  Filters of several widths slide
over the words, the strongest response of each counts, and a linear layer makes the score.
Every labelled text takes part in the fit: tasks train on the texts they hold and their networks
are averaged.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest as digest

from tallyloom.llm.decontamination import words_of

BUCKETS = 1 << 16
BEGINNINGS = (4, 5, 6)
ENDS = [1 + n for n in BEGINNINGS]  # behind the mark that tells a beginning from a word
DIMENSIONS = 8
FILTERS = 8  # of each width
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS) - 1
CACHED_WORDS = 200_000
BYTES_AT_ONCE = 1 << 21  # of text

SAMPLE_ROWS = 6000  # of a sample of labelled documents, at most
SAMPLE_CHARS = 50_000_000  # and the characters of their texts
EPOCHS = (2, 6)  # passes over each text: the more texts, the fewer
TEXTS_SEEN = 36_000  # in all passes together, where there are few texts
CHUNK_WORDS = 1 << 22  # that a task holds to pass over them several times
TEXTS_OF_A_TASK = 4000  # in training, at least where there are more, since each task sends a whole network
SLICES = 64  # in which the results of all tasks are added up
STEPS = 100  # thresholds are sought in steps of this part of a logit
BATCH = 64
RATE = 0.05


class _Numbers(dict):
    """Numbers words from 1 on, in the order in which they are first looked up."""

    def __init__(self) -> None:
        self.order: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.order.append(word)
        self[word] = number = len(self.order)
        return number


class Vocabulary:
    """Numbers for the words met so far, with hashes of each word and its beginnings; word 0 is padding."""

    def __init__(self) -> None:
        self.words = _Numbers()
        self.hashes = array("I")

    def __len__(self) -> int:
        return 1 + len(self.words)

    def buckets(self, words: np.ndarray | None = None) -> np.ndarray:
        """Hash buckets of the given words, by default of all; bucket 0 is kept for padding."""
        own = np.frombuffer(self.hashes, np.uint32).reshape(-1, 1 + len(BEGINNINGS))
        if words is None:
            words = np.arange(len(self))
        found = np.zeros((len(words), own.shape[1]), np.int64)
        found[words > 0] = 1 + own[words[words > 0] - 1] % (BUCKETS - 1)
        return found

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of all texts, with padding around each text; where each starts, and its words."""
        words, ends = [], [0]
        for text in texts.to_pylist():
            words += words_of(text)
            ends.append(len(words))
        sizes = np.diff(ends)
        starts = PAD + np.array(ends[:-1]) + np.arange(len(sizes)) * (PAD + 1)
        numbers = np.zeros(len(words) + PAD + len(sizes) * (PAD + 1), np.int32)
        places = np.arange(len(words)) + np.repeat(starts - ends[:-1], sizes)
        numbers[places] = np.fromiter(map(self.words.__getitem__, words), np.int32, len(words))
        for word in self.words.order[len(self.hashes) // (1 + len(BEGINNINGS)) :]:
            start = b"^" + word
            self.hashes.extend((digest(word), *[digest(start[:n]) for n in ENDS]))
        return numbers, starts, sizes


def _portions(texts: pa.Array) -> Iterator[slice]:
    """Rows of ``texts`` that are read at once."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(sizes)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)


@dataclass
class Network:
    """Weights, and per language the score from which a text counts as toxic."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # of each width: width x DIMENSIONS x FILTERS
    shift: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    thresholds: dict[str | None, float] | None = None
    texts: int = 0  # that trained it

    def responses(self, numbers: np.ndarray, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Of each width, the response of its filters at every word."""
        n = len(numbers) - PAD
        for weights in self.filters:
            total = (vectors @ weights[0])[numbers[:n]]
            for k in range(1, len(weights)):
                total += (vectors @ weights[k])[numbers[k : n + k]]
            yield total

    def pooled(self, numbers: np.ndarray, starts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        best = [np.maximum.reduceat(total, starts) for total in self.responses(numbers, vectors)]
        return np.maximum(np.concatenate(best, axis=1) + self.shift, 0)

    def scores(self, numbers: np.ndarray, starts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return _sigmoid(self.pooled(numbers, starts, vectors) @ self.output + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _started(met: np.ndarray, texts: np.ndarray, seed: int) -> Network:
    """A network whose first dimension holds how much more often a bucket is met in toxic texts.

    ``met`` has the number of other and of toxic texts with each bucket, ``texts`` that of all.
    """
    rng, odds = np.random.default_rng(seed), np.zeros(BUCKETS)
    if texts.all():
        rate = (met + texts[:, None] / texts.sum()) / texts[:, None]
        odds = np.log(rate[1] / rate[0]) * met.sum(axis=0) / (met.sum(axis=0) + 5)
    embedding = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = odds / 4
    embedding[0] = 0
    filters = [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for weights in filters:
        weights[:, 0] = 1 / len(weights)
    size = FILTERS * len(WIDTHS)
    return Network(embedding, filters, np.full(size, -0.5, np.float32), np.full(size, 1 / size, np.float32), -1.0)


def _constant(bias: float) -> Network:
    """A network that gives every text the same score."""
    filters = [np.zeros((width, DIMENSIONS, FILTERS), np.float32) for width in WIDTHS]
    none = np.zeros(FILTERS * len(WIDTHS), np.float32)
    return Network(np.zeros((BUCKETS, DIMENSIONS), np.float32), filters, none, none, bias)


def _train(net: Network, numbers: list[np.ndarray], labels: np.ndarray, rows: np.ndarray, weight: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Train on texts given as padded word numbers; ``rows`` has the buckets of each word."""
    squares = [np.full_like(x, 1e-3) for x in (net.embedding, *net.filters, net.shift, net.output)]

    def descend(value: np.ndarray, square: np.ndarray, gradient: np.ndarray) -> None:
        square += gradient**2
        value -= RATE * gradient / np.sqrt(square)

    for _ in range(epochs):
        for batch in np.split(rng.permutation(len(numbers)), range(BATCH, len(numbers), BATCH)):
            sizes = np.array([len(numbers[i]) for i in batch])
            joined = np.concatenate([numbers[i] for i in batch])
            starts = np.cumsum(sizes) - sizes
            used, joined = _used(joined, len(rows))
            vectors = net.embedding[rows[used]].sum(axis=1)
            places, best = [], []
            for total in net.responses(np.r_[joined, np.zeros(PAD, joined.dtype)], vectors):
                place = np.stack([a + total[a : a + n].argmax(axis=0) for a, n in zip(starts, sizes, strict=True)])
                places.append(place)
                best.append(np.take_along_axis(total, place, axis=0))
            pooled = np.concatenate(best, axis=1) + net.shift
            active = np.maximum(pooled, 0)
            error = (_sigmoid(active @ net.output + net.bias) - labels[batch]) * weight[labels[batch]] / len(batch)
            back = np.where(pooled > 0, error[:, None] * net.output, 0).astype(np.float32)
            joined = np.r_[joined, np.zeros(PAD, joined.dtype)]
            moved = np.zeros_like(vectors)
            for i, weights in enumerate(net.filters):
                own, gradient = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(weights)
                for k in range(len(weights)):
                    word = joined[places[i] + k]
                    gradient[k] = np.einsum("bfd,bf->df", vectors[word], own)
                    np.add.at(moved, word, own[:, :, None] * weights[k].T)
                descend(weights, squares[1 + i], gradient)
            descend(net.shift, squares[-2], back.sum(axis=0))
            descend(net.output, squares[-1], (active.T @ error).astype(np.float32))
            net.bias -= RATE * float(error.sum())
            touched = np.flatnonzero(np.abs(moved).sum(axis=1) * (used > 0))
            bucket, which = np.unique(rows[used[touched]], return_inverse=True)
            gradient = np.zeros((len(bucket), DIMENSIONS), np.float32)
            np.add.at(gradient, which.reshape(len(touched), rows.shape[1]), moved[touched][:, None, :])
            squares[0][bucket] += gradient**2
            net.embedding[bucket] -= RATE * gradient / np.sqrt(squares[0][bucket])


def _flat(net: Network) -> np.ndarray:
    """All weights of a network in one row."""
    return np.concatenate([x.ravel() for x in (net.embedding, *net.filters, net.shift, net.output, np.float32([net.bias]))])


def _unflat(values: np.ndarray) -> Network:
    like = _constant(0)
    parts = (like.embedding, *like.filters, like.shift, like.output)
    *found, bias = np.split(values.astype(np.float32), np.cumsum([x.size for x in parts]))
    embedding, *filters, shift, output = [x.reshape(part.shape) for x, part in zip(found, parts, strict=True)]
    return Network(embedding, filters, shift, output, float(bias[0]))


def _summed(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray | None:
    """The sum of what ``work`` makes of each task's rows; nothing if there are no rows."""

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if batch.num_rows)
        first = next(batches, None)
        if first is not None:
            parts = np.array_split(work(chain([first], batches)).astype("<f4"), SLICES)
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "part": [part.tobytes() for part in parts]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(part.as_py(), "<f4").astype("<f8") for batch in batches for part in batch.column("part"))
        yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int32()), "total": [total.tobytes()]})

    totals = rows.mapInArrow(sliced, "slice int, part binary").groupBy("slice").applyInArrow(add, "slice int, total binary")
    found = [row.total for row in sorted(totals.collect())]
    return np.frombuffer(b"".join(found), "<f8") if found else None


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order; much faster than by hashing them."""
    values = np.sort(values, axis=None)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def _met(numbers: list[np.ndarray], labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many of the other and of the toxic texts have a word in each bucket."""
    met = np.zeros((2, BUCKETS), np.int64)
    for own, label in zip(numbers, labels.tolist(), strict=True):
        met[label, _distinct(rows[_distinct(own)])] += 1
    return met


def _trained(weight: np.ndarray, epochs: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], np.ndarray]:
    """Work of a task: the sum of networks trained on its texts, each times its texts, and their number.

    Texts are held a chunk at a time.  All networks start from the same random weights, so that their
    average is one, too.
    """

    def network(texts: list[np.ndarray], labels: list[int], rows: np.ndarray) -> np.ndarray:
        own = np.array(labels, np.int64)
        net = _started(_met(texts, own, rows), np.bincount(own, minlength=2), seed)
        _train(net, texts, own, rows, weight, epochs, np.random.default_rng(seed))
        return np.r_[_flat(net), 1].astype(np.float64) * len(texts)

    def work(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vocabulary, texts, labels, held, total = Vocabulary(), [], [], 0, 0
        for batch in batches:
            text, label = batch.column("text"), batch.column("label").to_pylist()
            for portion in _portions(text):
                numbers, starts, sizes = vocabulary.numbers(text[portion])
                texts += [numbers[a - PAD : a + size + PAD + 1] for a, size in zip(starts.tolist(), sizes.tolist(), strict=True)]
                labels += label[portion]
                held += len(numbers)
                if held >= CHUNK_WORDS:
                    total = total + network(texts, labels, vocabulary.buckets())
                    vocabulary, texts, labels, held = Vocabulary(), [], [], 0
        return total + network(texts, labels, vocabulary.buckets()) if texts else total

    return work


def _best_threshold(counts: dict[int, list[int]]) -> float:
    """The middle of the widest gap between scores among the cuts with the fewest errors, as a logit.

    ``counts`` has the numbers of other and of toxic texts at each step of the scores.
    """
    steps = sorted(counts)
    clean, toxic = np.array([counts[step] for step in steps]).T
    edges = np.clip(np.r_[-14, np.array(steps) / STEPS, 14], -14, 14)
    errors = np.r_[0, np.cumsum(toxic)] + np.r_[np.cumsum(clean[::-1])[::-1], 0]
    best = np.flatnonzero(errors == errors.min())
    cut = best[np.argmax(np.diff(edges)[best])]
    return float(edges[cut] + edges[cut + 1]) / 2


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    lang: str = "lang",
) -> DataFrame:
    """At most ``sample_rows`` labelled documents (rank, label, text, lang), half of them toxic where there are enough.

    Their texts have at most ``sample_chars`` characters together, half of them for each label; a text
    that would exceed this is passed over.

    The keys with the least hashes are picked from the narrow labels alone, so only the texts picked
    ever leave their scan.  Rows without a key or a label are left out; of documents that share a key
    one is taken.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    known = known.where("key is not null and label in (0, 1)").withColumn("rank", F.xxhash64("key"))
    half, counts = sample_rows // 2, dict(known.groupBy("label").count().collect())
    picked = known.limit(0)
    for value, n in counts.items():
        # Hashes are even, so twice the share wanted holds enough rows, and few reach the sort.
        below = min(2 * half / n, 1) * 2**64 - 2**63
        near = known.where((F.col("label") == value) & (F.col("rank") <= int(min(below, 2**63 - 1))))
        picked = picked.unionByName(near.orderBy("rank").limit(half))
    sizes = documents.select(F.col(key).alias("key"), F.length(text).alias("size")).join(F.broadcast(picked), "key")
    room, fitting = {0: sample_chars // 2, 1: sample_chars // 2}, []
    for row in sorted(sizes.groupBy("rank", "label").agg(F.max("size").alias("size")).collect()):
        if (row.size or 0) <= room[row.label]:
            room[row.label] -= row.size or 0
            fitting.append((row.rank,))
    picked = picked.join(F.broadcast(documents.sparkSession.createDataFrame(fitting, "rank long")), "rank")
    rows = documents.select(F.col(key).alias("key"), F.struct(F.col(text).alias("text"), F.col(lang).alias("lang")).alias("row"))
    found = rows.join(F.broadcast(picked), "key").groupBy("rank", "label").agg(F.min("row").alias("row"))
    return found.select("rank", "label", "row.*")


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", lang: str = "lang", seed: int = 5) -> Network:
    """Fit a network on all documents that ``labels`` marks with 0 or 1.

    Four fifths of them train it and the rest set the thresholds.  A language gets its own threshold
    where the rest has 20 of its texts and 5 toxic ones; others share one.  Without texts of both
    labels there is nothing to learn, and all scores are equal.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)").distinct()
    # There may be as many labels as documents, too many to send all of them to every task.
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).join(known.hint("merge"), "key")
    rows = rows.withColumn("rest", F.pmod(F.xxhash64("key"), F.lit(5)) == 0)
    counts = {(row.label, row.rest): row["count"] for row in rows.groupBy("label", "rest").count().collect()}
    if len({value for value, _ in counts}) < 2:
        return _constant(5.0 if any(value for value, _ in counts) else -5.0)
    train, texts = rows.where(~F.col("rest")).select("text", "label"), np.array([counts.get((value, False), 0) for value in (0, 1)])
    n, net = int(texts.sum()), _constant(0)
    if n:
        epochs = int(np.clip(TEXTS_SEEN // n, *EPOCHS))
        total = _summed(train.coalesce(max(1, n // TEXTS_OF_A_TASK)), _trained(0.5 / np.maximum(texts / n, 1e-3), epochs, seed))
        net = _unflat(total[:-1] / total[-1])
        net.texts = int(total[-1])

    score = toxicity_score(net, F.col("text"))
    scored = rows.where("rest").select("lang", "label", score.alias("score"))
    inner = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), "score"))  # a very sure score is rounded to 0 or 1
    step = F.round(F.ln(inner / (1 - inner)) * STEPS).cast("int")
    spoken: dict[str | None, dict[int, list[int]]] = {}
    everywhere: dict[int, list[int]] = {}
    for row in scored.groupBy("lang", "label", step.alias("step")).count().collect():
        for found in (everywhere, spoken.setdefault(row.lang or None, {})):
            found.setdefault(row.step, [0, 0])[row.label] += row["count"]
    middle = _best_threshold(everywhere) if everywhere else 0.0
    net.bias -= middle  # the best common threshold becomes 0.5
    net.thresholds = {None: 0.5}
    for language, found in spoken.items():
        clean, toxic = np.sum(list(found.values()), axis=0)
        if language and clean + toxic >= 20 and toxic >= 5:
            net.thresholds[language] = float(_sigmoid(np.float64(_best_threshold(found) - middle)))
    return net


def _used(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers below ``size`` among the given ones, and the place of each given one there."""
    met = np.zeros(size, bool)
    met[numbers] = True
    return np.flatnonzero(met), (np.cumsum(met) - 1)[numbers]


def toxicity_score(network: Network, text: Column) -> Column:
    """Score of a text from 0 to 1; null and empty texts get the score of no words at all."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary()
        for batch in batches:
            scores = []
            for portion in _portions(batch):
                numbers, starts, _ = vocabulary.numbers(batch[portion])
                used, numbers = _used(numbers, len(vocabulary))
                vectors = network.embedding[vocabulary.buckets(used)].sum(axis=1)
                scores.append(network.scores(numbers, starts, vectors))
                if len(vocabulary) > CACHED_WORDS:
                    vocabulary = Vocabulary()
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text)


def score_toxicity(documents: DataFrame, network: Network, text: str = "text", lang: str = "lang") -> DataFrame:
    """``documents`` with ``toxicity`` and ``is_toxic``, the verdict by the language's own threshold.

    The language decides about the threshold only.  Existing columns of these names are replaced.
    """
    known = network.thresholds or {None: 0.5}
    threshold = F.lit(known[None])
    for language, value in known.items():
        if language is not None:
            threshold = F.when(F.col(lang) == language, value).otherwise(threshold)
    scored = documents.withColumn("toxicity", toxicity_score(network, F.col(text)))
    return scored.withColumn("is_toxic", F.col("toxicity") >= threshold)
