"""A maximum-entropy language model over words, trained and applied with Spark.

The probability of a word is that of its class given the words before it, times that
of the word in its class. Classes come from how words follow the commonest words. The
class factor is a softmax over hashed features of the context: the word before (n-gram),
the words one and two further back (skips), and pairs of them. It is trained on the
counts of every context in the corpus by gradients that the executors compute and add
up. The word factor follows the word's count in its class, with one added to each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.execution import materialize
from ledgerline.llm.common import summed_arrays

END = b"\n"  # no word holds white space
COMMON_WORDS = 1 << 16  # their counts are broadcast; other words are looked up by a join
OWN_ROWS = 4096  # words with a class of their own making; others share that of their ending
ENDINGS = 2048
FOLLOWED = 256  # commonest words whose followers tell classes apart
SINGLE, CLASSES = 32, 64  # the commonest words are classes of one word
UNITS = 256  # of the word before: the commonest words, else its class
BUCKETS = 1 << 14  # hashed features
FAR_GROUPS = 8
GRADIENT_TASKS = 24
COUNTER_WORDS = 400_000  # distinct words that a task counts before it passes them on


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def ending(word: bytes) -> int:
    return (int.from_bytes(word[-3:], "little") * 2654435761 >> 12) % ENDINGS


class Vocabulary(dict):
    """Word to row: common words have their own, other words that of their ending."""

    def __init__(self, words: list[bytes]):
        super().__init__((w, i) for i, w in enumerate(words))
        self.common = len(words)

    def __missing__(self, word: bytes) -> int:
        return self.common + ending(word)

    def rows(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class Model:
    words: list[bytes]  # by falling count
    counts: np.ndarray
    class_of: np.ndarray  # per vocabulary row
    unit_of: np.ndarray
    group_of: np.ndarray  # per class: one of few groups, for the word three back
    weights: np.ndarray  # bucket x class
    class_mass: np.ndarray  # log10 of each class's tokens + distinct words + 1
    total: int = 0
    distinct: int = 0


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs: word (binary), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"]
            )
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                seen.update(tokens(text.as_py()))
                if len(seen) > COUNTER_WORDS:
                    yield flush()
        yield flush()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_classes(followers: np.ndarray, rounds: int = 12) -> np.ndarray:
    """A class for each row by the words it follows: spherical k-means, seeded by frequency."""
    size = followers.sum(1)
    shape = np.sqrt((followers + 0.02 * followers.sum(0) / max(1, followers.sum())) / (size + 0.02)[:, None])
    order = np.argsort(-size[SINGLE:], kind="stable") + SINGLE
    k = CLASSES - SINGLE
    centres = shape[order[np.linspace(0, min(len(order) - 1, 40 * k), k).astype(int)]]
    for _ in range(rounds):
        near = np.argmax(shape @ centres.T, 1)
        for c in range(k):
            mine = (near == c) & (np.arange(len(size)) >= SINGLE)
            if size[mine].sum() > 0:
                mean = size[mine] @ shape[mine]
                centres[c] = mean / np.linalg.norm(mean)
    near += SINGLE
    near[:SINGLE] = np.arange(SINGLE)
    return near


def contexts(rows: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each token its context (unit before, class two back, group three back) and its class."""
    classes = model.class_of[rows]
    end = model.class_of[model.words.index(END)] if END in model.words[:UNITS] else 0
    back = np.concatenate([[end] * 3, classes])
    first = model.unit_of[model.words.index(END)] if END in model.words[:UNITS] else UNITS - CLASSES
    unit = np.concatenate([[first], model.unit_of[rows[:-1]]])
    context = (unit * CLASSES + back[1 : 1 + len(rows)]) * FAR_GROUPS + model.group_of[back[: len(rows)]]
    return context, classes


def features(context: np.ndarray) -> np.ndarray:
    """Hashed feature buckets of each context, one column per template."""
    far, two, one = context % FAR_GROUPS, context // FAR_GROUPS % CLASSES, context // (FAR_GROUPS * CLASSES)
    raw = [one, two, far, one * CLASSES + two, one * FAR_GROUPS + far, two * FAR_GROUPS + far]
    hashed = [((v + 1 + (k << 20)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50) for k, v in enumerate(raw)]
    return np.stack([np.zeros(len(context), np.int64), *(1 + h.astype(np.int64) % (BUCKETS - 1) for h in hashed)], 1)


def class_log_odds(context: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log probabilities (base e) of all classes for each context."""
    out = np.empty((len(context), CLASSES), np.float32)
    for start in range(0, len(context), 8192):  # keeps the double-precision part small
        parts = features(context[start : start + 8192])
        scores = weights[parts[:, 0]].astype(np.float64)
        for k in range(1, parts.shape[1]):
            scores += weights[parts[:, k]]
        scores -= scores.max(1, keepdims=True)
        out[start : start + 8192] = scores - np.log(np.exp(scores).sum(1, keepdims=True))
    return out


def _context_counts(texts: DataFrame, shared) -> DataFrame:
    """Every context of the corpus with the classes that follow it and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        vocabulary = Vocabulary(model.words)
        total = np.zeros(UNITS * CLASSES * FAR_GROUPS * CLASSES, np.uint32)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                cells = [np.empty(0, np.int64)]
                for text in batch.column(0).slice(start, 1024):
                    context, classes = contexts(vocabulary.rows(tokens(text.as_py())), model)
                    cells.append(context * CLASSES + classes)
                cell, n = np.unique(np.concatenate(cells), return_counts=True)
                total[cell] += n.astype(np.uint32)
        cell = np.flatnonzero(total)
        for start in range(0, len(cell), 100_000):
            part = cell[start : start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part].astype(np.int64))], ["cell", "n"])

    cells = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    split = cells.select((F.col("cell") / CLASSES).cast("long").alias("context"), (F.col("cell") % CLASSES).cast("int").alias("class"), "n")
    return split.groupBy("context").agg(F.collect_list(F.struct("class", "n")).alias("next"))  # at most CLASSES each


def _feature_counts(table: DataFrame, weights: np.ndarray | None = None) -> np.ndarray:
    """Counts per bucket and class, added up over all contexts: those that the model with
    these weights expects, or else those observed. Their difference is the gradient."""
    shared = table.sparkSession.sparkContext.broadcast(weights)

    def gradient(batches: Iterator[pa.Array]) -> np.ndarray:
        out = np.zeros((BUCKETS, CLASSES), np.float32)
        for rows in batches:
            context, following = rows.flatten()
            context = context.to_numpy()
            observed = np.zeros((len(rows), CLASSES))
            at = np.repeat(np.arange(len(rows)), following.value_lengths().to_numpy())
            classes, n = (part.to_numpy() for part in following.flatten().flatten())
            observed[at, classes] = n
            counts = observed
            if shared.value is not None:
                counts = np.exp(class_log_odds(context, shared.value)) * observed.sum(1, keepdims=True)
            for buckets in features(context).T:
                order = np.argsort(buckets, kind="stable")
                first = np.flatnonzero(np.diff(buckets[order], prepend=-1))
                out[buckets[order][first]] += np.add.reduceat(counts[order], first, 0)
        return out

    total = summed_arrays(table.select(F.struct("context", "next").alias("row")), gradient, "row")
    shared.destroy()
    return total


def train(texts: DataFrame, updates: int = 12) -> tuple[Model, DataFrame]:
    """Fit the model on a table with a text column; also returns the table of word counts."""
    words = materialize(count_words(texts), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()
    names = [bytes(r[0]) for r in common]
    rows = len(names) + ENDINGS
    model = Model(
        names, np.array([r[1] for r in common], np.int64), np.zeros(rows, np.int64), np.zeros(rows, np.int64),
        np.zeros(CLASSES, np.int64), np.zeros((BUCKETS, CLASSES), np.float32), np.zeros(CLASSES), int(total), int(distinct),
    )
    context = texts.sparkSession.sparkContext
    endings = np.array([ending(w) for w in names], np.int64)
    own = np.arange(len(names)) < OWN_ROWS
    table_row = np.concatenate([np.where(own, np.arange(len(names)), OWN_ROWS + endings), OWN_ROWS + np.arange(ENDINGS)])
    shared = context.broadcast((names, table_row))

    def follow(batches: Iterator[pa.Array]) -> np.ndarray:
        out = np.zeros((OWN_ROWS + ENDINGS) * FOLLOWED, np.int64)
        vocabulary = None
        for texts in batches:
            vocabulary = vocabulary or Vocabulary(shared.value[0])
            for start in range(0, len(texts), 1024):
                found = vocabulary.rows([w for t in texts[start : start + 1024] for w in tokens(t.as_py())])
                before = np.minimum(np.concatenate([[0], found[:-1]]), FOLLOWED - 1)
                out += np.bincount(shared.value[1][found] * FOLLOWED + before, minlength=len(out))
        return out.astype(np.float32)

    followers = summed_arrays(texts, follow, "text").reshape(-1, FOLLOWED)
    shared.destroy()
    classes = word_classes(followers.astype(float))
    model.class_of = classes[table_row]
    model.unit_of = np.where(np.arange(rows) < UNITS - CLASSES, np.arange(rows), UNITS - CLASSES + model.class_of)
    sums = np.stack([followers[classes == c].sum(0) for c in range(CLASSES)]).astype(float)
    profile = np.sqrt(sums / np.maximum(1, sums.sum(1, keepdims=True)))
    seeds = profile[np.argsort(-sums.sum(1))[:: max(1, CLASSES // FAR_GROUPS)][:FAR_GROUPS]]
    model.group_of = np.argmax(profile @ seeds.T, 1)

    shared = context.broadcast(model)
    # The number of contexts is bounded, and each task of an update sends a whole gradient.
    table = materialize(_context_counts(texts, shared), "contexts").coalesce(GRADIENT_TASKS)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value.words)
        for batch in batches:
            found = shared.value.class_of[vocabulary.rows(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column(1)], ["class", "n"])

    masses = words.mapInArrow(classify, "class long, n long").groupBy("class").agg((F.sum("n") + F.count(F.lit(1))).alias("m"))
    mass = np.ones(CLASSES)
    for r in masses.collect():
        mass[r[0]] += r[1]
    model.class_mass = np.log10(mass)
    model.weights[0] = np.log(mass / mass.sum())
    speed = np.zeros_like(model.weights)
    observed = _feature_counts(table)
    for _ in range(updates):
        expected = _feature_counts(table, model.weights)
        # Scaled by the curvature; the prior of one count keeps rare features small.
        step = (observed - expected) / (np.maximum(observed, expected) + 1)
        speed = 0.6 * speed + 0.3 * step.astype(np.float32)
        model.weights = model.weights + speed
    shared.destroy()
    return model, words


def score_texts(docs: DataFrame, model: Model, words: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: id, n_tokens, n_known, base_score and score, both in log10.

    Counts of common words come with the model. Each document's other words are joined
    with the table of all counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        vocabulary, known = Vocabulary(model.words), len(model.words)
        logs = np.concatenate([np.log10(model.counts + 1.0), np.zeros(ENDINGS)])
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sizes, commons, sums, class_parts, rare = [], [], [], [], []
                found, following = [], []
                for text in part.column(1):
                    own = tokens(text.as_py())
                    rows = vocabulary.rows(own)
                    common = rows < known
                    sizes.append(len(own))
                    commons.append(int(common.sum()))
                    sums.append(float(logs[rows].sum()))
                    rare.append(list(Counter(own[i] for i in np.flatnonzero(~common)).items()))
                    context, classes = contexts(rows, model)
                    found.append(context)
                    following.append(classes)
                # Contexts repeat, so each distinct one is put through the softmax once.
                distinct, at = np.unique(np.concatenate(found), return_inverse=True)
                classes = np.concatenate(following)
                odds = class_log_odds(distinct, model.weights)[at, classes].astype(np.float64) / np.log(10) - model.class_mass[classes]
                class_parts = np.add.reduceat(odds, np.concatenate([[0], np.cumsum(sizes)[:-1]]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array(sizes, pa.int64()), pa.array(commons, pa.int64()), pa.array(sums),
                        pa.array(class_parts), pa.array([[{"word": w, "k": k} for w, k in r] for r in rare], others),
                    ],
                    ["id", "n_tokens", "common", "logs", "classes", "rare"],
                )

    others = pa.list_(pa.struct([("word", pa.binary()), ("k", pa.int64())]))
    schema = "id long, n_tokens long, common long, logs double, classes double, rare array<struct<word: binary, k: long>>"
    rows = docs.select(F.col(id_col).cast("long"), F.col("text").cast("string")).mapInArrow(score, schema)
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "scored")
    looked_up = rows.select("row", F.inline("rare")).join(words, "word").groupBy("row").agg(
        F.sum("k").alias("more"), F.sum(F.col("k") * F.log10(F.col("n") + 1)).alias("more_logs")
    )
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return rows.select("row", "id", "n_tokens", "common", "logs", "classes").join(looked_up, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("common") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (logs + F.col("classes")).alias("score"),
    )


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", updates: int = 12) -> DataFrame:
    """Train on the documents that aren't held out, and score all of them.

    Returns the id, held_out, n_tokens, n_known, train_tokens, base_score (the word
    frequencies alone) and score (the model). A null or empty text is one token, its end.
    Repeated rows each get a row; other columns are ignored.
    """
    texts = docs.filter(~held_out).select(F.col("text").cast("string").alias("text"))
    model, words = train(texts, updates)
    scored = score_texts(docs, model, words, id_col)
    return scored.withColumns({"held_out": held_out, "train_tokens": F.lit(model.total).cast("long")}).select(
        id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
