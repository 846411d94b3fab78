"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. A
window of text that the toxic dictionary shortens more than the ordinary one does
speaks for toxicity. How many bytes a window must save, and how many such windows
a text must hold, is calibrated on labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# A window is one word with the space before it; savings are counted up to this many bytes.
MOST_SAVED = 8
REMEMBERED_WINDOWS = 600_000
# zstandard looks for no matches near the end of its input, and stores very short inputs
# as they are. Padding on both sides makes the size follow from the window.
PADDING = b"\0" * 24


def windows(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _compressor(dictionary: bytes):
    import zstandard

    settings = zstandard.ZstdCompressionParameters.from_level(
        9, source_size=80, dict_size=len(dictionary), min_match=4,
        write_content_size=False, write_dict_id=False, write_checksum=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress


@dataclass
class Detector:
    """The two dictionaries and the weights that turn savings into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2 * MOST_SAVED + 2))

    def savings(self) -> Savings:
        return Savings(self.toxic, self.ordinary)

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(counts) @ self.weights, -30, 30)))


class Savings(dict):
    """Bytes that the toxic dictionary saves on a window against the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.trained = bool(toxic and ordinary)

    def __missing__(self, window: bytes) -> int:
        if not self.trained:
            return 0
        text = PADDING + b" " + window + b" " + PADDING
        saved = len(self.ordinary(text)) - len(self.toxic(text))
        self[window] = saved = min(MOST_SAVED, max(0, saved))
        return saved

    def counts(self, text: str | None) -> np.ndarray:
        """Windows by bytes saved; place 0 counts those that save nothing."""
        if len(self) > REMEMBERED_WINDOWS:
            self.clear()
        saved = np.fromiter(map(self.__getitem__, windows(text)), np.int64)
        return np.bincount(saved, minlength=MOST_SAVED + 1)


def features(counts: np.ndarray) -> np.ndarray:
    """Per text: windows that save at least k bytes, as a number and as a share of all."""
    above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    share = above[:, 1:] / np.sqrt(np.maximum(above[:, :1], 25))
    return np.hstack([np.ones((len(counts), 1)), np.log1p(above[:, 1:]), share, np.log1p(above[:, :1]) / 10])


def train_dictionaries(toxic: list[str], ordinary: list[str], size: int) -> tuple[bytes, bytes]:
    """The content of the two dictionaries, of at most ``size`` bytes each.

    Toxic documents are mostly ordinary text. Their telling windows start with stems
    that words of toxic documents share and words of other documents rarely do. These
    windows make up the toxic dictionary; the ordinary one holds the commonest
    windows of ordinary documents. The commonest come last, where matches are cheapest.
    """
    hot, cold = Counter(), Counter()
    for docs, seen in ((toxic, hot), (ordinary, cold)):
        for text in docs:
            seen.update(set(windows(text)))
    ratio = len(ordinary) / max(1, len(toxic))
    stems, rivals = Counter(), Counter()
    for w, n in hot.items():
        if n * ratio > 2 * cold[w]:
            for k in range(4, min(len(w), 16) + 1):
                stems[w[:k]] += n
    stems = Counter({s: n for s, n in stems.items() if n >= 4})
    for w, n in cold.items():
        if n * 200 <= len(ordinary):  # a word common in ordinary documents speaks for itself alone
            for k in range(4, min(len(w), 16) + 1):
                if w[:k] in stems:
                    rivals[w[:k]] += n
    gain = {s: n * math.log((n + 0.5) * ratio / (rivals[s] + 0.5)) for s, n in stems.items()}
    kept: list[bytes] = []
    for s in sorted(gain, key=lambda s: (-gain[s], -len(s), s)):
        if gain[s] < 12:
            break
        if stems[s] * ratio > 6 * (rivals[s] + 0.5) and not any(s.startswith(k) or k.startswith(s) for k in kept):
            kept.append(s)
    telling = Counter({w: n for w, n in hot.items() if w.startswith(tuple(kept))})
    return tuple(b"".join(b" " + w for w, _ in reversed(seen.most_common(size // 3)))[-size:] for seen in (telling, cold))


def fit_detector(labelled: Iterable[tuple[str | None, int]], dictionary_bytes: int = 32_768, folds: int = 3) -> Detector:
    """Train the dictionaries and calibrate the score.

    The weights are fitted on texts that the dictionaries haven't seen: each fold is
    measured with dictionaries of the others. Final dictionaries come from all texts.
    With fewer than ten texts of either label, the score is the share of toxic ones.
    """
    texts = [(t or "", int(y)) for t, y in labelled]
    labels = np.array([y for _, y in texts], float)
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    flat = Detector(b"", b"")
    flat.weights[0] = math.log(rate / (1 - rate))
    if min(labels.sum(), (1 - labels).sum()) < 10:
        return flat

    def dictionaries(rows: list[tuple[str, int]]) -> tuple[bytes, bytes]:
        return train_dictionaries([t for t, y in rows if y], [t for t, y in rows if not y], dictionary_bytes)

    counts = np.zeros((len(texts), MOST_SAVED + 1), np.int64)
    fold = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels)) % folds  # both labels in each
    for k in range(folds):
        savings = Savings(*dictionaries([r for r, f in zip(texts, fold, strict=True) if f != k]))
        for i in np.flatnonzero(fold == k):
            counts[i] = savings.counts(texts[i][0])
    toxic, ordinary = dictionaries(texts)
    if not toxic:
        return flat
    x = features(counts)
    w = np.zeros(x.shape[1])
    for _ in range(40):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.3 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (labels - p) - 0.3 * w)
    return Detector(toxic, ordinary, w)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id") -> list[tuple[str, int]]:
    """At most ``rows`` labelled texts, chosen by a hash of the id."""
    known = labels.filter("toxic is not null").select(F.col(id_col), F.col("toxic").cast("int").alias("_toxic"))
    chosen = known.orderBy(F.xxhash64(id_col), id_col, "_toxic").limit(rows)
    found = docs.select(id_col, F.col("text").alias("_text")).join(F.broadcast(chosen), id_col)
    return sorted((r[0] or "", r[1]) for r in found.select("_text", "_toxic").collect())


def score_texts(docs: DataFrame, detector: Detector, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic; null counts as empty. All columns stay."""
    model = docs.sparkSession.sparkContext.broadcast(detector)
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).cast("string").alias("_text"))
    schema = StructType([rows.schema["_row"], StructField("_score", DoubleType())])
    known: dict[int, Savings] = {}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = known.get(0) or known.setdefault(0, model.value.savings())
        for batch in batches:
            if batch.num_rows:
                counts = np.array([savings.counts(t.as_py()) for t in batch.column(1)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.value.score(counts), pa.float64())], ["_row", "_score"]
                )

    return rows.mapInArrow(score, schema).select("_row.*", F.col("_score").alias(out))
