"""Fill-in-the-middle documents: a text's middle moved to its end, to be predicted.

A text is cut at two word boundaries. To find them without listing all words, it is
divided into blocks of fixed size, and a Fenwick tree holds how many words end, and how
many code points begin, in ranges of blocks. A descent over the tree finds the block of
a cut; the boundary is then looked up in that block alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

BLOCK = 4096
BATCH_BYTES = 16_000_000
_SPACE = np.zeros(256, np.bool_)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class CutIndex:
    """Finds where the k-th unit of a UTF-8 text ends.

    A unit is a word with the white space before it; white space at the end of the text
    is one of its own.
    """

    def __init__(self, text: bytes, block: int = BLOCK):
        raw = np.frombuffer(text, np.uint8)
        space = _SPACE[raw]
        self.block = block
        self.ends = ~space
        self.ends[:-1] &= space[1:]
        self.ends[-1:] = True
        self.starts = (raw & 0xC0) != 0x80
        blocks = np.arange(0, len(raw), block)
        self.units, self.chars = (_tree(np.add.reduceat(bits, blocks, dtype=np.int64)) if len(raw) else np.zeros(1, np.int64)
                                  for bits in (self.ends, self.starts))
        self.n = int(np.count_nonzero(self.ends))

    def cut(self, k: int) -> tuple[int, int]:
        """The byte and the code point after the first ``k`` units."""
        if k == 0:
            return 0, 0
        at, chars, size = 0, 0, len(self.units) - 1
        step = 1 << (size.bit_length() - 1)
        while step:
            if at + step <= size and self.units[at + step] < k:
                at += step
                k -= int(self.units[at])
                chars += int(self.chars[at])
            step >>= 1
        first = at * self.block
        end = first + int(np.flatnonzero(self.ends[first : first + self.block])[k - 1]) + 1
        return end, chars + int(np.count_nonzero(self.starts[first:end]))


def _tree(counts: np.ndarray) -> np.ndarray:
    """A Fenwick tree: the cell i holds the sum of as many counts up to i as its lowest set bit says."""
    tree = np.concatenate([[0], counts])
    step = 1
    while 2 * step < len(tree):
        upper = tree[2 * step :: 2 * step]
        upper += tree[step :: 2 * step][: len(upper)]
        step *= 2
    return tree


def _rearrange(text: bytes, key: str, percent: int, spm_percent: int) -> tuple[int, str, bytes, int | None, int | None]:
    index = CutIndex(text)
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, chosen, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or chosen % 100 >= percent or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return index.n, PLAIN, text, None, None
    low, high = sorted((first % (index.n + 1), second % (index.n + 1)))
    (a, a_chars), (b, b_chars) = index.cut(low), index.cut(high)
    p, s, m = PREFIX.encode() + text[:a], SUFFIX.encode() + text[b:], MIDDLE.encode() + text[a:b]
    spm = order % 100 < spm_percent
    return index.n, SPM if spm else PSM, (s + p if spm else p + s) + m, a_chars, b_chars - a_chars


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rearrange ``percent`` of the documents, chosen and cut by a hash of seed and id.

    Returns the id, n (units), form, text, prefix_chars and middle_chars. The form is psm
    (prefix, suffix, middle), spm (suffix first; ``spm_percent`` of them) or plain: unchanged,
    with null lengths. Empty and null texts, and texts that contain a marker, stay plain; a
    null text becomes an empty one. Repeated rows give equal rows. Other columns are ignored.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, first, size = [], 0, 0
            texts = batch.column(2)
            for i, key in enumerate(batch.column(1).to_pylist()):
                rows.append(_rearrange(texts[i].as_py(), key, percent, spm_percent))
                size += len(rows[-1][2])
                if size >= BATCH_BYTES or i + 1 == len(texts):
                    n, form, text, before, middle = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(first, len(rows)), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                            pa.array(text, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(middle, pa.int64()),
                        ],
                        [id_col, "n", "form", "text", "prefix_chars", "middle_chars"],
                    )
                    rows, first, size = [], i + 1, 0

    ids = docs.schema[id_col].dataType.simpleString()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col(id_col), key.alias("key"), text.alias("text")).mapInArrow(
        convert, f"`{id_col}` {ids}, n long, form string, text string, prefix_chars long, middle_chars long"
    )


def restored_text(text: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    prefix, suffix = (F.when(form == PSM, parts[a]).otherwise(parts[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(form == PLAIN, text).otherwise(F.concat(prefix, parts[3], suffix))
