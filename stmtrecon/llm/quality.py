"""Score the quality of texts by how well two dictionaries compress them.

One zstandard dictionary is built from labelled good texts, one from bad ones.
A text is closer to the class whose dictionary makes it smaller.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.llm.labelled import fit_logistic, labelled_sample, predict_logistic
from stmtrecon.llm.text import text_parts

#: Labelled texts of each class that the model is fitted on, and their bytes in all.
PER_CLASS = 4_000
MAX_BYTES = 64 << 20
DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Scores from here on count as good.
GOOD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad texts, and the weights that calibrate them."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return predict_logistic(_features(texts, self.good, self.bad), self.weights)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _features(texts: list[bytes | None], good: bytes, bad: bytes) -> np.ndarray:
    """Normalised difference of the compressed sizes, and the smaller one a byte."""
    by_good, by_bad = _compressor(good), _compressor(bad)
    rows = np.array([(len(by_good.compress(t or b"")), len(by_bad.compress(t or b"")), len(t or b"")) for t in texts])
    g, b, n = rows.reshape(-1, 3).T.astype(float)
    ratio = np.minimum(g, b) / (n + 20)
    return np.column_stack([20 * (b - g) / (np.maximum(g, b) + 50), 10 * ratio, 10 * np.abs(ratio - 0.35), np.log1p(n) / 2])


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: they are the dictionary themselves
        return b"".join(texts)[-DICTIONARY_BYTES:]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    allowed: Column | None = None,
    per_class: int = PER_CLASS,
    max_bytes: int = MAX_BYTES,
) -> QualityModel:
    """Fit on the labelled texts whose ``doc_id`` satisfies ``allowed``.

    Two thirds of the sample make the dictionaries, the rest calibrates.
    Without labels of both classes every text scores as the labels there are,
    and 0.5 without any.
    """
    sample = labelled_sample(docs, labels, "quality", F.lit(True) if allowed is None else allowed, per_class, max_bytes)
    rows = sorted((r.order, r.label, r.text.encode()) for r in sample.collect())
    train, test = [r for k, r in enumerate(rows) if k % 3], rows[::3]
    # Lines that texts share tell which texts were copied, not which are good.
    seen = Counter(line for *_, text in rows for line in set(text.split(b"\n")))
    own = [(label, b"\n".join(x for x in text.split(b"\n") if seen[x] == 1)) for _, label, text in train]
    good, bad = (_dictionary([text for label, text in own if label == want and text]) for want in (1, 0))
    y = np.array([label for _, label, _ in test], float)
    if len(set(y)) < 2:
        return QualityModel(good, bad, np.array([0, 0, 0, 0, 30 * (2 * y.mean() - 1) if len(y) else 0.0]))
    return QualityModel(good, bad, fit_logistic(_features([t for *_, t in test], good, bad), y))


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the score (0 to 1, higher is better) to every row of ``docs``.

    Whole texts are scored; null ones count as empty.  A column of that name
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.withColumn(name, F.lit(0.0))
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            cols = dict(zip(names, batch.columns))
            cols[name] = pa.array(shared.value.scores(cols["text"].cast(pa.binary()).to_pylist()))
            yield pa.RecordBatch.from_arrays(list(cols.values()), names)

    return docs.mapInArrow(score, docs.schema)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = GOOD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``."""
    scored = score_quality(docs, model, "quality of the text")
    return scored.where(F.col("quality of the text") >= threshold).drop("quality of the text")
