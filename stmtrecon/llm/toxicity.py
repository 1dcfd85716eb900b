"""Score the toxicity of texts by their nearest labelled examples.

Words that are far more frequent in toxic texts are the terms, as whole words and
as word beginnings, so that endings do not matter.  Texts are TF-IDF vectors over
all of them, and each text is compared by exact cosine with labelled examples in an inverted
index.  The index keeps, for each block of examples and each term, the largest
weight; blocks that cannot reach the best neighbours found so far are skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.llm.labelled import fit_logistic, labelled_sample, predict_logistic
from stmtrecon.llm.text import alnum, text_parts

#: Labelled texts of each class that terms and examples come from, and their bytes in all.
PER_CLASS = 4_000
MAX_BYTES = 64 << 20
NEIGHBOURS = 12
BLOCK = 64
#: Characters of the word beginnings that serve as terms besides whole words.
STEMS = (4, 5, 6)
#: A term must be this many times as frequent in toxic texts, stand in so many of them,
#: also as a share, and follow as many different words there.
LIFT, LEAST, LEAST_SHARE = 20, 3, 0.005
TOXIC = 0.7


def _terms(text: bytes) -> dict[str, set[str]]:
    """Each term of a text with the words it follows.

    Terms are `` word `` for whole words and `` stem`` for longer words that begin so.
    """
    words = [w.decode() for w in alnum(text).split()]
    found: dict[str, set[str]] = {}
    for before, word in set(zip(["", *words], words)):
        for term in [f" {word} ", *(f" {word[:n]}" for n in STEMS if len(word) > n)]:
            found.setdefault(term, set()).add(before)
    return found


def choose_terms(toxic: list[bytes], clean: list[bytes]) -> list[str]:
    """All terms that are typical of toxic texts.

    The incidental words of a much-copied toxic text are frequent too, but
    always follow the same word, which tells them from those in real use.
    """
    count, follows = Counter(), {}
    for text in toxic:
        for term, before in _terms(text).items():
            count[term] += 1
            follows.setdefault(term, set()).update(before)
    least = max(LEAST, LEAST_SHARE * len(toxic))
    count = {term: n for term, n in count.items() if min(n, len(follows[term])) >= least}
    usual = Counter(term for text in clean for term in _terms(text).keys() & count.keys())
    lift = LIFT * len(toxic) / max(1, len(clean))
    return sorted(term for term, n in count.items() if n >= lift * (usual[term] + 0.2))


@dataclass
class ToxicityModel:
    """Terms with their IDF, the example index and the calibration of the votes."""

    terms: list[str]
    idf: np.ndarray
    labels: np.ndarray = field(default_factory=lambda: np.empty(0))
    postings: list[dict[int, tuple[np.ndarray, np.ndarray]]] = field(default_factory=list)
    largest: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of unit length."""
        at = np.fromiter(counts, int, len(counts))
        w = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[at]
        return at, w / np.sqrt(w @ w)

    def index(self, examples: list[dict[int, int]], labels: Iterable[int]) -> None:
        """Posting lists of the examples in blocks, with each block's largest weights."""
        self.labels = np.array(list(labels))
        lists: list[dict[int, list[tuple[int, float]]]] = [{} for _ in self.terms]
        self.largest = np.zeros((-(-len(examples) // BLOCK), len(self.terms)))
        for k, counts in enumerate(examples):
            for term, w in zip(*self.vector(counts)):
                lists[term].setdefault(k // BLOCK, []).append((k, w))
                self.largest[k // BLOCK, term] = max(w, self.largest[k // BLOCK, term])
        self.postings = [
            {b: (np.array([k % BLOCK for k, _ in p]), np.array([w for _, w in p])) for b, p in blocks.items()}
            for blocks in lists
        ]

    def nearest(self, counts: dict[int, int], skip: int = -1) -> list[tuple[float, int]]:
        """(cosine, example) of the nearest examples, best first; ``skip`` is left out."""
        terms, weights = self.vector(counts)
        bound = self.largest[:, terms] @ weights
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(best) == NEIGHBOURS and bound[block] < best[-1][0]:
                break
            cosine = np.zeros(BLOCK)
            for term, w in zip(terms.tolist(), weights):
                if block in self.postings[term]:
                    at, own = self.postings[term][block]
                    cosine[at] += w * own
            found = [(c, block * BLOCK + k) for k, c in enumerate(cosine.tolist()) if c > 0 and block * BLOCK + k != skip]
            best = sorted(best + found, key=lambda x: (-x[0], x[1]))[:NEIGHBOURS]
        return best

    def votes(self, near: list[tuple[float, int]], counts: dict[int, int]) -> tuple[float, float]:
        """Votes weighted by nearness, and how often the terms stand in the text."""
        vote = sum(c * (1 if self.labels[k] else -1) for c, k in near) / NEIGHBOURS
        return vote, np.log1p(sum(counts.values()))


class _Finder:
    """Counts the chosen terms of a text in one pass over it."""

    def __init__(self, terms: list[str]):
        self.automaton = ahocorasick.Automaton()
        for k, term in enumerate(terms):
            # One character for each byte, as in the texts below.
            self.automaton.add_word(term.encode().decode("latin-1"), k)
        if terms:
            self.automaton.make_automaton()
        self.empty = not terms

    def counts(self, text: bytes | None) -> dict[int, int]:
        if self.empty or not text:
            return {}
        return Counter(k for _, k in self.automaton.iter(f" {alnum(text).decode('latin-1')} "))


def document_frequencies(docs: DataFrame, terms: list[str]) -> tuple[np.ndarray, int]:
    """In how many texts of the whole corpus each term stands, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, seen, rows = _Finder(terms), Counter(), 0
        for batch in text_parts(batches):
            rows += batch.num_rows
            for text in batch.column("text").to_pylist():
                seen.update(finder.counts(text).keys())
        seen[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())], ["term", "n"])

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "term long, n long")
    found = {r.term: r.n for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return np.array([found.get(k, 0) for k in range(len(terms))]), found.get(-1, 0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    allowed: Column | None = None,
    per_class: int = PER_CLASS,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Fit on the labelled texts whose ``doc_id`` satisfies ``allowed``.

    The sample is bounded; IDF comes from all of ``docs``.  Each example is
    scored by the others to calibrate the votes.  Without labels of both
    classes every text scores as the labels there are, and 0 without any.
    """
    sample = labelled_sample(docs, labels, "toxic", F.lit(True) if allowed is None else allowed, per_class, max_bytes)
    rows = sorted((r.order, r.label, r.text.encode()) for r in sample.collect())
    groups = [[text for _, label, text in rows if label == want] for want in (1, 0)]
    if not all(groups):
        return ToxicityModel([], np.empty(0), weights=np.array([0, 0, 30.0 if groups[0] else -30.0]))
    terms = choose_terms(*groups)
    seen, total = document_frequencies(docs, terms)
    model = ToxicityModel(terms, np.log((total + 1) / (seen + 1)) + 1)
    finder = _Finder(terms)
    counts = [finder.counts(text) for *_, text in rows]
    labelled = [(c, label) for c, (_, label, _) in zip(counts, rows) if c]
    model.index([c for c, _ in labelled], [label for _, label in labelled])
    x = [model.votes(model.nearest(c, skip=k), c) for k, (c, _) in enumerate(labelled)]
    silent = [label for c, (_, label, _) in zip(counts, rows) if not c]
    x, y = np.array(x + [(0.0, 0.0)] * len(silent)), np.array([label for _, label in labelled] + silent)
    model.weights = fit_logistic(x, y, penalty=0.1)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the evidence for each row of ``docs``.

    ``evidence`` lists the terms found; ``cosines`` the nearness of the nearest
    examples.  Whole texts are scored; null and empty ones hold no term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        finder = _Finder(model.terms)
        for batch in text_parts(batches):
            counts = [finder.counts(text) for text in batch.column("text").to_pylist()]
            near = [model.nearest(c) if c else [] for c in counts]
            x = np.array([model.votes(n, c) for n, c in zip(near, counts)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(predict_logistic(x, model.weights)),
                    pa.array([sorted(model.terms[k].strip() for k in c) for c in counts], pa.list_(pa.string())),
                    pa.array([[c for c, _ in n] for n in near], pa.list_(pa.float64())),
                ],
                ["doc_id", "score", "evidence", "cosines"],
            )

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    return texts.mapInArrow(score, "doc_id long, score double, evidence array<string>, cosines array<double>")
