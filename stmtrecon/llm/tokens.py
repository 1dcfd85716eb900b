"""How many tokens every beginning of a text has, from one pass over it.

In byte-pair encoding, the tokens of a piece of text end with one last token,
and what stands before it is encoded as if it stood alone.  So the tokens of a
beginning follow from those of a shorter one: among the tokens that could come
last, exactly one leaves a neighbour that it would not merge with.  Pieces
(mostly words) are worked out once and kept, the new ones of many texts side by
side; the counts of a text are a running sum over its pieces.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stmtrecon.llm.text import text_parts

#: Pieces and token pairs that a Python worker keeps, some 300 and 100 bytes each.
KEPT_PIECES, KEPT_PAIRS = 200_000, 400_000
#: Pieces from this length on are worked out one by one.
_LONG = 100
#: Pieces that are worked out side by side, some kilobytes each at most.
_TOGETHER = 10_000
#: Pieces of texts whose steps are gathered at once, to save memory in long texts.
_SUMMED = 200_000
#: Token pairs that are looked up fastest, 8 bytes each.
_RECENT = 1_000_003
#: Stands between pieces; no UTF-8 text has this byte.
_GAP = b"\xff"
#: Characters from here on are classed as the tokenizer does; Unicode versions differ there.
_FAMILIAR = 0x530
_UNFAMILIAR = re.compile(f"[^\\x00-{chr(_FAMILIAR - 1)}]")


def _of_class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(_FAMILIAR) if unicodedata.category(chr(c))[0] == kind)


_LETTER, _NUMBER, _SPACE = _of_class("L"), _of_class("N"), r"\t-\r\x20\x85\xa0"
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
_OTHER = f"[^{_SPACE}{_LETTER}{_NUMBER}]+"
_PIECE = re.compile(f"{_ENDINGS}| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?{_OTHER}|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: A piece together with all white space before it.
_SPACED = re.compile(f"[{_SPACE}]*(?:[{_LETTER}]+|[{_NUMBER}]+|(?<! )(?:{_ENDINGS})|{_OTHER})|[{_SPACE}]+")
#: The usual case: one piece, with at most a space before it.
_SINGLE = re.compile(f" ?(?:[{_LETTER}]+|[{_NUMBER}]+)")


def _byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary.

    Printable characters stand for themselves, the others follow from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class _Classes(dict):
    """Characters of the same class for those whose class depends on the Unicode version."""

    def __init__(self, tokenizer: Tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if code >= _FAMILIAR:
            joined = [like for like in "a1!" if len(self.split(like + letter)) == 1]
            letter = joined[0] if joined else "\n"
        self[code] = letter
        return letter


class _Apart(dict):
    """Whether two neighbouring tokens remain as they are, by ``left * many + right``."""

    def __init__(self, tokenizer: Tokenizer, tokens: list[str]):
        self.encode, self.tokens = tokenizer.model.tokenize, tokens
        self.recent = np.full(_RECENT, -1)  # pairs and answers, each at a place that follows from the pair

    def __missing__(self, pair: int) -> bool:
        left, right = divmod(pair, len(self.tokens))
        before = self.tokens[left]
        found = self.encode(before + self.tokens[right]) if left else ()
        self[pair] = fits = not left or len(found) == 2 and found[0].value == before
        return fits

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The numbers of those among many pairs that remain as they are."""
        place = pairs % _RECENT
        known = self.recent[place]
        other = np.flatnonzero(known >> 1 != pairs)
        if len(other):
            asked = pairs[other]
            known[other] = 2 * asked + np.fromiter(map(self.__getitem__, asked.tolist()), bool, len(asked))
            self.recent[place[other]] = known[other]
        return np.flatnonzero(known & 1)


class _Endings:
    """Finds every token in many bytes at once, through a tree of the tokens' bytes."""

    def __init__(self, tokens: list[bytes]):
        numbers, rows, leaves = {b"": 0}, [], []
        for token in tokens:
            for size in range(1, len(token) + 1):
                if token[:size] not in numbers:
                    numbers[token[:size]] = len(numbers)
                    rows.append(numbers[token[: size - 1]])
                    leaves.append(token[size - 1])
        inner, row = np.unique(rows, return_inverse=True)
        #: The row of each node's followers; the last row is empty.
        self.row = np.full(len(numbers), len(inner), np.int32)
        self.row[inner] = np.arange(len(inner))
        self.after = np.zeros((len(inner) + 1, 256), np.int32)
        self.after[row, leaves] = np.arange(1, len(numbers))
        self.after[:, _GAP[0]] = 0
        self.token = np.zeros(len(numbers), np.int32)
        self.token[[numbers[token] for token in tokens]] = np.arange(len(tokens))

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each token begins and ends and its number, shorter ones first."""
        begin, node, size = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        found = []
        while len(begin):
            node = self.after[self.row[node], data[begin + size]]
            size += 1
            hit = np.flatnonzero(self.token[node])
            found.append((begin[hit], begin[hit] + size, self.token[node[hit]]))
            on = np.flatnonzero((node > 0) & (begin + size < len(data)))
            begin, node = begin[on], node[on]
        return tuple(map(np.concatenate, zip(*found)))


class PrefixCounter:
    """Token counts of all beginnings of texts, for a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        if parts["model"]["type"] != "BPE" or (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers are supported")
        tokenizer = Tokenizer.from_str(definition)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.classes = _Classes(tokenizer)
        as_bytes = {ord(letter): byte for byte, letter in enumerate(_byte_letters())}
        usable = {chr(letter) for letter in as_bytes}.issuperset
        self.tokens = ["", *filter(usable, tokenizer.get_vocab(with_added_tokens=False))]  # "" stands before the first
        self.endings = _Endings([token.translate(as_bytes).encode("latin-1") for token in self.tokens])
        self._forget()
        self.apart = _Apart(tokenizer, self.tokens)

    def _steps(self, pieces: Sequence[str]) -> Iterator[bytes]:
        """By how much each character changes the count, for pieces that are each encoded as a whole.

        The first bytes of all pieces are settled at once, then the second ones, and so on.
        """
        data = np.frombuffer(_GAP.join([b"", *[piece.encode() for piece in pieces], b""]), np.uint8)
        begin, end, token = self.endings.find(data)
        begin, end = begin - 1, end - 1  # from last byte to last byte
        many, apart = len(self.tokens), self.apart
        if len(pieces) > 1:
            gaps = np.flatnonzero(data == _GAP[0])
            place = (np.arange(len(data)) - np.repeat(gaps, np.diff(gaps, append=len(data)))).astype(np.uint16)[end]
            order = np.argsort(place, kind="stable")
            begin, end, token = begin[order], end[order], token[order]
            last, count = np.zeros(len(data), np.int64), np.zeros(len(data), np.int32)
            limits = np.cumsum(np.bincount(place)).tolist()
            for a, b in zip(limits, limits[1:]):
                pairs = last[begin[a:b]] * many + token[a:b]
                fits = a + apart.of(pairs)
                last[end[fits]] = token[fits]
                count[end[fits]] = count[begin[fits]] + 1
        else:
            order = np.argsort(end, kind="stable")
            last, sums = [0] * len(data), array("i", [0]) * len(data)
            for a, b, t in zip(begin[order].tolist(), end[order].tolist(), token[order].tolist()):
                if apart[last[a] * many + t]:
                    last[b], sums[b] = t, sums[a] + 1
            count = np.asarray(sums)
        ends = np.append(data[1:] & 0xC0 != 0x80, True)  # the last bytes of characters
        steps, at = np.diff(count[ends]).tobytes(), 0
        for piece in pieces:
            yield steps[at : at + 4 * len(piece)]
            at += 4 * len(piece) + 4

    def _forget(self) -> None:
        """Start with no known pieces."""
        self.pieces: defaultdict[str, int] = defaultdict()
        self.pieces.default_factory = self.pieces.__len__  # new pieces are numbered as they come
        #: The steps of all pieces end to end, and where each piece starts there.
        self.steps, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        """Work out pieces, with their white space, that were numbered last."""
        mixed = {spaced: self._cut(spaced) for spaced in new if not _SINGLE.fullmatch(self._shape(spaced))}
        wanted = {*chain.from_iterable(mixed.values()), *(spaced for spaced in new if spaced not in mixed)}
        parts = [[piece] for piece in wanted if len(piece) >= _LONG]
        steps: dict[str, bytes] = {}
        for part in chain(parts, batched((piece for piece in wanted if len(piece) < _LONG), _TOGETHER)):
            if len(self.apart) >= KEPT_PAIRS:
                self.apart.clear()
            steps.update(zip(part, self._steps(part)))
        for ending in steps.keys() & {"'re", "'ve", "'ll"}:  # without its last letter it is two pieces
            steps[ending] = array("i", [1, 1, sum(array("i", steps[ending])) - 2]).tobytes()
        own = b"".join([self._joined(mixed[s], steps) if s in mixed else steps[s] for s in new])
        self.steps = np.append(self.steps, np.frombuffer(own, np.int32))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(s) for s in new]))

    def _cut(self, spaced: str) -> list[str]:
        """The pieces that are encoded as a whole; then, if several, the white space before them."""
        shape = self._shape(spaced)
        pieces = [spaced[match.start() : match.end()] for match in _PIECE.finditer(shape)]
        space = len(shape) - len(shape.lstrip("\t\n\v\f\r \x85\xa0")) if len(pieces) > 1 else 0
        return [*pieces, spaced[:space]]

    def _joined(self, pieces: list[str], steps: dict[str, bytes]) -> bytes:
        *pieces, space = pieces
        joined, size = array("i", b"".join([steps[piece] for piece in pieces])), len(space)
        if size > 1:  # white space is one piece as long as nothing follows
            after = sum(joined[: size + 1])
            joined[:size] = array("i", steps[space])
            joined[size] = after - sum(joined[:size])
        return joined.tobytes()

    def _shape(self, text: str) -> str:
        """The text with unfamiliar characters replaced by others of their class."""
        return text.translate(self.classes) if _UNFAMILIAR.search(text) else text

    def _spaced(self, text: str) -> list[str]:
        shape = self._shape(text)
        if shape is text:
            return _SPACED.findall(text)
        return [text[m.start() : m.end()] for m in _SPACED.finditer(shape)]

    def counts_of(self, texts: Iterable[str]) -> np.ndarray:
        """Tokens of each beginning of each text, from its first character on, all texts end to end."""
        known, numbers, special, ends = len(self.pieces), [np.empty(0, np.int64)], [], [0]
        for text in texts:
            at, found = 0, []
            for match in self.special.finditer(text):
                # Until it is complete, a special token is ordinary text.
                last = match.end() - 1
                found += [*self._spaced(text[at:last]), text[last]]
                special.append((ends[-1] + match.start(), ends[-1] + last))
                at = match.end()
            found += self._spaced(text[at:])
            numbers.append(np.fromiter(map(self.pieces.__getitem__, found), np.int64, len(found)))
            ends.append(ends[-1] + len(text))
        if len(self.pieces) > known:
            self._learn(list(islice(self.pieces, known, None)))
        number, sizes, parts = np.concatenate(numbers), np.diff(self.starts), [np.zeros(1, np.int32)]
        for part in np.split(number, range(_SUMMED, len(number), _SUMMED)):
            size = sizes[part]
            shift = self.starts[part] - np.cumsum(size) + size
            parts.append(self.steps[np.repeat(shift, size) + np.arange(size.sum())])
        sums = np.concatenate(parts)
        steps = sums[1:]
        for first, last in special:
            steps[last] = 1 - steps[first:last].sum()
        if len(self.pieces) > KEPT_PIECES or len(self.steps) > _LONG * KEPT_PIECES:
            self._forget()
        np.cumsum(sums, out=sums)
        return steps - np.repeat(sums[ends[:-1]], np.diff(ends))

    def counts(self, text: str) -> np.ndarray:
        """Tokens of each beginning of ``text``, the first being its first character."""
        return self.counts_of([text])


@lru_cache(maxsize=1)
def _counter(definition: str) -> PrefixCounter:
    """The counter of a Python worker, which keeps what it knows from task to task."""
    return PrefixCounter(definition)


def prefix_tokens(docs: DataFrame, tokenizer_file: str, name: str = "prefix_tokens") -> DataFrame:
    """Add how many tokens each beginning of ``text`` has.

    Element ``k`` of the array ``name`` (from 1) counts the tokens of the first
    ``k`` characters, exactly as the tokenizer would encode these alone, without
    tokens that it adds at the ends.  A column of that name is replaced.  Null
    and empty texts have an empty array.  With :func:`tokens_of` and
    :func:`longest_within`, stored counts answer how long a text or any beginning
    is, and where to cut it for a budget, without encoding it again.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer, on a path
    that the driver can open.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.withColumn(name, F.lit([]).cast("array<int>"))
    names = docs.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in text_parts(batches):
            cols = dict(zip(names, batch.columns))
            texts = [text or "" for text in cols["text"].to_pylist()]
            ends = np.cumsum([0] + [len(text) for text in texts])
            cols[name] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counter.counts_of(texts)))
            yield pa.RecordBatch.from_arrays(list(cols.values()), names)

    return docs.mapInArrow(count, docs.schema)


def tokens_of(counts: Column | str, characters: Column | None = None) -> Column:
    """Tokens of the first ``characters`` characters, or of the whole text."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    at = F.size(counts) if characters is None else F.least(characters, F.size(counts))
    return F.coalesce(F.get(counts, at - 1), F.lit(0)).cast("long")


def longest_within(counts: Column | str, budget: int) -> Column:
    """Characters of the longest beginning that has at most ``budget`` tokens."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    fits = F.transform(counts, lambda n, k: F.when(n <= budget, k + 1))
    return F.coalesce(F.array_max(fits), F.lit(0)).cast("long")
