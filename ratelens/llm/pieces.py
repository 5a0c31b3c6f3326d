"""SentencePiece encoding and decoding for vocabularies of the merge type.

A text starts as single characters. An agenda holds every pair of adjacent symbols that
together are a vocabulary entry, in order of that entry's score, the leftmost first among
equals. The best pair is merged, the pairs it forms with its new neighbours join the
agenda, and so on until none is left.

Symbols only meet where some entry has their characters side by side. Texts are therefore
encoded in parts cut everywhere else, mostly single words. The new words of a batch go
through their agendas side by side, a merge each per step, and a worker remembers them.
"""

import re
from array import array
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of at most this many characters are remembered, and about this many of them by
# each Python worker; a full memory starts afresh.
REMEMBERED_LENGTH = 48
REMEMBERED = 500_000

# Texts encoded at once hold about this many bytes.
BATCH_BYTES = 1_000_000

_BLANK = "▁"  # stands for a blank inside the model
_SPAN = 1 << 24  # more than there are symbols
_WORD = re.compile(f"{_BLANK}+[^{_BLANK}]*|[^{_BLANK}]+")


class PieceEncoder:
    """Token ids of texts under the sentencepiece model at ``path``, a merge-type one with
    byte fallback and no entries of its user's own."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        entries = range(model.get_piece_size())
        if any(model.is_unused(i) for i in entries) or not any(model.is_byte(i) for i in entries):
            raise ValueError(f"{path} has unused entries or no byte fallback")
        plain = [i for i in entries if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self._ids = {model.id_to_piece(i): i for i in plain}
        self._cost = {piece: -model.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._meet = {piece[i:i + 2] for piece in self._ids for i in range(len(piece) - 1)}
        self._words_apart = not any(pair[1] == _BLANK != pair[0] for pair in self._meet)
        self._known = {}

        # Symbols are ids, or for characters that are no entry their code after all ids.
        self._size = model.get_piece_size()
        self._symbol = np.arange(0x110000, dtype=np.int64) + self._size
        for piece, i in self._ids.items():
            if len(piece) == 1:
                self._symbol[ord(piece)] = i
        joins = {}
        for piece, i in self._ids.items():
            for cut in range(1, len(piece)):
                halves = [self._symbol[ord(h)] if len(h) == 1 else self._ids.get(h) for h in (piece[:cut], piece[cut:])]
                if None not in halves:
                    joins[int(halves[0] * _SPAN + halves[1])] = i
        # All pairs that can be merged, what they become and their place in the order of
        # scores; the last row stands for every other pair.
        self._pairs = np.array([*sorted(joins), np.iinfo(np.int64).max])
        self._joined = np.array([*(joins[k] for k in self._pairs[:-1].tolist()), 0])
        costs = np.array([-model.get_score(int(i)) for i in self._joined[:-1]] + [np.inf])
        self._rank = np.unique(costs, return_inverse=True)[1]

    def _merge(self, part: str) -> bytes:
        """Ids of a part, as 32-bit integers."""
        n, cost = len(part), self._cost
        end = list(range(1, n + 1))  # where the symbol that starts here ends; 0 if none does
        before = list(range(-1, n))  # where the symbol before the one that starts here starts
        agenda = [(cost[part[i:i + 2]], i, i + 1, i + 2) for i in range(n - 1) if part[i:i + 2] in cost]
        heapify(agenda)
        while agenda:
            _, left, middle, right = heappop(agenda)
            if end[left] != middle or end[middle] != right:
                continue  # one of the two has been merged since
            end[left], end[middle], before[right] = right, 0, left
            if right < n and (found := cost.get(part[left:end[right]])) is not None:
                heappush(agenda, (found, left, right, end[right]))
            first = before[left]
            if first >= 0 and (found := cost.get(part[first:right])) is not None:
                heappush(agenda, (found, first, left, right))
        symbols, at = [], 0
        while at < n:
            symbol = part[at:end[at]]
            symbols.append(self._ids[symbol] if symbol in self._ids else self._size + ord(symbol))
            at = end[at]
        return self._spelled(symbols)

    def _spelled(self, symbols: list[int]) -> bytes:
        """Ids as 32-bit integers; characters that are no entry become an id for each byte."""
        ids = []
        for s in symbols:
            if s < self._size:
                ids.append(s)
            else:
                ids += [self._bytes[b] for b in chr(s - self._size).encode("utf-8", "surrogatepass")]
        return array("i", ids).tobytes()

    def _cut(self, word: str) -> list[str]:
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self._meet]
        return [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)])]

    def _pair_at(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of the pairs that start at the places ``at``, both symbols in one word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * _SPAN + symbols[after]
        row = np.searchsorted(self._pairs, key)
        return np.where((self._pairs[row] == key) & (owner[at] == owner[after]) & (after > at), row, len(self._pairs) - 1)

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of the words, which take a step of their agendas at a time."""
        symbols = self._symbol[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        pair = self._pair_at(symbols, owner, np.arange(len(symbols)))
        last, done = self._rank[-1], []
        while n := len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(self._rank[pair] * n + np.arange(n), starts)
            merging = best < last * n
            left = best[merging] % n
            symbols[left] = self._joined[pair[left]]
            goes_on = np.repeat(merging, np.diff(starts, append=n))
            done.append((owner[~goes_on], symbols[~goes_on]))
            goes_on[left + 1] = False
            left = np.cumsum(goes_on)[left] - 1
            symbols, owner, pair = symbols[goes_on], owner[goes_on], pair[goes_on]
            for at in (left, left[left > 0] - 1):
                pair[at] = self._pair_at(symbols, owner, at)
        owner, symbols = (np.concatenate(c) for c in zip(*done))
        order = np.argsort(owner, kind="stable")
        symbols, ends = symbols[order].astype(np.int32), np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        spelled = set(owner[order][symbols >= self._size].tolist())
        ids, start = symbols.tobytes(), 0
        for i, (word, end) in enumerate(zip(words, ends)):
            self._known[word] = self._spelled(symbols[start:end].tolist()) if i in spelled else ids[4 * start:4 * end]
            start = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without ids for its begin or end."""
        split = _WORD.findall if self._words_apart else self._cut
        texts = [split(self.model.normalize(t)) for t in texts]
        words, known = set().union(*texts), self._known
        long = {w for w in words if len(w) > REMEMBERED_LENGTH}
        words -= long
        new = words - known.keys()
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = words
        if new:
            self._learn(list(new))
        known.update((w, b"".join(map(self._merge, self._cut(w)))) for w in long)
        ids = [np.frombuffer(b"".join(map(known.__getitem__, ws)), np.int32) for ws in texts]
        for w in long:
            del known[w]
        return ids


# Python workers serve many tasks; the words one has seen help the next.
_encoder = lru_cache(maxsize=1)(PieceEncoder)


def _portions(texts: pa.StringArray):
    """Ranges of consecutive texts that hold ``BATCH_BYTES`` together, or a single longer one."""
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + n > BATCH_BYTES:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(texts):
        yield start, len(texts)


def _encode(batches, path: str, decode: bool):
    encoder = _encoder(path)
    for batch in batches:
        for start, stop in _portions(batch.column("text")):
            part = batch.slice(start, stop - start)
            ids = encoder.encode(part.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            columns = {"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))}
            if decode:
                columns["decoded"] = pa.array([encoder.model.decode(i.tolist()) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """doc_id and ids (array<int>) of every row; null and empty texts have no ids.

    With ``decode`` also the text that the ids stand for (``decoded``), which is the input
    wherever the model's normalization leaves that as it is. Repeated rows and null ids
    stay as they are. Texts are never cut. ``model_path`` must be readable on every executor.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(partial(_encode, path=model_path, decode=decode), "doc_id long, ids array<int>" + ", decoded string" * decode)


def _decode(batches, path: str):
    model = _encoder(path).model
    for batch in batches:
        texts = [model.decode(ids or []) for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """doc_id and text of rows with doc_id and ids; null ids make an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, path=model_path), "doc_id long, text string")


def _differing(batches, path: str):
    encoder = _encoder(path)
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        wrong = [own.tolist() != ids for own, ids in zip(encoder.encode(texts), encoder.model.encode(texts, num_threads=1))]
        yield batch.filter(pa.array(wrong, pa.bool_()))


def differing_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and text of the rows that the sentencepiece library encodes differently.

    An audit for a vocabulary that is used for the first time; it should find nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_differing, path=model_path), "doc_id long, text string")
