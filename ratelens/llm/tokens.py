"""Exact token counts at every prefix of a text, for byte-fallback BPE models.

Characters that no vocabulary entry has side by side are never joined, so a text falls
into short parts whose counts add up. Within a part, dynamic programming extends the
tokenization of each prefix: the last token of a prefix is the one vocabulary entry that
the tokenizer leaves next to the last token before it. The counts of all prefixes follow
in one pass, and questions about truncation or budgets need no further encoding.
"""

import re
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_LIMIT = 4096

# Parts of texts of up to this many characters, and pairs of tokens, remembered by a Python
# worker; a memory that is full starts afresh.
REMEMBERED = 1_000_000
REMEMBERED_LENGTH = 64

_BLANK = "▁"  # stands for a blank inside the model


class PrefixCounter:
    """Token counts of all prefixes of texts, for the sentencepiece model at ``path``."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self._model.get_piece_size()
        pieces = (self._model.id_to_piece(i) for i in range(n) if not (
            self._model.is_control(i) or self._model.is_unknown(i) or self._model.is_byte(i)))
        pieces = set(pieces)
        self._neighbours = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        self._tokens = {p for p in pieces if self._encode(p) == [p]}
        # By its last two characters, the length of the longest token.
        self._reach = {}
        for token in self._tokens:
            self._reach[token[-2:]] = max(len(token), self._reach.get(token[-2:], 1))
        self._apart, self._prefixes = {}, {}

    def _encode(self, pieces: str) -> list[str]:
        # A line break is never joined with anything, so it shields the text from the
        # blank that the model puts in front.
        return self._model.encode("\n" + pieces.replace(_BLANK, " "), out_type=str)[2:]

    def _stay_apart(self, left: str, right: str) -> bool:
        if len(self._apart) >= REMEMBERED:
            self._apart.clear()
        known = self._apart[left, right] = self._encode(left + right) == [left, right]
        return known

    def _extend(self, part: str) -> list[int]:
        """Token counts of the part's prefixes of length 0, 1, 2 and so on."""
        counts, last, tokens, reach, apart = [0], [None], self._tokens, self._reach, self._apart
        for end in range(1, len(part) + 1):
            for start in range(max(0, end - reach.get(part[max(0, end - 2):end], 1)), end):
                token = part[start:end]
                if token not in tokens:
                    continue
                before = last[start]
                fits = before is None or apart.get((before, token))
                if fits is None:
                    fits = self._stay_apart(before, token)
                if fits:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            else:  # a character outside the vocabulary becomes one token a byte
                counts.append(counts[-1] + len(part[end - 1].encode("utf-8", "surrogatepass")))
                last.append(None)
        return counts

    def _part_prefixes(self, part: str) -> tuple[int, ...]:
        known = self._prefixes.get(part)
        if known is None:
            known = tuple(self._extend(part))
            if len(part) <= REMEMBERED_LENGTH:
                if len(self._prefixes) >= REMEMBERED:
                    self._prefixes.clear()
                self._prefixes[part] = known
        return known

    def _parts(self, word: str) -> list[str]:
        """The word; a long one cut between characters that no vocabulary entry has side by side."""
        if len(word) <= REMEMBERED_LENGTH:
            return [word]
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self._neighbours]
        return [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)])]

    def _words(self, text: str) -> list[str]:
        return re.findall(f"{_BLANK}+[^{_BLANK}]*", _BLANK + text.replace(" ", _BLANK)) if text else []

    def _total(self, word: str) -> int:
        known = self._prefixes.get(word)
        return known[-1] if known else sum(self._part_prefixes(part)[-1] for part in self._parts(word))

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        return sum(map(self._total, self._words(text)))

    def prefixes(self, text: str) -> list[int]:
        """Tokens of ``text[:i]`` for every i from 0."""
        out, before = [], 0
        for word in self._words(text):
            for part in self._parts(word):
                counts = self._part_prefixes(part)
                out += [before + c for c in counts[1:]]
                before += counts[-1]
        return [0, *out[1:]]  # the first count is that of the blank put in front

    def longest_within(self, text: str, limit: int) -> int:
        """Length of the longest prefix with at most ``limit`` tokens."""
        before, length = 0, -1
        for word in self._words(text):
            total = self._total(word)
            if before + total > limit:
                break
            before += total
            length += len(word)
        else:
            return len(text)
        # Every part has a token, so the answer lies in the last part that starts in budget.
        best = length
        for part in self._parts(word):
            if before > limit:
                break
            counts = self._part_prefixes(part)
            best = length + max(i for i, c in enumerate(counts) if before + c <= limit)
            before += counts[-1]
            length += len(part)
        return max(best, 0)


# Python workers serve many tasks; what one has learnt about words helps the next.
_counter = lru_cache(maxsize=1)(PrefixCounter)


def _count(batches, path: str, limit: int):
    counter = _counter(path)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        totals = [counter.count(t) for t in texts]
        fits = [len(t) if n <= limit else counter.longest_within(t, limit) for t, n in zip(texts, totals)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64()), pa.array(fits, pa.int64())],
            names=["doc_id", "n_bytes", "n_tokens", "n_fitting"],
        )


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens, n_fitting and over_limit of every document.

    ``n_fitting`` is the length in characters of the longest prefix with at most ``limit``
    tokens. Null and empty texts have no tokens. ``model_path`` must be readable on every
    executor.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(partial(_count, path=model_path, limit=limit), "doc_id long, n_bytes long, n_tokens long, n_fitting long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
