"""Fill-in-the-middle training texts over seekable compressed frames.

Every text is kept as independent zstandard frames with the number of units (words of
letters, or single other characters) before each. A text is cut in two places chosen by a
hash of its id. Cutting decompresses only the frames that hold a cut; all others move to
their new place as they are. Digests and the rebuilt original are streamed frame by frame,
so a text that came as frames is never whole in memory again.
"""

import hashlib
from bisect import bisect_right
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.rows import map_rows

FRAME_CHARS = 65_536

# Marks before the prefix, the suffix and the middle. A text that holds one stays plain.
MARKS = ("<P>", "<S>", "<M>")

# Parts (0 prefix, 1 suffix, 2 middle) in the order of each form.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}

INFILL_PERCENT = 90  # of texts are rearranged
SPM_PERCENT = 20  # of those have the suffix first

_FRAME = pa.struct([("chars", pa.int64()), ("units", pa.int64()), ("data", pa.binary())])
FRAMED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("n_units", pa.int64()), ("marked", pa.bool_()),
                    ("frames", pa.list_(_FRAME))])
ARRANGED = pa.schema([("doc_id", pa.int64()), ("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                      ("middle_chars", pa.int64()), ("frames", pa.list_(pa.binary()))])
DIGESTS = pa.schema([*list(ARRANGED)[:-1], ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
TEXTS = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

_packer, _unpacker = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


def _pack(text: str) -> bytes:
    return _packer.compress(text.encode("utf-8", "surrogatepass"))


def _unpack(frame: bytes) -> str:
    return _unpacker.decompress(frame).decode("utf-8", "surrogatepass")


def unit_starts(text: str, before: str = "") -> np.ndarray:
    """Offsets at which units start in ``text``; ``before`` is the character before it."""
    code = np.frombuffer((before + text).encode("utf-32-le", "surrogatepass"), np.uint32) | 32
    letter = (code >= ord("a")) & (code <= ord("z"))
    goes_on = np.zeros(len(code), bool)
    goes_on[1:] = letter[1:] & letter[:-1]
    return np.flatnonzero(~goes_on[len(before):])


def _framed(rows, marks):
    for doc_id, text in rows:
        frames, units, before = [], 0, ""
        for at in range(0, len(text), FRAME_CHARS):
            part = text[at:at + FRAME_CHARS]
            frames.append({"chars": at, "units": units, "data": _pack(part)})
            units += len(unit_starts(part, before))
            before = part[-1]
        row = doc_id, len(text), units, any(m in text for m in marks), frames
        yield row, sum(len(f["data"]) for f in frames)


def store_frames(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", marks=MARKS) -> DataFrame:
    """doc_id, n_chars, n_units, marked (whether the text holds a mark) and frames of every row.

    A frame has the characters and units before it, and its data. Null and empty texts
    have no frames. Repeated rows stay.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_rows(rows, partial(_framed, marks=marks), FRAMED)


class _Framed:
    """Random access to a framed text."""

    def __init__(self, n_chars: int, n_units: int, frames: list[dict]):
        self.n_units, self.frames, self._open = n_units, frames, (None, "")
        self.chars = [f["chars"] for f in frames] + [n_chars]
        self.units = [f["units"] for f in frames]

    def text(self, i: int) -> str:
        if self._open[0] != i:
            self._open = i, _unpack(self.frames[i]["data"])
        return self._open[1]

    def end_of(self, unit: int) -> int:
        """Characters in the first ``unit`` units."""
        if unit == self.n_units:
            return self.chars[-1]
        i = bisect_right(self.units, unit) - 1
        starts = unit_starts(self.text(i))
        # A frame that goes on with the last one's word starts no unit there.
        own = (self.units[i + 1] if i + 1 < len(self.units) else self.n_units) - self.units[i]
        return self.chars[i] + int(starts[unit - self.units[i] + len(starts) - own])

    def span(self, start: int, stop: int):
        """Characters ``start`` to ``stop``: whole frames as bytes, parts of frames as text."""
        i = bisect_right(self.chars, start) - 1
        while start < stop:
            first, end = self.chars[i], self.chars[i + 1]
            whole = start == first and stop >= end
            yield self.frames[i]["data"] if whole and len(self.frames) > 1 else self.text(i)[start - first:stop - first]
            start, i = end, i + 1


def _joined(pieces) -> list[bytes]:
    """Frames of consecutive pieces, neighbouring texts packed together."""
    frames, open_text = [], []
    for piece in pieces:
        if isinstance(piece, str):
            open_text.append(piece)
            continue
        if open_text:
            frames.append(_pack("".join(open_text)))
            open_text = []
        frames.append(piece)
    return frames + [_pack("".join(open_text))] if open_text else frames


def _arranged(rows, seed: str, infill_percent: int, spm_percent: int, marks):
    for doc_id, n_chars, n_units, marked, frames in rows:
        chance = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        cut, other, infill, spm = (int(chance[i:i + 8], 16) for i in range(0, 32, 8))
        if not frames or marked or infill % 100 >= infill_percent:
            row, out = (doc_id, n_units, "plain", None, None), [f["data"] for f in frames]
        else:
            form = "spm" if spm % 100 < spm_percent else "psm"
            text = _Framed(n_chars, n_units, frames)
            a, b = (text.end_of(u) for u in sorted((cut % (n_units + 1), other % (n_units + 1))))
            parts = (0, a), (b, n_chars), (a, b)
            out = _joined(piece for part in ORDERS[form] for piece in (marks[part], *text.span(*parts[part])))
            row = doc_id, n_units, form, a, b - a
        yield (*row, out), sum(map(len, out))


def arrange(framed: DataFrame, seed: str = "1", infill_percent: int = INFILL_PERCENT, spm_percent: int = SPM_PERCENT,
            marks=MARKS) -> DataFrame:
    """The training text of every row of ``store_frames``, as ordered frames.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle), each part after
    its mark, or plain. Empty texts, texts with a mark and ``100 - infill_percent`` percent of the
    others stay plain. Choices and cuts depend on the id and ``seed`` only, so repeated ids
    and reruns agree. ``n_units``, and for rearranged texts ``prefix_chars`` and
    ``middle_chars``, tell where it was cut.
    """
    job = partial(_arranged, seed=seed, infill_percent=infill_percent, spm_percent=spm_percent, marks=marks)
    return map_rows(framed.select(*FRAMED.names), job, ARRANGED)


def _restored(frames: list[bytes], form: str, marks):
    """The original text, piece by piece, from its training text and form alone."""
    if form == "plain":
        yield from map(_unpack, frames)
        return
    # Characters before each frame, and where each mark stands.
    before, places, tail, longest = [0], {}, "", max(map(len, marks))
    for frame in frames:
        text = _unpack(frame)
        seen = tail + text
        places |= {m: before[-1] - len(tail) + seen.index(m) for m in marks if m in seen}
        before.append(before[-1] + len(text))
        tail = seen[max(0, len(seen) - longest + 1):]
    for mark in (marks[0], marks[2], marks[1]):
        start = places[mark] + len(mark)
        stop = min([p for p in places.values() if p >= start], default=before[-1])
        i = bisect_right(before, start) - 1
        while start < stop:
            yield _unpack(frames[i])[start - before[i]:stop - before[i]]
            start, i = before[i + 1], i + 1


def _digest(texts) -> str:
    digest = hashlib.sha256()
    for text in texts:
        digest.update(text.encode("utf-8", "surrogatepass"))
    return digest.hexdigest()


def _digests(rows, marks):
    for *row, frames in rows:
        yield (*row, _digest(map(_unpack, frames)), _digest(_restored(frames, row[2], marks))), 0


def digests(arranged: DataFrame, marks=MARKS) -> DataFrame:
    """The columns of ``arrange`` with digests instead of frames: ``output_sha256`` of the
    training text and ``restored_sha256`` of the original rebuilt from it."""
    return map_rows(arranged.select(*ARRANGED.names), partial(_digests, marks=marks), DIGESTS)


def _texts(rows):
    for doc_id, frames in rows:
        text = "".join(map(_unpack, frames))
        yield (doc_id, text), len(text)


def texts(arranged: DataFrame) -> DataFrame:
    """doc_id and text of every training text."""
    return map_rows(arranged.select("doc_id", "frames"), _texts, TEXTS)
