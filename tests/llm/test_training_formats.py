"""Tokens, fill-in-the-middle texts and the prefix trie against plain Python, on made-up texts."""

import hashlib
import os
import random
import re

import pytest

from ratelens.llm import infill, pieces, prefixes, queries

SCHEMA = "doc_id long, text string, ids string, frames string, node string"


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "i", "f", "n") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    alphabet = "aaab  ▁\n\tzé中文字🎉\x00<0x41>ﬁ'\"th eing.,09"
    out = [None, "", " ", "▁", "a", "<P>", "one <S> two", "x" * 200_000, "中" * 70_000, " " * 50, "tie tie", "tie tie"]
    out += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(300))) for _ in range(300)]
    out.append(" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 12))) for _ in range(40_000)))
    return [*enumerate(out), (3, "a repeated id"), (None, "no id")]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, texts, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = _docs(spark, texts)
    got = pieces.encode_texts(docs, model, decode=True).collect()
    expected = [(i, library.encode(t or "")) for i, t in texts]
    assert sorted(((r.doc_id, r.ids) for r in got), key=str) == sorted(expected, key=str)
    decoded = sorted([(i, library.decode(ids)) for i, ids in expected], key=str)
    assert sorted(((r.doc_id, r.decoded) for r in got), key=str) == decoded
    assert sorted(map(tuple, pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()), key=str) == decoded
    assert pieces.differing_texts(docs, model).count() == 0


def test_small_memories_and_portions_change_no_id(monkeypatch, texts, model):
    encoder = pieces.PieceEncoder(model)
    strings = [t or "" for _, t in texts]
    expected = [ids.tolist() for ids in encoder.encode(strings)]
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    monkeypatch.setattr(pieces, "REMEMBERED_LENGTH", 2)
    small = pieces.PieceEncoder(model)
    assert [small.encode([t])[0].tolist() for t in strings] == expected


def _infilled(doc_id, text):
    """The training text by the rules, with units listed one by one."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    chance = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(chance[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in infill.MARKS) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_chars", [7, infill.FRAME_CHARS])
def test_infilled_texts_follow_the_rules(spark, texts, monkeypatch, frame_chars):
    monkeypatch.setattr(infill, "FRAME_CHARS", frame_chars)
    some = texts if frame_chars > 7 else [(i, t) for i, t in texts if not t or len(t) < 1_000]
    framed = [infill._framed([(i, t or "")], infill.MARKS) for i, t in some]
    rows = [row for f in framed for row, _ in f]
    arranged = [row for row, _ in infill._arranged(rows, "1", 90, 20, infill.MARKS)]
    for (i, text), (doc_id, n, form, prefix, middle, frames) in zip(some, arranged):
        assert (doc_id, n, form, prefix, middle, "".join(map(infill._unpack, frames))) == (i, *_infilled(i, text or ""))
        assert "".join(infill._restored(frames, form, infill.MARKS)) == (text or "")


def test_infill_digests_in_spark(spark, texts):
    arranged = infill.arrange(infill.store_frames(_docs(spark, texts)))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = [(i, *(e := _infilled(i, t or ""))[:4], sha(e[4]), sha(t or "")) for i, t in texts]
    assert sorted(map(tuple, infill.digests(arranged).collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, infill.texts(arranged).collect()), key=str) == sorted([(i, _infilled(i, t or "")[4]) for i, t in texts], key=str)


def test_corpus_queries_of_training_formats(spark, texts, tmp_path, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    _docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.piece_round_trip(spark, str(tmp_path)).collect()}
    ids = [(i, library.encode(t or "")) for i, t in texts]
    assert got == {(i, len(t), sha(",".join(map(str, t))), sha(library.decode(t))) for i, t in ids}
    first = queries.infilled_texts(spark, str(tmp_path))
    assert first.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert first.count() == len(texts)


def _trie(conversations):
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        inner = {p[:-1] for p in nodes if p}
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        out.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in below),
                 sum(p not in inner for p in below), sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_prefix_trie_equals_brute_force(spark, seed):
    """Shared starts, copies, a long conversation, nulls, conversations without turns."""
    rng = random.Random(seed)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "", "c"])) for _ in range(rng.randrange(7))] for c in range(60)}
    conversations |= {c: [("user", f"t{i}") for i in range(40)] for c in (-5, 100, 2**40)}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x", 1)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x", 1)],
                                  "conv_id long, turn int, role string, text string, node string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7]], "conv_id long")
    # Tasks of their own for every few conversations.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words, r.ends_sha256)
               for r in prefixes.prefix_trie(turns, ids).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == _trie(conversations)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shard_sizes_change_no_node(monkeypatch, size):
    monkeypatch.setattr(prefixes, "SHARD_CONVERSATIONS", size)
    turns = [(c, bytes([c % 2, i]) * 8, 1) for c in range(10) for i in range(1 + c % 4)] + [(10, None, None)]
    rows = [row for row, _ in prefixes._shards(turns)]
    assert {row[0] for row in rows} == {row[0] for row, _ in prefixes._walk([(c, [(k, 1) for d, k, _ in turns if d == c and k]) for c in range(11)])}
    assert sum(len(row[7].split(",")) for row in rows if row[7]) == 11


def test_empty_tables(spark, model):
    docs = _docs(spark, [])
    assert pieces.decode_ids(pieces.encode_texts(docs, model), model).count() == 0
    assert infill.digests(infill.arrange(infill.store_frames(docs))).count() == 0
    assert prefixes.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
