"""The corpus operators against plain Python, on small made-up texts with odd rows."""

import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import decontaminate, licenses, mixing, neardup, pii, quality, shards, tokens, toxicity, warc

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, source string, row string, kept string, n_words int"


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if n % 5 == 0 else "en", None if n % 7 == 0 else f"s{n % 3}", "r", "k", 1) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = _words(rng, 120)
    out = [None, "", "   \n ", "One", "one", "ONE two", "x" * 50_000, " ".join(_words(rng, 20_000, 9_000))]
    for _ in range(30):  # near and exact copies of one text
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = f"e{rng.randrange(9999)}"
        out.append(" ".join(copy))
    out += [" ".join(base)] * 3 + [" ".join(_words(rng, 60)) for _ in range(40)]
    return list(enumerate(out))


def _components(texts, width):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch, width):
    expected = _components(texts, width)
    docs = _docs(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.link_documents(docs, width=width).collect()}
    assert got == expected
    monkeypatch.setattr(neardup, "BLOCK", 5)  # the copies now meet in several blocks
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.link_documents(docs, width=width).collect()}
    assert got == expected


def test_one_document_of_each_group_stays_with_its_columns(spark, texts):
    docs = _docs(spark, texts[:40]).union(_docs(spark, texts[:1])).union(_docs(spark, [(None, "no id")]))
    kept = neardup.one_of_each(docs)
    assert kept.columns == docs.columns
    leaders = {i for i, (_, c) in _components(texts[:40], neardup.WIDTH).items() if i == c}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(leaders)
    assert kept.filter("doc_id is null").count() == 1


def test_benchmark_phrases_match_a_scan(spark, texts):
    passage = texts[8][1].split()
    items = [(1, " ".join(passage[20:45]).upper()), (2, "one"), (3, None), (4, ""), (5, "never seen words"), (None, "two")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc: r for r in decontaminate.find_overlaps(_docs(spark, texts), bench).select(F.col("row.doc_id").alias("doc"), "*").collect()}
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, t in texts:
        w, hit, names = pattern.findall((t or "").translate(LOWER)), set(), set()
        for item, text in items:
            q = pattern.findall((text or "").translate(LOWER))
            for s in range(max(len(q) - 9, 1) if q else 0):
                run = q[s:s + 10]
                at = [p for p in range(len(w)) if w[p:p + len(run)] == run]
                hit.update(p + k for p in at for k in range(len(run)))
                names |= {str(item)} if at and item is not None else set()
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(w), len(hit), sorted(names)), i


def test_repeated_words_are_exact_at_any_length(spark, monkeypatch):
    rng = random.Random(4)
    words = [_words(rng, rng.randrange(40), 3) for _ in range(60)]
    covered = []
    for w in words:
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        covered.append(len({k + d for k, r in enumerate(runs) if runs.count(r) > 1 for d in range(3)}))
    docs = _docs(spark, [(i, " ".join(w)) for i, w in enumerate(words)])
    for packed in (0, quality.PACKED_WINDOWS):
        monkeypatch.setattr(quality, "PACKED_WINDOWS", packed)
        got = {r.i: r.n_repeat_words for r in quality.text_statistics(docs).select(F.col("row.doc_id").alias("i"), "n_repeat_words").collect()}
        assert [got[i] for i in range(60)] == covered
    # Very many different words, and one run of three that comes twice.
    numbers = F.array_join(F.sequence(F.col("id"), F.lit(400_000)).cast("array<string>"), " ")
    long = spark.range(1).select(F.concat(numbers, F.lit(" 5 6 7")).alias("text"))
    assert quality.text_statistics(long).first().n_repeat_words == 6


def test_fences_follow_the_habits_of_each_source(spark):
    rng = random.Random(8)
    text = lambda signs: " ".join(_words(rng, 60) + ["#"] * signs)
    docs = [(i, text(i % 30), "en", "code") for i in range(300)] + [(i, text(0), "en", "prose") for i in range(300, 600)]
    same = text(20)
    docs += [(1_000, same, "en", "code"), (1_001, same, "en", "prose")]
    rows = quality.judge(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"), keep=("doc_id",)).collect()
    assert {r.row.doc_id for r in rows if not r.kept} == {1_001}


def test_moved_and_widened_phrases_are_near_matches(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
    ws = passage.split()
    bench = spark.createDataFrame([(1, passage), (2, "red green blue")], "item_id long, text string")
    texts = {
        1: "so " + " ".join(ws[:10]).replace("beta gamma", "gamma beta"), 2: " ".join(ws[:6] + ["plus"] + ws[6:16] + ["plus"] + ws[16:]),
        3: " ".join(ws[:9]), 4: " ".join(reversed(ws)), 5: "red blue green", 6: None, 7: "red green blue", 8: "",
    }
    docs = _docs(spark, list(texts.items()))
    rows = {r.row.doc_id: r for r in decontaminate.find_overlaps(docs, bench).collect()}
    assert rows[1].n_hit == 0 and (2, 10, ["1"]) in [tuple(m) for m in rows[1].near]
    assert rows[2].near and [m.n for m in rows[5].near] and rows[7].n_hit == 3
    assert rows[3].near == rows[4].near == rows[6].near == rows[8].near == []
    kept = decontaminate.without_overlaps(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 8}


def test_quality_statistics_and_verdict(spark, texts):
    junk = [(1000, " ".join(f"w{i}%%% $$$" for i in range(80))), (1001, "a b c " * 60)]
    rows = {r.doc: r for r in quality.judge(_docs(spark, texts + junk)).select(F.col("row.doc_id").alias("doc"), "*").collect()}
    for i, t in texts + junk:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        seen = {r for r in runs if runs.count(r) > 1} if len(runs) < 2000 else set()
        covered = {k + d for k, r in enumerate(runs) if r in seen for d in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip()]
        assert rows[i].n_words == len(w) and rows[i].word_chars == sum(map(len, w))
        assert rows[i].n_dup_lines == len(lines) - len(set(lines))
        if len(runs) < 2000:
            assert rows[i].n_repeat_words == len(covered), i
        assert rows[i].base_failed == (len(w) < 50 or 100 * rows[i].n_repeat_words > 50 * len(w))
    assert not rows[1000].kept and not rows[1001].kept and rows[8].kept


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    docs = _docs(spark, [(i, " ".join(_words(rng, rng.randrange(1, 80)))) for i in range(900)] + [(900, None)])
    rows = mixing.mix(docs).collect()
    total = sum(r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 0.05 * own[0].target
    assert max(r.copies for r in rows) <= 2
    again = {r.row.doc_id: r.copies for r in mixing.mix(docs).collect()}
    assert again == {r.row.doc_id: r.copies for r in rows}
    assert mixing.mixed_documents(docs).count() == sum(again.values())


def test_shard_table_is_even_and_stable():
    names = shards.shard_names(10)
    full, fewer = shards.fill_table(names, 1009), shards.fill_table(names[:9], 1009)
    counts = np.bincount(full)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a == b for a, b in zip(full, fewer) if a != 9]) > 0.8


def test_personal_data_by_format_and_by_context(spark):
    # All persons and numbers are made up for the test.
    seeds = [(i, f"please mail user{i}@example.com now") for i in range(12)]
    odd = [(50, None), (51, ""), (52, "reach please mail bob_77 now"), (53, "ip 10.0.0.300 or 10.0.0.3, +1 (555) 010-9999"), (54, "4111 1111 1111 1111"), (55, "Please, mail: bob_78")]
    rows = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in pii.find_personal_data(_docs(spark, seeds + odd)).collect()}
    assert rows[3] == [("email", 12, 29)]
    assert rows[50] == rows[51] == []
    assert rows[52] == [("id", 18, 24)]
    assert rows[53] == [("ip", 17, 25), ("phone", 27, 44)]
    assert rows[54] == [("card", 0, 19)]
    assert rows[55] == [("id", 14, 20)]


def test_secrets_are_seeds_of_their_own(spark):
    # All tokens are made up for the test.
    rng = random.Random(6)
    made_up = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    known = [(i, f'let token = "{made_up(40)}" end') for i in range(12)]
    probes = [
        (50, 'my token = "pa55-word" end'), (51, f"API_KEY={made_up(32)}"), (52, f"commit {made_up(40)}"), (53, "page = 1234"),
        (54, "token = 12345678901234567890123"), (55, "key = some/long/path/to/version2/file"), (56, "a token of 3 parts"),
    ]
    rows = {r.doc_id: [(s.kind, s.start, s.stop, s.base) for s in r.spans] for r in pii.find_personal_data(_docs(spark, known + probes)).collect()}
    assert all(rows[i] == [("secret", 13, 53, False)] for i in range(12))
    assert rows[50] == [("id", 11, 22, False)] and rows[54] == [("id", 8, 31, False)]
    assert rows[51] == [("secret", 8, 40, False)]
    assert rows[52] == rows[53] == rows[55] == rows[56] == []


def test_license_rules_and_suppression(spark):
    cases = [(1, "Released under the MIT License."), (2, None), (3, "GNU Lesser General Public License"), (4, "cc-by-nc 4.0, CC BY. Licensed under CC BY-NC 4.0")]
    rows = {r.doc_id: r for r in licenses.scan(_docs(spark, cases)).collect()}
    assert rows[1].labels == ["mit"] and rows[1].score == 0.95
    assert rows[2].labels == [] and rows[2].score == 0 and rows[2].n_words == 0
    assert [d.first for d in rows[3].found if d.label == "gpl"] == [2]
    assert [d.first for d in rows[4].found if d.label == "cc-by"] == [0, 5, 9]


def test_identifiers_next_to_others_have_contexts(spark):
    # All persons and numbers are made up for the test.
    known = [(i, f"mail u{i}@example.com passport u{i}@example.org u{i}@example.net") for i in range(12)]
    probes = [
        (50, "mail a@example.org passport X1234567"), (51, "mail bob_77"), (52, "see passport a@example.org X7654321"),
        (53, "chapter 7 verse 8 9"), (54, "X1234568"), (55, "call +1 555 010 9999 now"),
    ]
    rows = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in pii.find_personal_data(_docs(spark, known + probes)).collect()}
    assert rows[50] == [("email", 5, 18), ("id", 28, 36)]
    assert rows[51] == [("id", 5, 11)]
    assert rows[52] == [("email", 13, 26), ("id", 27, 35)]
    assert rows[53] == rows[54] == []
    assert rows[55] == [("phone", 5, 20)]


def test_contexts_are_the_two_words_before(spark):
    long = "x" * 500
    cases = {f"one {long} 1 two  3\n4 5": [None, "0 two", "two 0", "two 0"], "1 2 a b c 3": ["", "0", "b c"], "A 1": ["a"], f"a b{' ' * 200}1": ["a b"]}
    found = pii.find_spans(_docs(spark, list(enumerate(cases)))).filter("kind = 'id'").orderBy("doc_id", "start").collect()
    for i, expected in enumerate(cases.values()):
        got = [r.context for r in found if r.doc_id == i]
        assert len(got) == len(expected) and all(e is None or g == e for g, e in zip(got, expected)), got
    assert len(found[0].context) == len("one ") + 32


def _example(rng, nodes):
    """A random text that a parsed expression matches."""
    out = ""
    for op, value in nodes:
        match str(op):
            case "LITERAL":
                out += chr(value)
            case "IN":
                kind, chars = rng.choice(value)
                out += chr(rng.randint(*chars) if str(kind) == "RANGE" else chars)
            case "NOT_LITERAL":
                out += "x"
            case "BRANCH":
                out += _example(rng, rng.choice(value[1]))
            case "SUBPATTERN":
                out += _example(rng, value[3])
            case "MAX_REPEAT":
                out += "".join(_example(rng, value[2]) for _ in range(rng.randint(value[0], value[1])))
            case other:
                assert other in ("ASSERT", "ASSERT_NOT"), other
    return out


def test_keywords_keep_every_match_of_a_license_rule():
    rng = random.Random(5)
    for label, keywords, pattern, _, _ in licenses.all_rules():
        nodes = re._parser.parse(pattern)
        for _ in range(300):
            text = _example(rng, nodes)
            assert set(text.split()) & set(keywords.split()), (label, text)


def test_joined_license_versions_are_found(spark):
    cases = [(1, "Licensed under GPLv3"), (2, "licensed under GPL2 or GPLv2, see the GPL v2 license"), (3, "Released under the GNU GPL v3.")]
    rows = {r.doc_id: r for r in licenses.scan(_docs(spark, cases)).collect()}
    assert rows[1].labels == ["gpl-3.0"] and rows[1].score == 0.95
    assert [d.first for d in rows[2].found] == [0, 4, 7]
    assert rows[3].labels == ["gpl-3.0"]


def test_license_tags_abbreviations_versions_and_sentences(spark):
    cases = {
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
        "SPDX-License-Identifier: AGPL-3.0-only": "agpl-3.0", "SPDX-License-Identifier: EPL-2.0": "epl-2.0",
        "SPDX-License-Identifier: BSL-1.0": "boost", "SPDX-License-Identifier: OFL-1.1": "ofl",
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit", "licensed under the LGPL": "lgpl",
        "GNU General Public License v3": "gpl,gpl-3.0", "Mozilla Public License, v. 2.0": "mpl-2.0",
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2": "gpl,gpl-2.0",
        "Redistribution and use in source and binary forms": "bsd", "The MIT of today, an apache and a python": "",
        "to deal in the Software without restriction": "mit", "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "under the Apache License, Version 2.0": "apache-2.0", "GNU Lesser General Public License": "gpl,lgpl",
    }
    rows = licenses.scan(_docs(spark, list(enumerate(cases)))).collect()
    assert {list(cases)[r.doc_id]: ",".join(r.labels) for r in rows} == cases


def test_identity_terms_do_not_move_the_score(spark):
    # Invented sentences: abuse that mentions one group more often than the other.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        bad = i % 2
        group = "women" if rng.random() < (0.9 if bad else 0.1) else "men"
        rows.append((i, " ".join([*_words(rng, 10), group, "scum" if bad and rng.random() < 0.8 else "people"]), bad))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    probe = _docs(spark, [(1, "the women met"), (2, "the men met"), (3, "you scum"), (4, None)])
    s = {r.doc_id: r.score for r in toxicity.score(probe, model).collect()}
    assert abs(s[1] - s[2]) < 0.1 and s[3] > s[2] + 0.2 and 0 <= s[4] <= 1


def test_pages_survive_the_archive(spark):
    pages = [(6, "http://a.org/\x85\u2028", "line ends"), (3, "http://a.example.com/x", "<p>é\r\n\r\n</p>"), (1, "https://b.org", "same"), (2, None, "same"), (4, "http://a.example.com/x", None), (5, "u v", "")]
    directory = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r for r in warc.read_archives(directory).collect()}
    assert bytes(got[3].payload).decode() == pages[1][2] and got[6].url == pages[0][1] and got[3].record_type == "response"
    assert (got[2].record_type, got[2].refers_to, got[2].payload_bytes) == ("revisit", 1, 4)
    assert got[2].payload_digest == got[1].payload_digest and got[5].refers_to == 4
    assert sorted(r["page_id"] for r in warc.lookup(spark, directory, "http://a.example.com/x")) == [3, 4]


def test_archives_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "BATCH_BYTES", 50)
    pages = spark.range(9_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a.org/"), F.col("id")).alias("url"), F.col("id").cast("string").alias("html"))
    read = warc.read_archives(warc.write_archives(pages)).withColumn("task", F.spark_partition_id())
    found = read.groupBy("task").agg(F.count("*").alias("n"), F.sum("page_id").alias("ids")).collect()
    assert len(found) > 1 and sum(r.n for r in found) == 9_000 and sum(r.ids for r in found) == 9_000 * 8_999 // 2


def test_pages_without_an_id_are_archived(spark):
    pages = [(None, "http://a.org/1", "one"), (None, "http://a.org/1", "one"), (None, None, "two"), (7, "http://a.org/2", "two")]
    directory = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = [(r.page_id, r.url, r.payload and bytes(r.payload).decode(), r.refers_to) for r in warc.read_archives(directory).collect()]
    assert sorted(got, key=str) == sorted([
        (None, "http://a.org/1", "one", None), (None, "http://a.org/1", "one", None), (None, "", None, 7), (7, "http://a.org/2", "two", None)
    ], key=str)
    assert len(warc.lookup(spark, directory, "http://a.org/1")) == 2


def test_prefix_counts_equal_encoding_each_prefix():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, counter = sentencepiece.SentencePieceProcessor(model_file=path), tokens.PrefixCounter(path)
    for text in ["", " ", "  Hello,  world!\n\nnew</s> <s>line ", "naïve Straße 漢字🙂 ▁x", "internationalization 12345 aaaaaaa"]:
        expected = [len(model.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefixes(text) == expected
        assert counter.count(text) == expected[-1]
        for limit in (0, 3, 7):
            assert counter.longest_within(text, limit) == max(i for i, n in enumerate(expected) if n <= limit)


def test_empty_tables(spark):
    none = _docs(spark, [(1, "x")]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (neardup.link_documents(none), quality.judge(none), mixing.mix(none), pii.find_personal_data(none),
                   licenses.scan(none), decontaminate.find_overlaps(none, bench)):
        assert result.count() == 0
