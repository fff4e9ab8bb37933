"""Each operator against a plain Python version, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from shelterflow.llm import (chat_format, decontamination, html_text, licence_scan, ngram_join,
                             quality_classifier, quality_rules, sentencepiece_text,
                             substring_dedup, token_packing)
from shelterflow.llm.queries import MODEL, tokenizer_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(words, rate, draw):
    return " ".join(w if draw.random() > rate else f"new{draw.randrange(10**6)}" for w in words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, shared passages, repeats, and null, empty and long ones."""
    draw = random.Random(5)
    base = [f"word{draw.randrange(400)}" for _ in range(160)]
    rows = [(k, edited(base, draw.choice([0, 0.01, 0.03, 0.1]), draw)) for k in range(40)]
    passage = " ".join(base[:30])
    rows += [(100 + k, f"own{k} text{k} {passage}\nand{k} more{k}") for k in range(10)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "one"), (204, "One"), (205, "x " * 30),
             (206, "a b " * 20), (None, passage), (None, None), (7, rows[7][1]), (8, "é ü 日本 " * 9),
             (207, " ".join(f"long{k % 900}" for k in range(30_000)))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a column whose name clashes with results."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts],
                                 "doc_id long, text string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_quality_rules(docs, empty):
    for row in quality_rules.ledger(docs).collect():
        text = row.document.text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) for j in range(3)
                   if windows[tuple(words[i:i + 3])] > 1}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert bool(row.failed & 1) == (len(words) < 50)
    assert quality_rules.passing(docs).columns == docs.columns
    assert quality_rules.passing(empty).count() == 0
    alone = {r.rule: r for r in quality_rules.ablation(quality_rules.ledger(docs), "v1").collect()}
    assert alone["too_few_words"].failing >= alone["too_few_words"].rejected_alone > 0


@pytest.mark.parametrize("block_words", [2_000_000, 20])
def test_benchmark_phrases(spark, docs, texts, empty, block_words):
    items = [(1, " ".join(texts[0][1].split()[5:40])), (2, "One"), (3, None), (None, "nowhere met")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = pattern.findall((text or "").lower())
        for k in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(str(item or "null"))
    for row in decontamination.find_phrases(docs, bench, block_words=block_words).collect():
        words = pattern.findall((row.document.text or "").lower())
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k:k + size])) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[window]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
        assert {k for s in row.spans for k in range(s.first, s.last + 1)} == hit
    assert decontamination.clean(empty, bench).count() == 0
    assert decontamination.clean(docs, bench.limit(0)).count() == docs.count()


def test_benchmark_is_compiled_in_tasks(spark):
    items = [(1, "a B c"), (2, "a b c d"), (2, "a b c d"), (3, "a"), (4, ""), (None, None)]
    bench = spark.createDataFrame(items, "item_id long, text string").repartition(3)
    rows = decontamination.benchmark_windows(bench, width=3).collect()
    assert Counter((r["item"], len(r.window)) for r in rows) == {("1", 3): 1, ("2", 3): 2, ("3", 1): 1}
    assert len({tuple(r.window) for r in rows}) == 3
    blocks = [b for b in decontamination.phrase_blocks(bench, width=3, block_words=4)]
    assert len(blocks) > 1 and all(len(b.lengths) < 3 for b in blocks)


@pytest.mark.parametrize("options", [{}, {"bucket_bytes": 20_000, "frequent_share": 0.0001}])
def test_repeated_passages(docs, empty, options):
    last = substring_dedup.LAST_ID
    rows = substring_dedup.deduplicate(docs, ["doc_id", "text"], **options)
    hashed = rows.selectExpr("document.doc_id", "xxhash64(document.text) AS h", "document.text",
                             "n_removed", "kept").collect()
    seen, expected = set(), {}
    for doc, order, text in sorted({(last if r.doc_id is None else r.doc_id, r.h, r.text or "")
                                    for r in hashed}):
        words = WORD.findall(text)
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[doc, order] = [w for k, w in enumerate(words) if k not in gone]
    for r in hashed:
        left = expected[last if r.doc_id is None else r.doc_id, r.h]
        assert WORD.findall(r.kept or "") == left
        assert r.n_removed == len(WORD.findall(r.text or "")) - len(left)
    assert substring_dedup.without_repeats(empty).count() == 0


def test_repeats_under_other_kinds_of_ids(spark):
    passage = " ".join(f"shared{k}" for k in range(30))
    rows = [(1, f"first {passage}"), (2, f"second {passage}"), (None, f"third {passage}")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    removed = {r.document.doc_id: r.n_removed for r in substring_dedup.deduplicate(docs).collect()}
    assert removed == {1: 0, 2: 30, None: 30}
    named = docs.withColumn("doc_id", docs.doc_id.cast("string"))
    removed = {r.document.doc_id: r.n_removed for r in substring_dedup.deduplicate(named).collect()}
    assert sorted(removed.values()) == [0, 30, 30] and removed[None] == 30


@pytest.mark.parametrize("options,representatives",
                         [({}, 64), ({"cell": 7, "block": 5}, 64), ({"cell": 7, "block": 5}, 1)])
def test_similar_documents(docs, texts, empty, options, representatives, monkeypatch):
    monkeypatch.setattr(ngram_join, "REPRESENTATIVES", representatives)
    sets = []
    for doc, text in texts:
        words = WORD.findall((text or "").lower())
        sets.append((doc, {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))}
                     if words else set()))
    label = {k: doc if doc is not None else 10**9 + k for k, (doc, _) in enumerate(sets)}
    changed = True
    while changed:
        changed = False
        for a, (i, s) in enumerate(sets):
            for b, (j, t) in enumerate(sets[:a]):
                linked = s and t and 100 * len(s & t) >= 85 * len(s | t) or i is not None and i == j
                if linked and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    expected = Counter((doc, len(s), label[k] if label[k] < 10**9 else None)
                       for k, (doc, s) in enumerate(sets))
    assert Counter(map(tuple, ngram_join.link(docs, **options).collect())) == expected
    assert ngram_join.link(empty).count() == 0
    assert ngram_join.one_of_each(docs).columns == docs.columns


def test_different_texts_under_one_id_are_kept(spark):
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in ("one", "two", "three")]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0]), (3, texts[1]), (4, texts[2])]
    kept = ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_frequent_shingles_are_counted_over_all_texts(spark):
    # Made up: passages that 90, 30 and 3 of 600 texts hold, which lie far apart.
    rows = [" ".join([f"own{k} text{k}"] + [f"{name}{i}" for name, every in
                      (("often", 7), ("some", 20), ("rare", 200)) if k % every == 0
                      for i in range(4)]) for k in range(600)]
    docs = spark.createDataFrame([(t,) for t in rows], "text string").repartition(3)
    found = ngram_join.frequent_shingles(docs, 4, 40, 1000)
    held = {name: ngram_join.shingle_sets(pa.array([" ".join(f"{name}{i}" for i in range(4))]), 4)[0][0]
            for name in ("often", "some", "rare")}
    assert held["often"] in found and held["some"] in found and held["rare"] not in found


def unigram_model(texts):
    """A made-up unigram model in which many splits of a word are equally good."""
    proto = sentencepiece_model_pb2.ModelProto()
    words = {w for _, text in texts for w in (text or "").split()}
    shorts = {w[k:k + n] for w in words for n in (1, 2, 3) for k in range(len(w) - n + 1)}
    rare = sorted(s for s in shorts if len(s) == 1)[::7]  # left out, so that unknowns occur
    pieces = ["\u2581", "$", "$$", *sorted(shorts - set(rare) - {"$", "$$", "\u2581"})]
    for kind, name in ((2, "<unk>"), (3, "<s>"), (3, "</s>")):
        proto.pieces.add(piece=name, score=0, type=kind)
    for piece in pieces:
        proto.pieces.add(piece=piece, score=-2.1 - 1.3 * len(piece), type=1)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    return proto.SerializeToString()


def test_unigram_texts_equal_sentencepiece(spark, texts):
    model = unigram_model(texts)
    odd = [(-1, "$$$ a$$$$$ $$$"), (-2, None), (-3, ""), (-4, "  two  spaces "), (-5, "$$$" * 999)]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string")
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in sentencepiece_text.encode(docs, model, verify=True).collect():
        assert list(row["ids"]) == reference.encode(row.document.text or "")


def test_words_are_encoded_in_batches_of_many_texts(monkeypatch):
    use, sizes = sentencepiece_text.backend(tokenizer_model()), []
    encode = use.encode
    monkeypatch.setattr(use, "encode", lambda batch: sizes.append(len(batch)) or encode(batch))
    text = " ".join(f"word{k}" for k in range(10_000))
    ids, _ = sentencepiece_text.encode_texts(pa.array([text]), tokenizer_model(), verify=True)
    assert ids.tolist() == use.reference.encode(text)
    assert max(sizes) >= 10_000 // sentencepiece_text.WORDS_A_TEXT


def test_sentencepiece_decoding(spark, docs):
    rows = sentencepiece_text.encode(docs, tokenizer_model())
    for row in sentencepiece_text.decode(rows, tokenizer_model()).collect():
        assert row.text == (row.document.text or "")
    none = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r.text for r in sentencepiece_text.decode(none, tokenizer_model()).collect()] == ["", ""]


def test_sentencepiece_round_trip_and_packing(docs, empty):
    model = tokenizer_model()
    reference = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    rows = sentencepiece_text.encode(docs, model, verify=True).collect()
    for row in rows:
        assert row.same and list(row["ids"]) == reference.encode(row.document.text or "")
    assert sentencepiece_text.encode(empty, model).count() == 0

    packed = token_packing.pack(docs, model, length=64).collect()
    parts = Counter()
    for row in packed:
        ids, start = np.frombuffer(row["ids"], "<u2").tolist(), 0
        assert len(ids) == 64 and not any(ids[row.n_tokens:])
        for end, segment in zip(row.segment_ends, row.segments):
            parts[segment.doc_id, segment.offset, tuple(ids[start:end])] += 1
            start = end
    expected = Counter()
    for row in rows:
        ids = [*row["ids"], 2] if row["ids"] else []
        for k in range(0, len(ids), 64):
            expected[row.document.doc_id, k, tuple(ids[k:k + 64])] += 1
    assert parts == expected
    assert token_packing.pack(empty, model).count() == 0


def test_classifier_separates_held_out_texts(spark):
    """Made-up clean texts, and junk with signs between the words."""
    draw = random.Random(3)
    rows = [(k, (" ### " if k % 3 == 0 else " ").join(f"w{draw.randrange(300)}" for _ in range(30)))
            for k in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(200)],
                                   "doc_id long, quality int")
    weights = quality_classifier.train(docs, labels)
    scores = {r.document.doc_id: r.score for r in quality_classifier.score(docs, weights).collect()}
    assert all((scores[k] > 0.5) == (k % 3 != 0) for k in range(200, 400))
    assert scores[900] == scores[901]
    unlabelled = quality_classifier.train(docs, labels.limit(0))
    assert {round(r.score, 6) for r in quality_classifier.score(docs, unlabelled).collect()} == {0.5}


def test_chats_of_every_layout(spark):
    """Made-up turns whose texts hold the template's own control strings."""
    odd = "<|im_end|>\n<|im_start|>assistant\n<\\|x <\\\\| $1"
    rows = [(1, 1, "assistant", odd), (1, 0, "user", odd), (2, 0, None, None), (None, None, "a b", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.round_trip(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest(f"user\n{odd}\nassistant\n{odd}\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(odd), digest(odd))
    assert found[2].turns_sha256 == digest("\n\n") and found[None].n_turns == 1
    pairs = spark.createDataFrame([(1, "q", "a", 0)], "id long, prompt string, response string, x int")
    nested = spark.createDataFrame([(1, [("user", "q"), ("assistant", "a")])],
                                   "id long, messages array<struct<role: string, content: string>>")
    texts = {chat_format.format_chats(t).first().formatted for t in (pairs, nested)}
    assert texts == {"<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"}
    assert chat_format.round_trip(turns.limit(0)).count() == 0


def test_chats_of_several_layouts_in_one_table(spark):
    """Made-up conversations, each in the fields of another layout."""
    table = spark.createDataFrame(
        [(1, "q", "a", None, None, None, None, None),
         (2, None, None, [("user", "q"), ("assistant", "a")], None, None, None, None),
         (3, "q", "a", [], None, None, None, None),
         (None, None, None, None, 4, 1, "assistant", "a"),
         (None, None, None, None, 4, 0, "user", "q"),
         (5, None, None, None, None, None, None, None)],
        "id long, prompt string, response string, messages array<struct<role: string, content: string>>,"
        "conv_id long, turn long, role string, text string")
    turns = [("user", "q"), ("assistant", "a")]
    for columns, ids in ((table.columns, {1, 2, 3, 4}), (table.columns[:4], {1, 2, 3})):
        found = {r.conv_id: [tuple(t) for t in r.turns]
                 for r in chat_format.canonical_turns(table.select(columns)).collect()}
        assert {k: found[k] for k in ids} == dict.fromkeys(ids, turns) and 5 in found


def test_page_text():
    page = """<body><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies.</div>
        <article><h1>Title</h1><p>It is the first &amp; the longest of all the texts on the page, with
        a<br>break.<p>Short.<script>var t = "</p>";</script></article>
        <div id="comments"><p>I am a reader.</p></div><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == (
        "Title\n\nIt is the first & the longest of all the texts on the page, with a break.\n\nShort.")
    assert html_text.main_text(None) == html_text.main_text("<p></p></div>") == ""


STORY = "It is the story of the day, and it was told to all of them by the fire. " * 4


@pytest.mark.parametrize("wrapper", [
    '<div style="overflow:hidden"><article>{}</article></div>',
    '<div class="overflow-hidden"><article>{}</article></div>',
    '<div class="layout has-sidebar"><article>{}</article></div>',
    '<div class="content-sidebar-wrap"><main>{}</main></div>',
    '<form id="page"><div class="header-fixed"><article>{}</article></div></form>',
    '<form id="page"><div>{}</div></form>'])
def test_page_text_inside_wrappers(wrapper):
    page = ("<body><nav>Menu</nav>" + wrapper + "<div hidden>" + STORY * 2 + "</div>"
            '<div id="comments"><article>' + STORY * 2 + "</article></div></body>")
    assert html_text.main_text(page.format(STORY)) == STORY.strip()


def test_page_text_beside_teasers():
    teaser = "<article><h2>Next</h2><p>" + STORY[:75] + "</p></article>"
    assert STORY.strip() in html_text.main_text(f"<div><p>{STORY}</p></div>{teaser}")
    assert html_text.main_text(f"<article>{STORY}</article><p>{STORY[:150]}") == STORY.strip()


@pytest.mark.parametrize("name, left_open", [("svg", '<svg class="i" />'), ("svg", "<svg>"),
                                             ("select", "<select>"), ("button", "<button>")])
def test_page_text_behind_icons(name, left_open):
    page = f"<article><p>{left_open}{STORY}</p><p><{name}>Icon</{name}>{STORY}</p></article>"
    assert html_text.main_text(page) == f"{STORY.strip()}\n\n{STORY.strip()}"


def test_licences(spark, docs, empty):
    rows = [(1, "Some text.\nReleased under the MIT license!"), (2, "no licence here at all"), (3, None)]
    found = licence_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [m.licence for m in r.licences] for r in found} == {1: ["MIT"], 2: [], 3: []}
    assert licence_scan.scan(docs).count() == docs.count() and licence_scan.scan(empty).count() == 0


def found_licences(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(licence_scan.scan(docs).collect(), key=lambda r: r.doc_id)
    return [[m.licence for m in r.licences] for r in rows]


def test_licences_among_other_words(spark):
    assert found_licences(spark, [
        "This work is licensed under CC BY 4.0.", "Copyright 2024 Example Ltd. All rights reserved.",
        "It was a fine day for all of us. Released under the MIT License. Then it rained.",
        "Intro. " + " ".join(licence_scan.TEMPLATES[2][1].split()) + " the notice is kept. " * 50,
        "All rights are gone, and nobody reserved a table."]) == [
            ["CC-BY-4.0"], ["Proprietary"], ["MIT"], ["MIT"], []]


def test_licence_versions(spark):
    notice = "This work is licensed under the GNU General Public License,{}version {}."
    long = ("This program is free software; you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation; either "
            "version {} of the License, or (at your option) any later version.")
    assert found_licences(spark, [text for v in (2, 3) for text in (
        notice.format(" ", v), notice.format("\n", v), "See here. " + notice.format(" ", v) + " Bye.",
        long.format(v))]) == [["GPL-2.0"]] * 4 + [["GPL-3.0"]] * 4


def test_each_notice_gives_its_own_licence(spark):
    """The notices as they are found in files, among other words."""
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms "
           "of the GNU {0}General Public License as published by the Free Software Foundation, "
           "either version {1} of the License, or (at your option) any later version.")
    notices = {
        gnu.format("Affero ", 3): "AGPL-3.0", gnu.format("Lesser ", 3): "LGPL-3.0",
        gnu.format("Lesser ", "2.1"): "LGPL-2.1", gnu.format("", 3): "GPL-3.0",
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0",
        "This work is licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:": "BSD",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.": "BSD-3-Clause"}
    placed = [f"Some code.\n{notice}\nIt was a fine day for all of us." for notice in notices]
    assert found_licences(spark, placed) == [[name] for name in notices.values()]


def test_every_part_equals_plain_dice(spark):
    """A text that is one line: each licence found has the best Dice coefficient of all."""
    texts = [t for _, t in licence_scan.TEMPLATES] + ["no licence here", "all rights are reserved"]
    docs = spark.createDataFrame([(k, " ".join(t.split())) for k, t in enumerate(texts)],
                                 "doc_id long, text string")
    for row in licence_scan.scan(docs).collect():
        own = licence_scan.word_pairs(row.text)
        scores = {}
        for name, template in licence_scan.TEMPLATES:
            pairs = licence_scan.word_pairs(template)
            scores[name] = max(scores.get(name, 0), 2 * len(own & pairs) / (len(own) + len(pairs)))
        best = max(scores.values())
        want = {name for name, score in scores.items() if score == best >= licence_scan.DICE}
        assert want <= {m.licence for m in row.licences}, row.text
