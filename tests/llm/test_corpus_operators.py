"""The corpus operators against brute-force versions and round trips on small, odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, jaccard_join, licenses, line_dedup, merkle, neighbours, packing, quoting, suffix_dedup, toxicity
from quarry.llm.components import components

RANDOM = random.Random(11)
PASSAGE = " ".join(RANDOM.choice(["river", "Stone", "élan", "the", "of", "house"]) + str(i % 7) for i in range(120))
ODD_TEXTS = [None, "", " ", "\n", "one", "one", PASSAGE, PASSAGE, "x" + PASSAGE[30:], PASSAGE[:300] + "\nnew end", "aaaa" * 80, "\n".join([PASSAGE[:40]] * 3), "Tail  of\t" + PASSAGE * 30]


def documents(spark, texts=ODD_TEXTS):
    """Documents with further columns whose names could clash with an operator's own."""
    rows = [(i, text, 1, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, hash string, keep string")


def empty(spark):
    return documents(spark).where("false")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_strings_match_a_search_of_all_windows(spark):
    got = {r.doc_id: r for r in suffix_dedup.cut_repeats(documents(spark)).collect()}
    seen = set()
    for doc_id, text in enumerate(ODD_TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        assert got[doc_id].kept == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert sum(s.end - s.start for s in got[doc_id].spans) == sum(gone)
    assert suffix_dedup.cut_repeats(empty(spark)).count() == 0
    for row in suffix_dedup.cut_repeats(documents(spark), whole_characters=True).collect():
        row.kept.decode()


def test_merge_of_front_coded_runs_is_a_sort():
    keys = sorted({bytes(RANDOM.choices(b"ab", k=RANDOM.randint(0, 9))) for _ in range(200)})
    runs = [sorted(RANDOM.sample(keys, 60)) for _ in range(5)]
    coded = [suffix_dedup.front_code(run) for run in runs]
    readers = [suffix_dedup.read_run(shared, np.array([len(t) for t in tails]), b"".join(tails)) for shared, tails in coded]
    merged = list(suffix_dedup.merge(readers))
    assert [key for _, key, _ in merged] == sorted(key for run in runs for key in run)
    for (_, a, _), (_, b, shared) in zip(merged, merged[1:], strict=False):
        assert shared == len(os.path.commonprefix([a, b]))


def test_near_duplicates_match_all_pairs(spark):
    texts = list(ODD_TEXTS)
    for size in (4, 5, 6, 8, 12, 30, 200, 900):
        words = [RANDOM.choice("abcdefgh") * RANDOM.randint(1, 4) for _ in range(size)]
        # The first of the group holds the passage too, but is unlike the others.
        texts.append(" ".join(words + [RANDOM.choice("mnopq") * RANDOM.randint(1, 4) for _ in range(size)]))
        for _ in range(8):
            edited = list(words)
            for _ in range(max(1, size // 40)):
                edited[RANDOM.randrange(size)] = RANDOM.choice("xyz")
            texts.append(" ".join(edited[RANDOM.randint(0, 1) :]))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert jaccard_join.near_duplicates(empty(spark)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 60)] + [(70, 70), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(i, 0) == 0 for i in range(21)) and all(got[i] == 50 for i in range(51, 60)) and 70 not in got


def test_byte_tokens_match_the_standard_encoder_and_decode_to_the_text(spark):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    codec = byte_bpe.vocabulary(path)
    standard = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = [*ODD_TEXTS, " a  b \n c ", "don't 12345 日本語 <|endoftext|>"]
    for row in byte_bpe.decode(byte_bpe.encode(documents(spark, texts), path), path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == standard.encode_ordinary(text) and row.decoded.decode() == text
    assert byte_bpe.encode(empty(spark), path).count() == 0


def test_encoder_state_after_append_and_edit():
    codec = byte_bpe.vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
    whole = byte_bpe.PrefixEncoder(codec).append(b"internationalisation")
    grown = byte_bpe.PrefixEncoder(codec).append(b"internat").append(b"ionalisation")
    edited = byte_bpe.PrefixEncoder(codec).append(b"internatXXalisation").edit(8, 10, b"ion")
    assert whole.ids() == grown.ids() == edited.ids()


def test_packing_keeps_every_id_once(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = packing.word_tokenizer(path).tokenizer
    found = {}
    rows = packing.pack(documents(spark), path, longest=64).orderBy("doc_id", "start").collect()
    for row in rows:
        assert row.length & (row.length - 1) == 0 and row.length <= 64 and row.start == len(found.setdefault(row.doc_id, []))
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(ODD_TEXTS)}
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert packing.pack(empty(spark), path).count() == 0


def test_repeated_lines_stay_in_the_first_document_only(spark):
    texts = ["Shared line here\nown\nshared line here ", "own\n SHARED LINE HERE\nmore of it", None, "", "short\nshort"]
    got = {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: (texts[0], 3, 0), 1: ("own\nmore of it", 3, 1), 2: ("", 1, 0), 3: ("", 1, 0), 4: ("short\nshort", 2, 0)}
    (bitmap,) = line_dedup.keep_bitmaps(documents(spark, texts)).collect()
    assert (bitmap.doc_id, zlib.decompress(bitmap["keep"])) == (1, bytes([0b10100000]))
    assert line_dedup.drop_repeated_lines(empty(spark)).count() == 0


def test_kept_lines_match_a_plain_search(spark):
    stock = [f"{word} line number {i}" for i, word in enumerate(["A", " b", "C ", "d\t"] * 5)] + ["", "short", "É" * 10, "é" * 10]
    texts = ["\n".join(RANDOM.choice(stock) for _ in range(RANDOM.randrange(9))) for _ in range(60)] + ODD_TEXTS
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    first = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    want = {i: "\n".join(line for line in (text or "").split("\n") if len(key(line)) < 10 or first[key(line)] == i) for i, text in enumerate(texts)}
    assert {r.doc_id: r.kept_text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()} == want


def test_rows_that_share_an_id_lose_only_their_own_repeated_lines(spark):
    rows = [(1, "the shared line\nalpha alpha alpha"), (2, "beta beta beta\nthe shared line"), (2, "the shared line\ngamma gamma gamma"), (2, None), (None, "the shared line")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept_text) for r in got) == [(0, "the shared line"), (1, rows[0][1]), (2, ""), (2, "beta beta beta"), (2, "gamma gamma gamma")]


def test_fingerprints_tell_equality_and_the_changed_paragraph(spark):
    pairs = spark.createDataFrame([("a\nb. c\nd", "a\nb. x\nd"), ("a", "a"), (None, ""), (PASSAGE, "")], "a string, b string")
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    rows = pairs.select(merkle.likeness(a, b).alias("near"), merkle.changed_paragraphs(a, b).alias("changed")).collect()
    assert [(r.near, r.changed) for r in rows] == [(0.75, [1]), (1.0, []), (1.0, []), (0.0, [0])]


def test_a_paragraph_put_in_leaves_the_others_unchanged(spark):
    lines = [f"Paragraph {i} says this. And that." for i in range(40)]
    pairs = spark.createDataFrame([("\n".join(lines), "\n".join(["new", *lines[:20], "also new", *lines[20:]]))], "a string, b string")
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    assert pairs.select(merkle.changed_paragraphs(a, b), merkle.changed_paragraphs(b, a)).first() == ([0, 21], [])


@pytest.mark.parametrize("alphabet", ["日月火水木金土年時分", ["river ", "stone ", "house ", "the ", "of ", "under "], "abcxyz(){};=", "a"])
def test_an_edit_changes_only_the_passages_near_it(spark, alphabet):
    text = "".join(RANDOM.choice(alphabet) for _ in range(3000))
    middle = len(text) // 2
    pairs = spark.createDataFrame([(text, text[:middle] + "new" + text[middle:]), (text, text[: 3 * len(text) // 4])], "a string, b string")
    near = pairs.select(merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))).alias("near")).collect()
    assert 0.3 < near[1].near < 1 and (near[0].near > 0.9 or len(alphabet) == 1)


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("r/LICENSE", "Released under the MIT License."), ("r/a/x.txt", "text"), ("r/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("r/b/c/y", None), ("q/z", "no license here"), (None, None)]
    found = licenses.scan(spark.createDataFrame(files, "path string, text string"))
    got = {r.path: (r.license, r.origin, r.license_path) for r in found.collect()}
    assert got["r/a/x.txt"] == ("MIT", "inherited", "r/LICENSE")
    assert got["r/b/c/y"] == ("Apache-2.0", "inherited", "r/b/COPYING")
    assert got["r/LICENSE"][:2] == ("MIT", "own") and got["q/z"] == got[""] == (None, None, None)


def test_licence_texts_headers_and_identifiers_are_found(spark):
    texts = dict(licenses.full_texts())
    untitled = texts["MIT"][texts["MIT"].index("Permission") :]
    header = "/*\n * Copyright 2020 Someone\n *\n * " + licenses.HEADERS["Apache-2.0"].replace(". ", ".\n * ") + "\n */\nint x;"
    files = {f"{name}/LICENSE": (text, name) for name, text in texts.items()}
    files |= {"m/COPYING": (untitled, "MIT"), "m/a.c": ("int x;", "MIT"), "h/a.c": (header, "Apache-2.0"), "h/b.txt": (untitled, "MIT")}
    for tag, name in {"Apache-2.0": "Apache-2.0", "GPL-3.0-only": "GPL-3.0", "MPL-2.0": "MPL-2.0", "MIT": "MIT", "Unheard-1.0": None}.items():
        files[f"s/{tag}.py"] = (f"# SPDX-License-Identifier: {tag}\nx = 1", name)
    files["s/prose.txt"] = ("The driver showed a licence to the officer, and the guard gave permission to use the road.", None)
    files["s/plan.txt"] = ("He was released under the new license plan of the state of Massachusetts.", None)
    files["s/tax.txt"] = ("Redistribution of income, with or without modification, and use in other forms are permitted.", None)
    files["s/note.txt"] = ("Some text.\nReleased under the MIT License.\nMore text.", "MIT")
    found = licenses.scan(spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {path: name for path, (_, name) in files.items()}


def test_quotes_lead_to_threads_without_quotes(spark):
    talk = [(1, 0, "u", "Where is it?"), (1, 1, "u", "Other topic"), (1, 2, "a", "> where  is it?\nHere"), (1, 3, "u", ">> Where is it?\n> here\nThanks"), (1, 4, "a", "> Other topic\nyes"), (None, None, None, None)]
    rows = quoting.link_quotes(spark.createDataFrame(talk, "conv_id long, turn int, role string, text string")).where("conv_id = 1").collect()
    assert [(r.thread_turn, r.turn, r.parent_turn, r.text) for r in rows] == [(0, 0, None, "Where is it?"), (0, 2, 0, "Here"), (0, 3, 2, "Thanks"), (1, 1, None, "Other topic"), (1, 4, 1, "yes")]


def test_quotes_with_other_line_breaks_find_their_source(spark):
    # Made-up mails: one source is a long line, the other is broken, and the quotes break elsewhere or start later.
    talk = [
        (0, "The boat leaves the harbour at nine in the morning. Bring a coat and something warm to drink"),
        (1, "We could also take\nthe train, if the weather\nstays as it is"),
        (2, "> The boat leaves the harbour\n> at nine in the morning. Bring a coat\n> and something warm to drink\nI will"),
        (3, ">> Bring a coat and\n>> something warm to drink\n> I will\nGood"),
        (4, "> We could also take the train, if\n> the weather stays as it is\nRather not"),
    ]
    rows = quoting.link_quotes(spark.createDataFrame([(1, turn, "u", text) for turn, text in talk], "conv_id long, turn int, role string, text string")).collect()
    assert [(r.thread_turn, r.turn, r.parent_turn) for r in rows] == [(0, 0, None), (0, 2, 0), (0, 3, 2), (1, 1, None), (1, 4, 1)]


def test_a_repeated_sentence_belongs_to_its_latest_writer(spark):
    # Made-up chat turns; turn 5000 lies in another span of turns than the first ones.
    talk = [(0, "Yes."), (1, "Shall we go?"), (2, "Yes."), (3, "> Yes.\nGood"), (4, "Yes. The boat leaves at nine."), (5, "Yes."), (6, "> Yes. The boat leaves at nine.\nFine"), (5000, "> Shall we go?\nNo"), (5001, "> Yes.\nLate")]
    rows = quoting.link_quotes(spark.createDataFrame([(1, turn, "u", text) for turn, text in talk], "conv_id long, turn int, role string, text string")).collect()
    assert {r.turn: r.parent_turn for r in rows if r.parent_turn is not None} == {3: 2, 6: 4, 5000: 1, 5001: 5}
    assert quoting.link_quotes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_toxicity_on_held_out_rows(spark):
    texts = [" ".join(RANDOM.choice("abcdefghij") * 3 for _ in range(30)) + (" you nasty fool" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    chain = toxicity.fit(documents(spark, texts), labels, ["quality", "toxic"])
    scores = {r.doc_id: r.p_toxic for r in chain.score(documents(spark, [*texts, None, ""])).collect()}
    assert all((scores[i] > 0.5) == (i % 4 == 0) for i in range(200, 400)) and scores[400] < 0.5
    assert chain.score(empty(spark)).count() == 0


def test_nearest_vectors_reach_the_recall(spark):
    values = np.random.default_rng(3).standard_normal((1500, 16))
    values[5] = values[6]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 5")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for query, near in found.items():
        order = np.argsort(((values - values[query]) ** 2).sum(1), kind="stable")
        hits += len(set(near) & set(order[order != query][:10].tolist()))
    assert len(found) == 30 and hits >= 0.9 * 300 and found[5][0] == 6


@pytest.mark.parametrize("rows", [1, 2, 5])
def test_small_blocks_give_all_their_vectors_to_outside_queries(rows):
    vectors = np.random.default_rng(5).standard_normal((rows, 16)) * 9
    found = neighbours.search_block(vectors, np.arange(rows), np.ones((2, 16)), np.array([0, 99]), 10)
    assert sorted((query, near) for query, near, _ in found) == [(0, i) for i in range(1, rows)] + [(99, i) for i in range(rows)]


@pytest.mark.parametrize("size,pieces", [(0, []), (1, [1]), (13, [8, 4, 1]), (21, [8, 8, 4, 1])])
def test_piece_lengths(size, pieces):
    assert packing.piece_lengths(size, 8) == pieces
