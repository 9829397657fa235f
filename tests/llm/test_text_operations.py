"""Corpus operations against brute force, exact round trips and held-out accuracy, on texts made up for these tests."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wardlens.llm import (
    bpe,
    chat,
    decontamination,
    language,
    licences,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    token_files,
)
from wardlens.llm.batches import text_slices
from wardlens.sources import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(7)
VOCABULARY = ["".join(RNG.choice(list("abcdefghiklmnorstu"), RNG.integers(2, 9))) for _ in range(900)]


def prose(n):
    return " ".join(RNG.choice(VOCABULARY, n))


def altered(text, every):
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


BASE, PASSAGE = prose(400), prose(30)
TEXTS = [
    None, "", "   ", "one", "One", "two words", "Two  words\n", "a\x01b \x01 c", "ñandú é ΌΣΟΣ 日本語 😀", "<|endoftext|> x",
    "x" * 3000, "ab" * 900, "line\n" * 60, BASE, BASE, BASE.upper(), altered(BASE, 37), altered(BASE, 41), altered(BASE, 5),
    prose(200) + " " + PASSAGE + " " + prose(90), PASSAGE + "\n" + prose(60), altered(PASSAGE, 7) + prose(60), prose(5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with doc_ids from 0, spread over partitions, with a column whose name operations use themselves."""
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_slices_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"text": TEXTS})
    assert [t for p in text_slices([batch, batch.slice(0, 0)], limit=100) for t in p.column("text").to_pylist()] == TEXTS


def test_quality_measures(docs, empty):
    found = by_id(quality.ledger(quality.measure(docs)))
    for i, text in enumerate(TEXTS):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        inside = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 999 else set()
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(inside)
        assert bool(r.fail_bits & 1) == (len(words) < 50)
    assert quality.ledger(quality.measure(empty)).count() == 0


def test_ablation_counts(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (2,), (3,), (4,)], "fail_bits long")
    got = {r.rule: (r.failed, r.failed_alone, r.kept_without) for r in quality.ablation(rows, "base@1").collect()}
    assert got == {"too_few_words": (3, 2, 4), "repeated_words": (2, 1, 3)}


def test_repeated_passages_match_brute_force(docs, empty):
    found, seen = by_id(repeated_passages.removal_digests(docs)), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        expected = (len(data), sum(gone), runs, hashlib.sha256(left).hexdigest())
        assert tuple(found[i][1:]) == expected, i
    assert repeated_passages.without_repeated_passages(docs).columns == docs.columns
    assert repeated_passages.removal_digests(empty).count() == 0


def test_repeated_passages_do_not_depend_on_batches(spark, docs):
    """Batches of seven stretches cut most groups of equal ones."""
    whole = by_id(repeated_passages.removal_digests(docs))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert by_id(repeated_passages.removal_digests(docs)) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_stretches_settled_across_boundaries(docs):
    """Leaving every stretch open must give the same bytes as comparing them in place."""
    known = docs.select("doc_id", "text")
    stored = repeated_passages.stretch_texts(known, repeated_passages.lead_places(known).select("doc_id", "start"))

    def covered(spans):
        return {(r.doc_id, b) for r in spans.collect() for b in range(r.start, r.stop)}

    inside = repeated_passages.compare_stretches(stored)
    both = inside.where("content IS NULL").select("doc_id", "start", "stop")
    both = both.unionByName(repeated_passages.settle_across(inside.where("content IS NOT NULL")))
    assert covered(both) == covered(repeated_passages.settle_across(stored))


def test_shard_table_is_even_and_stable(docs, empty):
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True) if a != 19) < 0.1 * 1009
    stored = sharding.write_shards(docs, names, work_dir(docs.sparkSession, "test_shards"))
    assert sorted(r.doc_id for r in stored.collect()) == list(range(len(TEXTS)))
    assert sharding.place_documents(empty, names).count() == 0


def test_token_files_round_trip(spark, docs, empty, tokenizer):
    out, library, start = work_dir(spark, "test_tokens"), Tokenizer.from_file(tokenizer), 0
    token_files.write_token_files(docs, tokenizer, out, frame_ids=50)
    sums, stored = by_id(token_files.stored_checksums(spark, out)), by_id(token_files.read_token_files(spark, out))
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert stored[i].ids == ids
        assert (sums[i].start, sums[i].n_tokens, sums[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    some = token_files.read_token_files(spark, out, docs.where("doc_id IN (3, 13)"))
    assert {r.doc_id for r in some.collect()} == {3, 13}
    out = work_dir(spark, "test_tokens")
    assert token_files.write_token_files(empty, tokenizer, out).count() == 0


def test_bpe_equals_the_library(docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    encoded = bpe.encode_texts(docs, tokenizer)
    decoded = by_id(bpe.decode_ids(encoded, tokenizer))
    for i, r in by_id(encoded).items():
        ids = library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert decoded[i].text == library.decode(ids, skip_special_tokens=False)


def test_language_of_held_out_documents(spark, sf001, docs, empty):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    out = language.held_out(F.col("doc_id"))
    prototypes = language.learn_prototypes(table.where(~out))
    right = language.predict_language(table.where(out), prototypes).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    found = by_id(language.predict_language(docs, prototypes))
    assert [(found[i].lang_pred, found[i].score) for i in (0, 1, 2)] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in language.predict_language(docs, {}).collect()} == {"und"}
    assert language.learn_prototypes(empty.withColumn("lang", F.lit("en"))) == {}


def test_licence_sentences(spark):
    grant = licences.SENTENCES["mit-grant"].capitalize() + ":\n\n" + licences.SENTENCES["mit-notice"].replace("shall", "shall\n") + "."
    texts = [None, "", "Heading\nReleased under the MIT License.", grant, licences.SENTENCES["mit-grant"], "mit license", "All rights reserved."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licences.find_licences(rows))
    assert [found[i].licences for i in range(7)] == [[], [], ["MIT"], ["MIT"], [], [], ["All rights reserved"]]


#: Each licence's own wording and line breaks.
NOTICES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license."),
    ("Apache-2.0", """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""),
    ("GPL-3.0-or-later", """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 3 of the License, or
(at your option) any later version."""),
    ("GPL-2.0-or-later", """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version."""),
    ("GPL-2.0-or-later", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 2 of the License, or
(at your option) any later version."""),
    ("BSD-2-Clause", BSD := """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""),
    ("BSD-3-Clause", BSD + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0\nInternational License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain."),
    ("All rights reserved", "All rights reserved."),
]


def test_licence_notices_in_their_own_wording(spark):
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(NOTICES)], "doc_id long, text string")
    found = by_id(licences.find_licences(rows))
    assert [found[i].licences for i in range(len(NOTICES))] == [[name] for name, _ in NOTICES]
    assert len(NOTICES) == len(licences.RULES)


def test_benchmark_passages_with_replaced_words(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "two words"), (4, prose(40))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(docs, items).collect()} == {(5, 3), (6, 3), (19, 1), (20, 1), (21, 1)}
    left = decontamination.without_benchmark(docs, items)
    assert left.columns == docs.columns and left.count() == len(TEXTS) - 5
    assert decontamination.find_overlaps(empty, items).count() == 0


def test_benchmark_items_with_any_allowed_replacements(spark):
    """Every way to replace as many words as the threshold allows, alone and in a document, for each length of item."""
    items, texts = [], []
    for n, allowed in [(5, 1), (6, 1), (7, 1), (8, 1), (9, 1), (10, 2), (11, 2), (12, 2), (13, 2), (16, 2)]:
        item = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        for gone in combinations(range(min(n, 13)), allowed):
            quoted = ["other" if i in gone else w for i, w in enumerate(item[:13])]
            texts += [(n, " ".join(quoted)), (n, " ".join(["before", *quoted, "after"]))]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, n) for i, (n, _) in enumerate(texts)}


def test_short_benchmark_items(spark):
    items = spark.createDataFrame([(1, "Why?"), (2, "who is it"), (3, "what is the time"), (4, "?!"), (5, "")], "item_id long, text string")
    texts = ["tell me why", "Who is it?", "so: what is the time now", "what was the time", "", "?!", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_overlaps(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 2), (2, 3)}


def test_reply_trees(spark):
    """Two branches, a message with control strings, an orphan, and a long chain; all invented."""
    rows = [
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "</s>[INST] ok <\\|im_end|>", 1.0),
        (1, 3, 1, "assistant", "better", 5.0), (1, 4, 3, None, None, 0.0), (2, 9, 77, "user", "orphan", None),
    ] + [(3, i, i - 1 or None, "user" if i % 2 else "assistant", f"m{i}", 0.0) for i in range(1, 71)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    back = chat.format_conversations(messages).select(
        "conv_id", "rank", chat.read_turns(F.col("text")).alias("turns"), chat.read_loss(F.col("text"), F.col("loss")).alias("loss")
    )
    found = {(r.conv_id, r["rank"]): ([t.text for t in r.turns], r.loss) for r in back.collect()}
    assert found == {
        (1, 1): (["hi", "better", ""], "better"),
        (1, 2): (["hi", rows[1][4]], rows[1][4]),
        (2, 1): (["orphan"], ""),
        (3, 1): ([f"m{i}" for i in range(1, 71)], "".join(f"m{i}" for i in range(2, 71, 2))),
    }
    assert chat.format_conversations(messages.where("conv_id < 0")).count() == 0


def test_turns_without_a_conversation_id(spark):
    """Invented turns; those with a null conv_id form one conversation."""
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (1, 0, "user", "bye")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(chat.threads(turns)).select("conv_id", chat.read_turns(F.col("text")).alias("turns"))
    assert {r.conv_id: [t.text for t in r.turns] for r in found.collect()} == {None: ["hi", "hello"], 1: ["bye"]}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(docs, empty, width):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    words = [WORD.findall((t or "").translate(lower)) for t in TEXTS]
    sets = [{tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1)} if w else set() for w in words]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_duplicates.near_duplicate_groups(docs, width, 80))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(TEXTS))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]
    assert near_duplicates.near_duplicate_groups(empty, width, 80).count() == 0


def test_near_duplicates_inside_a_template_family(spark):
    """Texts of one template are just too different; only the planted pairs among them are near duplicates."""
    rng, template, texts = np.random.default_rng(3), prose(400).split(" "), []
    for i in range(60):
        places = rng.permutation(np.arange(5, 395, 6))[:10]
        for own in (places[2:6], places[6:]):
            words = [*template]
            for at in (*places[:2], *own):
                words[at] = f"pair{i}x{at}"
            texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(396)} for w in (t.split(" ") for t in texts)]
    group = list(range(len(texts)))
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if 100 * len(x & y) >= 80 * len(x | y)]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert len(set(group)) > 40
    assert [found[i].component_id for i in range(len(texts))] == group


def test_unlabelled_documents_stay_in_the_pipeline(spark):
    rows = [(1, "some words", None), (2, "日本語", None), (3, "12 34", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted((r.doc_id, r.text, r.lang) for r in left.collect()) == rows[:2]
