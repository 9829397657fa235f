"""Columns that operations use themselves, replies in a circle, and template families, on rows made up for these tests."""

import numpy as np
import pytest

import corpus_pipeline
from wardlens.llm import chat, near_duplicates, sharding

TAKEN = ["score", "lang_pred", "left_text", "slot", "shard"]


def test_stages_keep_every_column(spark, sf0001):
    texts = ["The cat sat on the mat and looked at the dog. " * 3 + str(i) for i in range(3)] + ["Der Hund und die Katze. " * 4]
    rows = [(i, t, "de" if i == 3 else "en", "made", 1, *(f"own {c}" for c in TAKEN)) for i, t in enumerate(texts)]
    columns = ["doc_id", "text", "lang", "source", "n_chars", *TAKEN]
    docs = spark.createDataFrame(rows, columns)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
        assert {tuple(r) for r in docs.select(TAKEN).collect()} == {tuple(f"own {c}" for c in TAKEN)}, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() == docs.count()
    with pytest.raises(ValueError, match="shard"):
        sharding.place_documents(docs, ["a", "b"])


def test_circles_have_no_paths(spark):
    """A chain of 3,000 messages, two messages that answer each other with a reply below, and one answering itself."""
    chain = [("long", i, i - 1 if i else None) for i in range(3000)]
    rows = [*chain, ("round", 1, 2), ("round", 2, 1), ("round", 3, 1), ("round", 10, None), ("round", 11, 10), ("self", 1, 1)]
    messages = spark.createDataFrame([(*r, "user", "x", 1.0) for r in rows], "conv_id string, message_id long, parent_id long, role string, text string, score double")
    found = {(r.conv_id, r.leaf_id): r.text.count(chat.START) for r in chat.format_conversations(messages).collect()}
    assert found == {("long", 2999): 3000, ("round", 11): 2}


def family(pairs):
    """Texts of one template that are just too different; each shares two of its six changes with one other."""
    rng = np.random.default_rng(3)
    template = ["".join(rng.choice(list("abcdefghiklmnorstu"), 6)) for _ in range(400)]
    for i in range(pairs):
        places = rng.permutation(np.arange(5, 395, 6))[:10]
        for own in (places[2:6], places[6:]):
            words = [*template]
            for at in (*places[:2], *own):
                words[at] = f"pair{i}x{at}"
            yield " ".join(words)


def test_compared_pairs_grow_with_the_family(spark, monkeypatch):
    compared = []
    confirmed = near_duplicates.confirmed
    monkeypatch.setattr(near_duplicates, "confirmed", lambda pairs, *a: compared.append(pairs.count()) or confirmed(pairs, *a))
    totals = []
    for pairs in 150, 300:
        compared.clear()
        docs = spark.createDataFrame(list(enumerate(family(pairs))), "doc_id long, text string").repartition(4)
        group = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
        assert sum(group[2 * i] == group[2 * i + 1] for i in range(pairs)) >= 0.9 * pairs
        totals.append(sum(compared))
    assert totals[1] < 2.8 * totals[0] < 0.25 * 600 * 599 / 2
