"""Whole-document packing: every id once, sound lower bounds, and gains from exchanges."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from reelstats.llm import best_fit
from reelstats.llm.best_fit import fewest_sequences, pack_lengths, pack_whole_documents
from reelstats.llm.tokenizing import tokenizer_file

SCHEMA = "doc_id long, text string, piece string, ids int"


def fewest_by_search(lengths, size):
    """The true minimum, by trying every way to fill sequences."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for r in sorted({r for r in rooms if r >= lengths[i]}):
            left = list(rooms)
            left[left.index(r)] -= lengths[i]
            place(i + 1, left)
        place(i + 1, [*rooms, size - lengths[i]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_true_minimum():
    rng = random.Random(6)
    tight = 0
    for _ in range(300):
        size = rng.choice([7, 10, 12, 30])
        lengths = sorted((rng.randint(1, size) for _ in range(rng.randint(1, 9))), reverse=True)
        true, bound = fewest_by_search(lengths, size), fewest_sequences(np.bincount(lengths, minlength=size + 1))
        assert bound <= true <= len(best_fit.best_fit(lengths, size)[2])
        tight += bound == true
    assert tight > 280


def test_best_fit_equals_a_plain_search_for_the_fullest_sequence():
    rng = random.Random(7)
    for _ in range(100):
        lengths = sorted((rng.randint(1, 50) for _ in range(60)), reverse=True)
        rooms, want = [], []
        for n in lengths:
            able = [r for r in rooms if r >= n]
            room = min(able) if able else 50
            if able:
                rooms.remove(room)
            rooms.append(room - n)
            want.append(50 - room)
        _, offsets, left = best_fit.best_fit(lengths, 50)
        assert offsets == want and sorted(left) == sorted(rooms)


def sequences(rows):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
    return {k: sum(n for _, n in v) for k, v in by_sequence.items()}


def test_exchanges_save_sequences_and_lose_no_piece(spark, monkeypatch):
    monkeypatch.setattr(best_fit, "PART_PIECES", 40)
    rng = random.Random(3)
    lengths = [rng.choice([34, 27, 21, 45, 17]) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(lengths)), "row long, length long").repartition(4)
    got = pack_lengths(df, 100).join(df, "row").collect()
    assert sorted((r.row, r.length) for r in got) == list(enumerate(lengths))
    packed = sequences(got)
    assert max(packed.values()) <= 100
    monkeypatch.setattr(best_fit, "EXCHANGES", 0)
    alone = pack_lengths(df, 100).select("sequence_id").distinct().count()
    least = fewest_sequences(np.bincount(lengths, minlength=101))
    assert least <= len(packed) < alone


def test_every_id_lies_in_one_piece(spark):
    texts = [None, "", "One, two. Three!", "word " * 300, "<|endoftext|> odd", "naïve " * 64, "a b c"]  # made up for the test
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(6, "a b c", "x", 1)]
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, *_ in rows]
    got = pack_whole_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_file("word_bpe_49k.json"), size=64).collect()
    cut = [(i, p, 64 * p, ids[64 * p : 64 * p + 64]) for i, ids in want for p in range(-(-len(ids) // 64))]
    assert sorted((r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(cut)
    assert max(sequences(got).values()) <= 64
    assert pack_whole_documents(spark.createDataFrame([], SCHEMA), tokenizer_file("word_bpe_49k.json")).count() == 0
