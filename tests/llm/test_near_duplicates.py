"""Near-duplicate components against sets compared one by one."""

import random
from itertools import combinations

import pytest

from reelstats.llm import near_duplicates
from reelstats.operators.components import connected_components
from reelstats.llm.shingles import shingle_sets


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def components(nodes, links):
    lowest = {n: n for n in nodes}
    while True:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            return lowest


def made_up_texts():
    # Texts made up for the test: a large group of edited copies, exact copies and odd rows.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [" ".join(rng.choice(words) if rng.random() < rng.choice([0.005, 0.02, 0.1]) else w for w in base)
             for _ in range(80)]
    texts += [" ".join(rng.choice(words) for _ in range(60)) for _ in range(40)]
    texts += [texts[90]] * 30 + [None, "", " \n", None, "two words", "TWO\twords", "two  words ", "Ä ä x", "long " * 30_000]
    return dict(enumerate(texts))


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_brute_force(spark, percent):
    texts = made_up_texts()
    # An extra column that shares a name with an intermediate one is ignored.
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bands string").repartition(5)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, percent).collect()}
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(texts, links)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())


def test_bands_dealt_out_in_parts_lose_nothing(spark, monkeypatch):
    docs = spark.createDataFrame(list(made_up_texts().items()), "doc_id long, text string")
    whole = near_duplicates.near_duplicates(docs).collect()
    monkeypatch.setattr(near_duplicates, "PART_SIGNATURES", 20)
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 3000)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == sorted(whole)


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_cut_by_a_chunk_border():
    text = "a b " * 300_000 + "x" * 1_500_000 + " c d e f"
    assert len(shingle_sets([text])[0]) == len(shingles(text))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = components({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != c}
