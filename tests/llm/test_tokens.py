"""Token counts, packing and token files against the plain tokenizer."""

import base64
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelstats.llm import packing, token_files
from reelstats.llm.token_counts import PieceCounter, count_tokens
from reelstats.llm.tokenizing import WordEncoder, tokenizer_file

# Texts made up for the test, with unusual white space, marks and control characters.
TEXTS = [None, "", " ", "One, two. Three!", "it's \"quoted\", so.  Two  spaces\n\nand\tlines \n", "A,!! WAS.!! x., yé.\nÉté",
         "\x01 odd \x02", "<|endoftext|> in a text", "a<|ENDOFTEXT|>b <|startoftext|>, <| x", "é, ö. 　wide", "tail ", "naïve " * 9000, "\n", "a\x1cb"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_the_library(name):
    plain = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(5)
    pieces = ["a", "B", " ", " ", "\n", ",", ".", "'s", "\t", "é", "7", "!", "_", "-", "́", " "]
    texts = TEXTS + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = WordEncoder(tokenizer_file(name))
    assert encoder.encode(texts) == want
    assert encoder.encode(texts[::-1]) == want[::-1]


def table(spark):
    return spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int").repartition(3)


def expected(name, end):
    plain = Tokenizer.from_file(tokenizer_file(name))
    return {3 * i: [*plain.encode(t or "", add_special_tokens=False).ids, end] for i, t in enumerate(TEXTS)}


def test_packing_keeps_every_id_once(spark):
    want = expected("word_bpe_49k.json", 1)
    rows = packing.pack_documents(table(spark), tokenizer_file("word_bpe_49k.json"), size=64).collect()
    found = {i: [None] * len(ids) for i, ids in want.items()}
    sequences = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert found[r.doc_id][r.start : r.start + r.length] == [None] * len(ids) and r.doc_tokens == len(want[r.doc_id])
        found[r.doc_id][r.start : r.start + r.length] = ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == want
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0


def test_sequences_follow_the_mixture_across_files(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"s{i % 3}", "word " * 100) for i in range(900)], "doc_id long, source string, text string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    want = [r.doc_id for r in mixed.orderBy("slot", "position", "doc_id").collect()]
    place = {doc_id: i for i, doc_id in enumerate(want)}
    folder = str(tmp_path / "mixed")
    # Later stretches of the mixture lie in larger files, which are read first.
    for start, end in ((0, 50), (50, 250), (250, 900)):
        mixed.where(mixed.doc_id.isin(want[start:end])).coalesce(1).write.mode("append").parquet(folder)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several tasks for little data
    try:
        rows = corpus_pipeline.pack(spark, spark.read.parquet(folder), "").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = {}
    for r in rows:
        parts.setdefault(r.sequence_id >> 36, set()).add(place[r.doc_id])
    met = [sorted(parts[k]) for k in sorted(parts)]
    assert len(met) > 1 and [i for part in met for i in part] == list(range(900))


def test_packer_places_each_piece_as_trying_every_level_does():
    size, rng = 24, random.Random(5)
    packer, fills = packing.Packer(size), []

    def squares(levels):
        return sum(levels.count(f) ** 2 for f in set(levels) if f < size)

    for doc_id in range(600):
        n = rng.choice([1, 2, 5, 7, 7, 7, 11, 16, 23])
        tried = []
        for level in {0, *fills}:
            if level + n <= size:
                after = [*fills, level + n]
                if level:
                    after.remove(level)
                tried.append((squares(after), -level, after))
        fills = [f for f in min(tried)[2] if f < size]
        packer.add(doc_id, bytes(4 * n))
        assert sorted(fills) == sorted(sum(len(p[2]) // 4 for p in w) for level in packer._open for w in level)
    assert packer.closed and fills


def test_packer_prefers_windows_that_it_can_close():
    packer = packing.Packer(8)
    for doc_id, n in enumerate([5, 3, 6, 2, 20]):
        packer.add(doc_id, bytes(4 * n))
    assert [sum(len(p[2]) // 4 for p in w) for w in packer.closed] == [8, 8, 8, 8]
    packer.join_open()
    assert sum(len(p[2]) // 4 for w in packer.closed for p in w) == 36


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_round_trip(spark, tmp_path, bits):
    want = expected("byte_bpe_50k.json", 0)
    folder = str(tmp_path / "ids")
    files = token_files.write_token_files(table(spark), tokenizer_file("byte_bpe_50k.json"), folder, bits=bits)
    rows = {r.doc_id: r for r in token_files.read_token_files(files, folder).collect()}
    start = 0
    for doc_id, ids in sorted(want.items()):
        assert rows[doc_id].start == start and np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids
        assert zlib.crc32(rows[doc_id].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(rows) == len(want)


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_restore_any_ids(bits):
    ids = np.random.default_rng(1).integers(0, 2**32, 1003, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, bits), len(ids), bits) == ids).all()


def greedy(word, pieces):
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        if not size:
            return 1
        word, n = word[size:], n + 1
    return n


def test_longest_match_counts_equal_greedy_search():
    rng = random.Random(9)
    for _ in range(60):
        pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(12)} | {b"a"}
        counter = PieceCounter(pieces)
        for _ in range(100):
            word = bytes(rng.choices(b"abc", k=rng.randint(1, 14)))
            assert counter[word] == greedy(word, pieces)


def test_counts_of_odd_texts(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines}
    got = {r.doc_id: r for r in count_tokens(table(spark), path).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        assert (got[3 * i].n_words, got[3 * i].n_tokens) == (len(words), sum(greedy(b" " + w, pieces) for w in words))
    assert os.path.exists(path)
