"""Greedy longest-match token counts in one pass over each word's bytes.

A trie of the vocabulary gets failure links: where a node has no child for the
next byte, the link leads to the node of what remains once the longest
matching pieces are cut off, and the node stores how many pieces that cuts.
Counting needs no backtracking and builds no pieces.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, text_slices
from reelstats.llm.tokenizing import tokenizer_file

_CACHED_WORDS = 300_000
_NONE = -1


class PieceCounter(dict):
    """Number of greedy longest pieces per word; counted words are kept.

    A word that some byte makes impossible to cut into pieces counts as one
    (unknown) token.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self._child: dict[tuple[int, int], int] = {}
        is_piece = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                at = self._child.setdefault((node, byte), len(is_piece))
                if at == len(is_piece):
                    is_piece.append(False)
                node = at
            is_piece[node] = node > 0
        below: list[list[tuple[int, int]]] = [[] for _ in is_piece]
        for (node, byte), at in self._child.items():
            below[node].append((byte, at))
        self._link, self._cut = [_NONE] * len(is_piece), [0] * len(is_piece)
        todo = deque([0])
        while todo:  # by depth: links lead to nodes less deep
            node = todo.popleft()
            for byte, at in below[node]:
                todo.append(at)
                if is_piece[at]:
                    self._link[at], self._cut[at] = 0, 1
                    continue
                back, cut = self._link[node], self._cut[node]
                while back != _NONE and (back, byte) not in self._child:
                    cut += self._cut[back]
                    back = self._link[back]
                if back != _NONE:
                    self._link[at], self._cut[at] = self._child[back, byte], cut

    def __missing__(self, word: bytes) -> int:
        if len(self) > _CACHED_WORDS:
            self.clear()
        self[word] = n = self._count(word)
        return n

    def _count(self, word: bytes) -> int:
        child, link, cut = self._child, self._link, self._cut
        node = n = 0
        for byte in word:
            while (at := child.get((node, byte), _NONE)) == _NONE:
                n += cut[node]
                node = link[node]
                if node == _NONE:
                    return 1
            node = at
        while node > 0:
            n += cut[node]
            node = link[node]
        return n if node == 0 else 1


@lru_cache(maxsize=2)
def piece_counter(vocabulary: str) -> PieceCounter:
    """The process-wide counter of a rank file (base64 piece and rank per line)."""
    with open(vocabulary, "rb") as lines:
        return PieceCounter(base64.b64decode(line.split()[0]) for line in lines if line.strip())


def _count_texts(vocabulary: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            words, tokens = [], []
            for start, end in text_slices(texts):
                for text in texts[start:end]:
                    own = (text or "").encode("utf-8", "surrogatepass").split()
                    words.append(len(own))
                    tokens.append(sum(map(counter.__getitem__, [b" " + w for w in own])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words and greedy longest-match tokens of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    separated by ASCII white space and carry the space before them, as the
    vocabulary's pieces do.  A null or empty text has no words and no tokens.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _count_texts(vocabulary), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document, by greedy longest match."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
