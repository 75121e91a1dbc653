"""Token ids of whole texts by the tokenizers library, each distinct word encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

#: Words kept of late, and as many of before.
_CACHED_WORDS = 800_000
#: Words encoded in one string.
_JOINED = 500
#: Stand-ins for marks cut off the words before them, so that fewer distinct words are left.
_MARKS = {"\x01": ",", "\x02": "."}
#: A mark that may belong to a longer run of punctuation, or a stand-in in the text itself.
_KEEP_MARKS = re.compile(r"[.,\x01\x02](?:(?<=[\W_][.,]) |(?<=[\x01\x02]))")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    Works for vocabularies whose pre-tokenizer always splits before a single
    space or line feed between two other characters, as byte-level BPE and
    vocabularies that drop white space do.  A text is cut there, and the ids of
    each piece are kept for its next use.  Texts with longer runs of white space,
    where a cut could change the ids, are encoded in one go, and so are those that
    hold the string of a special token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        # Strings of special tokens get their ids, as by the library itself.
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._first_signs = {content[0] for content in added}
        self._special = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.I)
        self._line_feed = len(self._encode_all(["\n"])[0])
        # By word, led by a line feed if one stands before it, else by a space; False: not to be cut out.
        self._marks: dict[str, bytes | bool] = dict(zip(_MARKS, self._encode_all(list(_MARKS.values()))))
        self._ids = dict(self._marks)
        self._older: dict[str, bytes | bool] = {}

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = []
        for word in words:
            body = word[1:] if word[:1] == "\n" else word
            if body and body == body.strip() and body[0].isprintable() and body[-1].isprintable():
                plain.append(word)
            else:
                self._ids[word] = False
        groups = [plain[i : i + _JOINED] for i in range(0, len(plain), _JOINED)]
        joined = [[w if w[0] == "\n" else " " + w for w in group] for group in groups]
        encoded = self._tokenizer.encode_batch(["".join(pieces) for pieces in joined], add_special_tokens=False)
        for group, pieces, encoding in zip(groups, joined, encoded):
            ids = np.array(encoding.ids, "<u4").tobytes()
            starts = np.array([start for start, _ in encoding.offsets])
            cuts = (4 * np.searchsorted(starts, np.cumsum([0, *map(len, pieces)]))).tolist()
            self._ids.update((word, ids[a:b]) for word, a, b in zip(group, cuts, cuts[1:]))

    def _find(self, words: set[str]) -> None:
        """Have the ids of all these words at hand."""
        new = words.difference(self._ids)
        if len(self._ids) + len(new) > _CACHED_WORDS:
            self._ids, self._older = dict(self._marks), self._ids
            new = words.difference(self._ids)
        older = {w: ids for w in new if (ids := self._older.get(w)) is not None}
        self._ids.update(older)
        self._learn([w for w in new if w not in older])

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text (null: none)."""
        rows = []
        for text in texts:
            line = "\n" + text.replace("\n", " \n") if text else ""
            if any(c in line for c in self._first_signs) and self._special.search(line):
                line = " "  # encoded in one go
            elif not _KEEP_MARKS.search(line):
                line = line.replace(", ", " \x01 ").replace(". ", " \x02 ")
            elif "\x01" in line or "\x02" in line:
                line = " "
            rows.append(line.split(" ") if line else [])
        self._find(set().union(*rows))
        out: list[bytes] = []
        for text, words in zip(texts, rows):
            try:
                out.append(b"".join(map(self._ids.__getitem__, words))[self._line_feed if words else 0 :])
            except TypeError:  # holds False: a word not to be cut out
                out += self._encode_all([text])
        return out


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """The process-wide encoder of a vocabulary file."""
    return WordEncoder(path)
