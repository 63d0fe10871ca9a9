"""Token ids of many texts, with each distinct word encoded once per worker.

Byte-level vocabularies split text before the white space that precedes a word,
so the ids of a text are those of its words one after the other.  Most words
repeat; an encoder keeps the ids of the words it has met and only hands new ones
to the tokenizers library, joined into long texts.  Texts where the split is not
certain, and vocabularies of another kind, are encoded whole.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

from .arrays import BYTE_CODES, Spans, ragged, text_slices

KNOWN_WORDS = 400_000  # only saves work: beyond it an encoder starts anew
_JOIN = 20_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LEADS = np.zeros(256, bool)  # first bytes of Unicode white space, and control characters near it
_LEADS[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _other_space(text: np.ndarray) -> np.ndarray:
    """Positions of white space outside ASCII, and of control characters that some libraries count as such."""
    at = np.flatnonzero(_LEADS[text])
    one, two = text[np.minimum(at + 1, len(text) - 1)], text[np.minimum(at + 2, len(text) - 1)]
    lead = text[at]
    wide = ((lead == 0xE1) & (one == 0x9A)) | ((lead == 0xE3) & (one == 0x80) & (two == 0x80)) | (
        (lead == 0xE2) & ((one == 0x81) & (two == 0x9F) | (one == 0x80) & ((two <= 0x8A) | np.isin(two, (0xA8, 0xA9, 0xAF)))))
    return at[(lead < 0x20) | ((lead == 0xC2) & ((one == 0x85) | (one == 0xA0))) | wide]


class Encoder:
    """Encodes Arrow text columns with one tokenizer file."""

    _made: dict[str, Encoder] = {}

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The worker's encoder for a tokenizer definition (the text of its file)."""
        if definition not in cls._made:
            cls._made = {definition: cls(definition)}
        return cls._made[definition]

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (parts.get("normalizer") is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space", True)
                        and parts.get("truncation") is None and parts.get("padding") is None)
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.token_bytes = np.zeros(self.size, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begin = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.pool = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, text: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode new words; each begins with white space and is followed by another such word."""
        if len(self.keys) + len(keys) > KNOWN_WORDS:
            self._forget()
        blank = _SPACE[text[end - 1]]  # white space at the end of a text stands alone
        order = np.append(np.flatnonzero(~blank), np.flatnonzero(blank))
        start, end, plain = start[order], end[order], int((~blank).sum())
        batches, counts, ids = [], [], []
        for i in range(0, plain, _JOIN):
            a, b = start[i:min(i + _JOIN, plain)], end[i:min(i + _JOIN, plain)]
            batches.append((text[ragged(a, b - a)].tobytes().decode(), np.cumsum(b - a)))
        for found, (_, until) in zip(self._plain([x for x, _ in batches]), batches):
            last = np.searchsorted(np.cumsum(self.token_bytes[found]), until) + 1
            counts.append(np.diff(last, prepend=0))
            ids.append(found)
        for found in self._plain([text[a:b].tobytes().decode() for a, b in zip(start[plain:], end[plain:])]):
            counts.append(np.array([len(found)]))
            ids.append(found)
        count = np.concatenate(counts)
        self.keys = np.concatenate([self.keys, keys[order]])
        self.begin = np.concatenate([self.begin, len(self.pool) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.pool = np.concatenate([self.pool, *ids])
        sort = np.argsort(self.keys, kind="stable")
        self.keys, self.begin, self.count = self.keys[sort], self.begin[sort], self.count[sort]

    def _slice(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and the number of each text's ids."""
        documents = len(offsets) - 1
        whole = np.full(documents, not self.by_word)
        if self.by_word and len(text):
            filled = np.flatnonzero(np.diff(offsets))
            whole[filled] = _SPACE[text[offsets[filled]]]
            whole[np.searchsorted(offsets, _other_space(text), "right") - 1] = True
        # A line break before each text makes its first word like any other; its token is dropped again.
        text_ = np.insert(text, offsets[:-1], 10)
        first = offsets + np.arange(documents + 1)
        space = _SPACE[text_]
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[first[:-1]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(text_))
        owner = np.searchsorted(first, start, "right") - 1
        use = ~whole[owner]
        start, end, owner = start[use], end[use], owner[use]
        key, sample, kind = np.unique(Spans(BYTE_CODES[text_]).of(start, end), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, key), max(len(self.keys) - 1, 0))
        new = self.keys[at] != key if len(self.keys) else np.ones(len(key), bool)
        if len(self.keys) + new.sum() > KNOWN_WORDS:
            new[:] = True
        if new.any():
            self._learn(text_, key[new], start[sample[new]], end[sample[new]])
            at = np.searchsorted(self.keys, key)
        begin, count = self.begin[at][kind], self.count[at][kind]
        head = np.append(True, owner[1:] != owner[:-1])[:len(owner)]
        begin, count = begin + head, count - head
        totals = np.bincount(owner, count, documents).astype(np.int64)
        ids = self.pool[ragged(begin, count)]
        if whole.any():
            rows = np.flatnonzero(whole)
            found = self._plain([text[offsets[i]:offsets[i + 1]].tobytes().decode() for i in rows])
            ids = np.insert(ids, np.repeat(np.cumsum(totals)[rows], [len(x) for x in found]), np.concatenate(found))
            totals[rows] = [len(x) for x in found]
        return ids, totals

    def encode(self, column: pa.ChunkedArray | pa.Array, end_id: int | None = None):
        """(first row, ids, offsets of each text's ids) of slices of a text column; null texts are empty.

        ``end_id`` is appended to every text.
        """
        for first, text, offsets in text_slices(column):
            ids, count = self._slice(text, offsets)
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(count), end_id)
                count = count + 1
            yield first, ids, np.append(0, np.cumsum(count))


def tokenizer_definition(path: str) -> str:
    """The text of a tokenizer file, read where the job is planned and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
