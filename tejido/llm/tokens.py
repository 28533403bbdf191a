"""Encoding whole texts with a public tokenizer file, one dictionary lookup per word.

The tokenizers in use split at white space and never merge across it, so a text's ids are the ids
of its words in a row.  Words repeat heavily; each process keeps the ids of words it has met and asks
the library only for new ones.  Many new words are known ones with a capital or a full stop, so where the
tokenizer ignores case and parts letters from punctuation, it is asked for the bare word only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_KNOWN_WORDS = 300_000  # words a process meets before it forgets those not met since as many before; bounds its memory
NEW_WORDS = 10_000  # given to the library at once; it needs about a kilobyte for each
SLICE = 4_000_000  # characters encoded at once
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # without the apostrophe, which may belong to letters


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length`` of every run, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def in_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``SLICE`` characters of ``column``, so that a task never holds the ids of more."""
    for batch in batches:
        edges = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE
        bounds = [0, *(np.flatnonzero(np.diff(edges)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)


class WordEncoder:
    """Ids of texts for tokenizers that split at white space, such as ``word_bpe_49k.json``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        special = [(i, t.content) for i, t in self.library.get_added_tokens_decoder().items()]
        self.mark_id, self.mark = special[0]  # parts the words of one call; words that hold it go alone
        self.special = [content.lower() for _, content in special]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        bare, stop, both = (self.library.encode(x, add_special_tokens=False).ids for x in ("casa", ".", "Casa."))
        self.parts_words = bare + stop == both

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if self.mark not in w]
        if plain:
            ids = self.library.encode_batch_fast([self.mark.join(plain)], add_special_tokens=False)[0].ids
            flat = np.array([*ids, self.mark_id], "<u4")
            data, at = flat.tobytes(), 0
            for word, end in zip(plain, (np.flatnonzero(flat == self.mark_id) * 4).tolist(), strict=True):
                self.known[word] = data[at:end]
                at = end + 4
        for word in set(words).difference(plain):
            self.known[word] = np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _pieces(self, words: pa.Array) -> pa.Array:
        """Two pieces per word, whose ids in a row are the word's: the word without capitals, and the punctuation after it."""
        low, cut = words, pc.binary_length(words)
        if self.parts_words:
            low = pc.ascii_lower(words)
            special = reduce(pc.or_, [pc.match_substring(low, s) for s in self.special])
            # letters of other words keep their case: some join an accent after them in one case only
            low = pc.if_else(pc.and_not(pc.string_is_ascii(words), special), low, words)
            bare = pc.ascii_rtrim(low, PUNCTUATION)
            last = pc.utf8_slice_codeunits(bare, -1)
            # from U+0130 on, a small letter may be a letter and a loose accent
            letter = pc.and_(pc.utf8_is_alpha(last), pc.less(last, pa.scalar("\u0130", last.type)))
            cut = pc.if_else(pc.and_not(letter, special), pc.binary_length(bare), cut)
        _, offsets, text = low.buffers()
        starts = np.frombuffer(offsets, np.int64)[low.offset:low.offset + len(low) + 1]
        bounds = np.append(np.stack([starts[:-1], starts[:-1] + cut.to_numpy(zero_copy_only=False)], 1).ravel(), starts[-1:])
        return pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), text)

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row and their number per word."""
        pieces = self._pieces(words).dictionary_encode()
        which, distinct = pieces.indices.to_numpy(), pieces.dictionary.to_pylist()
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        missing = [w for w in distinct if w not in known]
        known.update((w, older[w]) for w in missing if w in older)
        new = [w for w in missing if w not in older]
        for start in range(0, len(new), NEW_WORDS):
            self._learn(new[start:start + NEW_WORDS])
        parts = [known[w] for w in distinct]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        starts = np.cumsum(lengths) - lengths
        return np.frombuffer(b"".join(parts), "<u4")[ragged(starts[which], lengths[which])], lengths[which].reshape(-1, 2).sum(1)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        which = words.indices.to_numpy()
        table, lengths = self._word_ids(words.dictionary)
        starts = np.cumsum(lengths) - lengths
        per_word = lengths[which]
        ids = table[ragged(starts[which], per_word)]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        return ids, np.diff(ends[cuts])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` after each text, and the number of ids per text.  Null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        edges = np.cumsum(pc.utf8_length(texts).to_numpy()) // SLICE
        bounds = [0, *(np.flatnonzero(np.diff(edges)) + 1).tolist(), len(texts)]
        found = [_closed(*self._encode(texts[a:b]), end_id) for a, b in zip(bounds, bounds[1:]) if b > a]
        if not found:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        return np.concatenate([ids for ids, _ in found]), np.concatenate([n for _, n in found])


def _closed(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with ``end_id`` after each text, and the new lengths."""
    out = np.full(len(ids) + len(lengths), end_id, "<u4")
    out[ragged(np.cumsum(lengths + 1) - lengths - 1, lengths)] = ids
    return out, lengths + 1


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process: tasks that run in it one after another share the words it has met."""
    return WordEncoder(path)
