"""Token ids of whole texts, many texts at a time.

A byte-level BPE tokenizer never lets a token cross the point before a blank that
starts a new word.  Texts are therefore cut at blanks, each distinct word is
tokenized once and kept, and the ids of a text are put together from its words.
Ids are the same as those of the tokenizer run over the whole text; the few texts
with runs of white space, where a token may span several blanks, or with the name of a
special token are given to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A blank between white space, or at the end after white space: there the
# tokenizer joins blanks, so the text must not be cut.
_JOINED_BLANKS = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)"


def read_tokenizer_file(path: str) -> str:
    """The tokenizer's definition, read where the job is planned, so that tasks
    need no file of their own (a few megabytes at most)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s+n]`` for every (s, n), one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[np.arange(total) + shift]


# How byte-level BPE cuts a text before merging bytes.
_PRETOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _word_encoder(definition: str):
    """A quicker encoder for single words with the same ids, or None for a tokenizer that is not
    plain byte-level BPE whose merges are numbered in order."""
    spec = json.loads(definition)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model["type"] == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True)
             and not before.get("add_prefix_space") and not spec.get("normalizer")
             and not model.get("dropout") and not model.get("ignore_merges"))
    if not plain:
        return None
    vocab = dict(model["vocab"])
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [vocab[a + b] for a, b in merges]
    if merged != sorted(merged) or len(merged) != len(set(merged)):
        return None
    # Bytes that print stand for themselves, the others for characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printed]
    to_byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
    for token in spec.get("added_tokens", []):
        vocab.pop(token["content"], None)
    import tiktoken

    return tiktoken.Encoding("words", pat_str=_PRETOKENS, special_tokens={}, mergeable_ranks={
        bytes(to_byte[c] for c in token): rank for token, rank in vocab.items()}).encode_ordinary


class TextTokenizer:
    """Tokenizes Arrow arrays of texts; keeps up to ``max_words`` distinct words."""

    def __init__(self, definition: str, max_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # Texts that name a special token are given to the tokenizer whole.
        names = [re.escape(t["content"]) for t in json.loads(definition).get("added_tokens") or []]
        self._uncut = "|".join([_JOINED_BLANKS, *names])
        self._encode_word = _word_encoder(definition)
        self._max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, one after the other, and how many each has."""
        if not texts:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        found = self._tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        return ids, np.bincount(np.array(found.word_ids, np.int64), minlength=len(texts))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._encode_word is None:
            return self._encode(words)
        found = list(map(self._encode_word, words))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _learn(self, words: list[str]) -> np.ndarray:
        """Places of the words among the kept ones; unknown ones are tokenized."""
        if len(self._index) > self._max_words:
            self._forget()
        index = self._index
        new = [w for w in words if w not in index]
        if new:
            ids, lengths = self._encode_words([" " + w for w in new])
            first = len(self._ids)
            index.update(zip(new, range(len(index), len(index) + len(new))))
            self._starts = np.concatenate([self._starts, first + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, ids])
        return np.fromiter(map(index.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each text has.  A null text
        has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        n = len(texts)
        whole = pc.match_substring_regex(texts, self._uncut).to_numpy(zero_copy_only=False)
        cut = pc.if_else(pa.array(whole), "", texts)
        parts = pc.split_pattern(cut, " ")
        bounds = parts.offsets.to_numpy()
        bounds = bounds - bounds[0]
        coded = parts.flatten().dictionary_encode()
        places = self._learn(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        starts, lengths = self._starts[places], self._lengths[places]
        # The first word has no blank before it; whole texts stand in its place.
        first = parts.flatten().take(pa.array(bounds[:-1]))
        head_ids, head_lengths = self._encode(pc.if_else(pa.array(whole), texts, first).to_pylist())
        lengths[bounds[:-1]] = head_lengths
        starts[bounds[:-1]] = len(self._ids) + np.cumsum(head_lengths) - head_lengths
        ids = take_ranges(np.concatenate([self._ids, head_ids]), starts, lengths)
        sizes = np.add.reduceat(lengths, bounds[:-1]) if n else np.empty(0, np.int64)
        return ids, sizes


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> TextTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with the words it knows."""
    return TextTokenizer(definition)
