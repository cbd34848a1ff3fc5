"""Encoding texts with public vocabulary files, many texts at a time."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: The split pattern that belongs to byte-level rank files.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words a task remembers before it starts again with an empty memory.
REMEMBERED_WORDS = 1_000_000
#: A run of this many characters without white space, or of white space alone, is left to the
#: tokenizer made for such runs. The separators \x1c to \x1f are white space to Python only.
LONG_RUN = re.compile(r"[\S\x1c-\x1f]{20000}|\s{20000}")
#: Commas and full stops between a letter and a space are a word of their own to any tokenizer
#: that splits letters from marks. Setting them apart leaves fewer distinct words.
MARKS_AFTER_WORD = {"pattern": r"(\pL)([.,]+)( |$)", "replacement": r"\1 \2\3"}


def vocabulary_path(file: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a .json file; the names of its special tokens are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases them and drops white space.

    Such a tokenizer treats each word by itself, so each distinct word is encoded once and
    remembered, and texts are put together from the words' ids.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each text."""
        plain = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\n", " ")
        words = pc.split_pattern(pc.replace_substring_regex(plain, **MARKS_AFTER_WORD), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = [word for word in distinct if word not in self.known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, self.dtype).tobytes()
        found = [self.known[word] for word in distinct]
        ids = np.frombuffer(b"".join(found), self.dtype)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        starts, code = np.cumsum(lengths) - lengths, coded.indices.to_numpy()
        n_ids = lengths[code]
        ends = np.cumsum(np.r_[0, n_ids])
        at = np.repeat(starts[code] - ends[:-1], n_ids) + np.arange(ends[-1])
        bounds = ends[np.cumsum(np.r_[0, pc.list_value_length(words).to_numpy()])]
        return ids[at], np.diff(bounds)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder, so that tasks that follow each other share the words they know."""
    return WordEncoder(path)


class RankEncoder:
    """Encodes texts with a byte-level vocabulary given as ranks; the ids equal the ranks."""

    def __init__(self, ranks_path: str, tokenizer_path: str):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer_path = tokenizer_path

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 20_000 and LONG_RUN.search(text):
            return np.array(load_tokenizer(self.tokenizer_path).encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.encoding.encode_ordinary(text), np.uint32)
