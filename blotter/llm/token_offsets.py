"""Encodes text into token ids and their code point offsets in a single pass.

A vocabulary is either a ``tokenizers`` JSON file or a ``.tiktoken`` file of byte-level BPE ranks.
Both formats produce the same tokens for a given vocabulary, but the latter is several times faster.
"""

import base64
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken

from blotter.llm.tokenizing import load_tokenizer

END_OF_TEXT = "<|endoftext|>"
# GPT-2's pre-tokenization pattern. Whitespace is matched in chunks of at most 65,536 characters,
# because a lookahead over a much longer run overflows the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""


class Tokens(NamedTuple):
    """Token ids and their spans. A token containing part of a character spans the whole character."""

    ids: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class JsonVocabulary:
    """A vocabulary backed by the ``tokenizers`` library, which tracks offsets during encoding."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        # A post-processor would trim whitespace from the offsets.
        self._tokenizer.post_processor = None

    def special_tokens(self) -> list[str]:
        """Return the special tokens, each of which always encodes to a single id."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return [token.content for token in added_tokens if token.special]

    def prepared(self, control_tokens: Sequence[str]) -> "JsonVocabulary":
        """Register ``control_tokens`` as extra special tokens and return ``self``, ready to encode."""
        self._tokenizer.add_special_tokens(list(control_tokens))
        return self

    def encode(self, text: str) -> Tokens:
        """Encode the full text into token ids and offsets."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, stops = np.array(encoding.offsets, np.int32).reshape(-1, 2).T.copy()
        return Tokens(np.array(encoding.ids, np.int32), starts, stops)


class RankVocabulary:
    """A byte-level BPE vocabulary. Tokens are contiguous, so offsets follow from their byte lengths.

    Rank files have no pre-tokenization pattern, so pass ``split_pattern`` if it is not GPT-2's.
    """

    def __init__(self, path: str, split_pattern: str = SPLIT_PATTERN):
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._split_pattern = split_pattern
        self._encoding = self._token_bytes = None

    def special_tokens(self) -> list[str]:
        """Return the special tokens, each of which always encodes to a single id."""
        return [END_OF_TEXT]

    def prepared(self, control_tokens: Sequence[str]) -> "RankVocabulary":
        """Register ``control_tokens`` as extra special tokens and return ``self``, ready to encode."""
        names = dict.fromkeys([*self.special_tokens(), *control_tokens])
        special_ids = {
            name: rank for rank, name in enumerate(names, max(self._ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=self._split_pattern,
            mergeable_ranks=self._ranks,
            special_tokens=special_ids,
        )
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int32)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))
        self._token_bytes[list(special_ids.values())] = [
            len(name.encode()) for name in special_ids
        ]
        return self

    def encode(self, text: str) -> Tokens:
        """Encode the full text into token ids and offsets."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        byte_lengths = self._token_bytes[ids]
        stops = byte_lengths.cumsum(dtype=np.int32)
        if text.isascii():
            return Tokens(ids, stops - byte_lengths, stops)
        is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        char_counts = is_char_start.cumsum(dtype=np.int32)
        return Tokens(
            ids, char_counts[stops - byte_lengths] - 1, char_counts[stops - 1]
        )


Vocabulary = JsonVocabulary | RankVocabulary


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a local file, inferring the format from its extension."""
    return RankVocabulary(path) if path.endswith(".tiktoken") else JsonVocabulary(path)
