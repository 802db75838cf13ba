"""Tokenize documents with a pretrained tokenizer from the ``tokenizers`` library."""

import itertools
import os
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.batches import (
    arrow_schema,
    to_record_batch,
    cache_per_worker,
    split_batches,
)
from blotter.llm.corpus import null_to_empty

ID_BYTES = 4
# A full word cache uses about 80 MB per Python worker.
WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_ENCODE_BATCH_SIZE = 2048
_ENCODE_BATCH_BYTES = 4 * 1024 * 1024
# Latin-1 letters, optionally followed by ASCII punctuation other than the apostrophe.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a local JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        return list(self._encode_each(texts.to_pylist()))

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield _ids_to_bytes(encoding.ids)


class WordEncoder(Encoder):
    """Caches token ids per distinct word, which is many times faster than encoding full texts.

    The output matches :class:`Encoder` as long as the tokenizer drops whitespace and splits between
    letters and punctuation. The constructor checks this on a sample text and raises on a mismatch.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._known = {}
        self._spelling = {
            code: self._as_the_model_sees(chr(code))
            for code in range(256)
            if _PLAIN_WORD_PATTERN.match(chr(code))
        }
        sample = pa.array([" Two  WORDS,\tthen\n\nÉtés... it's 42 Straßen!? "])
        if self.encode(sample) != Encoder.encode(self, sample):
            raise ValueError("this vocabulary cannot be applied word by word")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = pa.array(self._look_up(words.dictionary.to_pylist()), pa.binary())
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self._known) > WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so evict the newest quarter of the entries.
            self._known = dict(
                itertools.islice(self._known.items(), WORD_CACHE_SIZE * 3 // 4)
            )
        encoded = list(map(self._known.get, words))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(misses, self._encode_new([words[i] for i in misses])):
            encoded[i] = ids
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = ids
        return encoded

    def _encode_new(self, words: list[str]) -> Iterator[bytes]:
        """Encode uncached words. Letters of plain words go directly to the model (3x faster)."""
        matches = zip(words, map(_PLAIN_WORD_PATTERN.fullmatch, words))
        parts = [match.groups() if match else ("", word) for word, match in matches]
        remainders = list({remainder for _, remainder in parts})
        remainder_ids = dict(zip(remainders, self._encode_each(remainders)))
        tokenize = self._tokenizer.model.tokenize
        for letters, remainder in parts:
            tokens = tokenize(letters.translate(self._spelling))
            yield _ids_to_bytes([token.id for token in tokens]) + remainder_ids[
                remainder
            ]

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        if pre_tokenizer:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian, 32 bits each). Set ``by_word`` to use
    :class:`WordEncoder`.

    A null or empty text produces only ``end_id``. Every row is encoded, including duplicates and
    rows with a null id.
    """
    encoder_cls = WordEncoder if by_word else Encoder
    get_encoder = cache_per_worker(
        docs.sparkSession, encoder_cls, load_tokenizer(tokenizer_path)
    )
    schema = arrow_schema(_PIECES_SCHEMA)
    end_bytes = _ids_to_bytes([end_id])

    def chunk_ids(doc_id: int, ids: bytes) -> Iterator[tuple]:
        ids += end_bytes
        for chunk_index, start in enumerate(range(0, len(ids) // ID_BYTES, max_tokens)):
            chunk = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
            yield doc_id, chunk_index, start, len(chunk) // ID_BYTES, chunk

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _ENCODE_BATCH_BYTES):
            rows = map(
                chunk_ids,
                batch["doc_id"].to_pylist(),
                get_encoder().encode(batch["text"]),
            )
            yield to_record_batch(itertools.chain.from_iterable(rows), schema)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(encode_batches, _PIECES_SCHEMA)


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
