"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clearway.llm.arrays import to_binary_array, flatten_bytes, split_batch_by_size
from clearway.llm.texts import text_or_empty
from clearway.llm.workspace import ship_package

TOKEN_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLICE_BYTES = 8 * 1024**2
WORD_CACHE_SIZE = 1_000_000
STRINGS_PER_CALL = 512

# Possible first bytes of a UTF-8 whitespace character.
WHITE_SPACE_LEAD_BYTES = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``max_length`` tokens.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (packed little-endian uint32). Each input row is a document regardless of its id,
    and a null or empty text yields only ``eos_id``. ``tokenizer_path`` is a ``tokenizers`` file
    on the driver; its contents are broadcast to the executors.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(definition.value)
        for batch in batches:
            for sub_batch in split_batch_by_size(batch, "text", SLICE_BYTES):
                ids, bounds = encoder.encode(sub_batch["text"])
                ids = np.insert(ids, bounds[1:], eos_id)
                bounds = bounds + np.arange(len(bounds))
                yield _split_into_pieces(sub_batch["doc_id"], ids, bounds, max_length)
        # The worker outlives the task and would otherwise retain the memory of its hash tables.
        pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(bounds)
    n_pieces = -(-doc_tokens // max_length)
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
    starts = (
        np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
    ) * max_length
    piece_bounds = np.append(bounds[doc_idx] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": np.diff(piece_bounds),
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary_array(ids, piece_bounds),
        }
    )


class CachingEncoder:
    """Wraps a tokenizer with a per-word cache, producing the same token ids.

    A plain byte-level tokenizer never merges across the space or newline before a word, so texts
    can safely be split there. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, cache_size: int = WORD_CACHE_SIZE):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cached_words = cache_size
        self._added = list(tokenizer.get_added_tokens_decoder().values())
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        if not self._keeps_words_apart():
            return self._encode_whole(texts)
        data, text_bounds = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[: max(0, len(data) - 1)] = (data[:-1] == ord(" ")) | (
            data[:-1] == ord("\n")
        )
        spaces = np.flatnonzero(is_split)
        # Only split at whitespace that is directly followed by a word in the same text.
        non_word_bytes = [
            *WHITE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in self._added),
        ]
        is_split[spaces[np.isin(data[spaces + 1], non_word_bytes)]] = False
        is_split[text_bounds - 1] = False
        is_split[text_bounds] = True
        splits = np.flatnonzero(is_split)
        ids, word_bounds = flatten_bytes(self._look_up(to_binary_array(data, splits)))
        return (
            ids.view(TOKEN_DTYPE),
            word_bounds[np.searchsorted(splits, text_bounds)] // TOKEN_DTYPE.itemsize,
        )

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        consumes_whitespace = (
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in self._added
        )
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(consumes_whitespace)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # When the cache is full, keep the older half: frequent words tend to be seen first.
        is_full = len(self._words) > self._cached_words
        n_cached = self._cached_words // 2 if is_full else len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words[:n_cached], words]
        ).dictionary_encode()
        new_ids = to_binary_array(
            *self._encode_whole(dict_encoded.dictionary[n_cached:])
        )
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays([self._word_ids[:n_cached], new_ids])
        return self._word_ids.take(dict_encoded.indices[n_cached:])

    def _encode_whole(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, TOKEN_DTYPE)], [0]
        for start in range(0, len(strings), STRINGS_PER_CALL):
            raw = (
                strings[start : start + STRINGS_PER_CALL].cast(pa.binary()).to_pylist()
            )
            decoded = [string.decode(errors="replace") for string in raw]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE))
            lengths += map(len, id_lists)
        return np.concatenate(ids), np.cumsum(lengths)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per Python worker, so its word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(Tokenizer.from_str(definition))
