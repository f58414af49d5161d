"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm.texts import each, coalesce_batches, sanitised_text

ID_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CHUNK_ARROW_TYPES = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
_ENCODE_BATCH_SIZE = 512
_SPACING_PROBE = " One two,  three\tfour.\r\nFive's 56 ( six )\x0b\x0cseven "
# A rare single-token word that marks word boundaries when words are joined and encoded together.
_SENTINEL = "\x01"


class Encoder:
    """Encodes texts as packed token ids that exactly match the tokenizer's output.

    Many tokenizers discard whitespace and never merge across it. For those, each distinct word in
    a batch is encoded once and then looked up, which is several times faster. If the tokenizer is
    also case-insensitive and splits off punctuation, "Word," reuses the encoding of "word".
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        self._by_word = (
            per_word_ids == list(self._ids(_SPACING_PROBE))
            and len(self._ids(_SENTINEL)) == 1
        )
        normalised = " ".join(each(_normalise_words(pa.array(_SPACING_PROBE.split()))))
        self._may_simplify = per_word_ids == list(self._ids(normalised))

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
        if not self._by_word:
            return (self._ids(text).tobytes() for text in each(texts))
        return (
            ids
            for batch in _encode_by_word_lookup(texts, self._encode_spellings)
            for ids in each(batch)
        )

    def _encode_spellings(self, words: pa.Array) -> Iterator[pa.Array]:
        def encode_batches(vocabulary: pa.Array) -> Iterator[pa.Array]:
            starts = range(0, len(vocabulary), _ENCODE_BATCH_SIZE)
            return (
                self._encode_words(vocabulary[start : start + _ENCODE_BATCH_SIZE])
                for start in starts
            )

        return (
            _encode_by_word_lookup(_normalise_words(words), encode_batches)
            if self._may_simplify
            else encode_batches(words)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = pa.ListArray.from_arrays([0, len(words)], words)
        ids = self._ids(f"{pc.binary_join(word_list, f' {_SENTINEL} ')[0]} {_SENTINEL}")
        sentinel_indices = np.flatnonzero(ids == ids[-1])
        if len(sentinel_indices) > len(words):
            return pa.array([self._ids(word).tobytes() for word in each(words)])
        end_offsets = (
            sentinel_indices - np.arange(len(sentinel_indices))
        ) * ID_TYPE.itemsize
        buffers = np.append(0, end_offsets).astype(np.int32), np.delete(
            ids, sentinel_indices
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, chunk_size: int, eos_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id`` and split every ``chunk_size`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Null or empty text produces only
    ``eos_id``. Null and duplicate ``doc_id`` values get no special handling, and other columns are
    ignored. The tokenizer file is only required on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def split_into_chunks(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for chunk_index, start in enumerate(
            range(0, len(ids) // bytes_per_id, chunk_size)
        ):
            chunk = ids[start * bytes_per_id : (start + chunk_size) * bytes_per_id]
            yield doc_id, chunk_index, start, len(chunk) // bytes_per_id, chunk

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in coalesce_batches(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            encoded = zip(each(batch["doc_id"]), encoder.encode(batch["text"]))
            chunks = (
                chunk
                for doc_id, ids in encoded
                for chunk in split_into_chunks(doc_id, ids + eos_bytes)
            )
            for chunk_batch in batched(chunks, _ENCODE_BATCH_SIZE):
                columns = list(map(pa.array, zip(*chunk_batch), _CHUNK_ARROW_TYPES))
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )
        # The Python worker is reused by later tasks, which do not need this much memory.
        pa.default_memory_pool().release_unused()

    sanitised_docs = docs.select(
        F.col("doc_id").cast("long"), sanitised_text().alias("text")
    )
    return sanitised_docs.mapInArrow(tokenize, _CHUNK_SCHEMA)


def _encode_by_word_lookup(
    texts: pa.Array | pa.ChunkedArray, encode: Callable[[pa.Array], Iterator[pa.Array]]
) -> Iterator[pa.Array]:
    """Yield the token ids of the texts in batches, encoding each distinct word only once."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    all_offsets, all_words = zip(*map(_dictionary_encode_words, chunks))
    vocabulary = pa.concat_arrays(
        [words.dictionary for words in all_words]
    ).dictionary_encode()
    encoded_vocabulary = pa.chunked_array(
        encode(vocabulary.dictionary), pa.binary()
    ).combine_chunks()
    indices = vocabulary.indices
    for offsets, words in zip(all_offsets, all_words):
        ids = encoded_vocabulary.take(indices[: len(words.dictionary)])
        indices = indices[len(words.dictionary) :]
        for start in range(0, len(offsets) - 1, _ENCODE_BATCH_SIZE):
            batch_offsets = offsets[start : start + _ENCODE_BATCH_SIZE + 1]
            encoded_words = ids.take(
                words.indices[batch_offsets[0] : batch_offsets[-1]]
            )
            yield pc.binary_join(
                pa.ListArray.from_arrays(
                    batch_offsets - batch_offsets[0], encoded_words
                ),
                b"",
            )


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the word offset of each text and the flattened, dictionary-encoded words."""
    words = pc.ascii_split_whitespace(texts)
    return np.array(words.offsets), words.flatten().dictionary_encode()


def _normalise_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase alphabetic words and insert a space between a-z and a trailing "," or "."."""
    is_alpha = pc.utf8_is_alpha(pc.ascii_rtrim(words, ".,"))
    normalised = pc.replace_substring_regex(
        pc.ascii_lower(words), r"([a-z])([.,])$", r"\1 \2"
    )
    return pc.if_else(is_alpha, normalised, words)
