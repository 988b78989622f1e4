"""Encode text to SentencePiece token ids and decode them, without a shuffle.

Each task pre-tokenizes its texts into words with their leading spaces, segments each distinct word
once (see `piece_model`) and reassembles the documents from the results. Punctuation that no piece
joins to a word is treated as a separate word, which reduces the number of distinct words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.batches import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slice_by_weight,
    make_text_udf,
)
from claimtide.llm.columns import text_or_empty, expand_struct
from claimtide.llm.piece_model import SPACE_MARKER, PieceModel, Segmenter

_ENCODED_SCHEMA = "struct<n_tokens: long, token_ids: array<int>, lossless: boolean>"
_MAX_CACHE_BYTES = 48 << 20


def encode_texts(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text, adding `token_ids`, `n_tokens` and `lossless` columns to `docs`.

    The ids match SentencePiece's own, without BOS and EOS tokens. `lossless` is a round-trip check
    that fails only if the text contains the whitespace marker U+2581, which decodes to a space.
    Null and empty texts produce no ids, and invalid UTF-8 is treated as U+FFFD. Duplicate rows get
    identical ids, empty input gives empty output, and existing output columns are overwritten.
    """
    # Python workers reuse broadcast values across tasks, so this acts as a per-worker word cache.
    cache = docs.sparkSession.sparkContext.broadcast({})
    encode_udf = make_text_udf(lambda: _Encoder(model, cache.value), _ENCODED_SCHEMA)
    return expand_struct(docs, encode_udf(F.make_valid_utf8(text_or_empty(text_col))))


def decode_ids(
    df: DataFrame,
    model: PieceModel,
    token_ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode `token_ids_col` into `text_col`, overwriting that column if it exists.

    Null and empty arrays decode to an empty string. BOS and EOS tokens, null ids and
    out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            lengths = pc.list_value_length(ids).fill_null(0).to_numpy().astype(np.int64)
            for chunk in slice_by_weight(lengths, SLICE_BYTES):
                texts = _decode_batch(ids[chunk], model).to_pylist()
                yield pa.array(
                    [text.decode(errors="replace") for text in texts], pa.string()
                )

    return df.withColumn(text_col, F.arrow_udf(decode, "string")(F.col(token_ids_col)))


class _Encoder:
    """Encodes batches of texts, storing each word's token ids in a size-bounded `cache`."""

    def __init__(self, model: PieceModel, cache: dict[str, pa.Array]) -> None:
        self._model = model
        self._segmenter = Segmenter(model)
        self._memory = cache
        cache.setdefault("words", pa.array([], pa.large_string()))
        cache.setdefault("ids", pa.array([], pa.list_(pa.int32())))
        # Lookup table of safe split points: byte pairs never adjacent within a piece or character.
        self._parts = np.ones((256, 256), bool)
        self._parts[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in model.surfaces for pair in zip(piece, piece[1:])
        }:
            self._parts[pair] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._marked_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )
        lossless = pc.equal(_decode_batch(ids, self._model), texts.cast(pa.binary()))
        columns = [pc.list_value_length(ids).cast(pa.int64()), ids, lossless]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "token_ids", "lossless"]
        )

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading spaces, and the index of each text's first word."""
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        if self._model.marks_first_word:
            prefixes = pc.if_else(pc.equal(normalized, ""), "", " ")
            normalized = pc.binary_join_element_wise(prefixes, normalized, "")
        data, offsets = get_bytes_and_offsets(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        return words, starts.searchsorted(offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cached_words = self._memory["words"]
        ids = self._memory["ids"]
        # This argument order builds the hash table on the batch rather than on the cache.
        batch_indices = (
            pc.index_in(cached_words, words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(cached_words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))

        new_words = words.take(misses)
        new_ids = self._segmenter.segment(new_words.to_numpy(zero_copy_only=False))
        ids = pa.concat_arrays([ids, pa.array(new_ids, ids.type)])
        if cached_words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._memory.update(
                words=pa.concat_arrays([cached_words, new_words]), ids=ids
            )
        return ids.take(cache_indices[:-1])


def _decode_batch(ids: pa.Array, model: PieceModel) -> pa.Array:
    surfaces = pa.array([*model.surfaces, b""], pa.binary())
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    safe_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, len(model.surfaces)
    )
    offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    pieces = surfaces.take(safe_ids)
    data, starts = get_bytes_and_offsets(pieces)
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    texts = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
    if not model.marks_first_word:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )
