"""Byte-level BPE encoding and decoding of DataFrames. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from mainbank.llm.blocks import TextBlock, limit_arrow_batch_size, make_text_udf
from mainbank.llm.documents import text_or_empty
from mainbank.llm.pretokenizer import Pretokenizer
from mainbank.llm.vectors import (
    to_binary_array,
    sizes_to_offsets,
    factorize,
    to_list_array,
    to_struct_array,
)
from mainbank.llm.vocabulary import Vocabulary

CACHE_BYTES = 48 << 20
_ENCODED_FIELDS = {"token_ids": "array<int>", "token_offsets": "array<int>"}


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting UTF-8 byte offset of each token in its text.

    Special tokens are neither added nor recognized. Each task caches encoded pre-tokens up to about ``cache_bytes``;
    the cache size does not affect the result.

    Null or empty texts have no tokens, and invalid UTF-8 is replaced with U+FFFD. Texts are never truncated. Each row
    is encoded independently, regardless of its id. Input columns are preserved unless an output column has the same
    name. Empty input produces empty output.
    """
    return _with_fields(
        docs, Encoder(vocabulary, Pretokenizer.build(), cache_bytes), _ENCODED_FIELDS
    )


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column.

    The column is binary because a token slice may end in the middle of a character. Null ids produce no bytes, and an
    out-of-vocabulary id makes ``decoded`` null. Input columns are preserved unless they are named ``decoded``.
    """
    limit_arrow_batch_size(df.sparkSession)
    tokens = vocabulary.tokens

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, tokens)

    return df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents``, using one Python worker per task instead of two.

    Also adds ``packed_ids``: the ids as little-endian unsigned 32-bit integers, the format that trainers read.
    """
    encoder = Encoder(vocabulary, Pretokenizer.build(), cache_bytes)

    def round_trip(block: TextBlock) -> pa.Array:
        ids, offsets = encoder(block).flatten()
        packed = to_binary_array(
            ids.flatten().to_numpy().astype("<u4"),
            4 * sizes_to_offsets(ids.value_lengths()),
        )
        decoded = _decode_token_ids(ids, vocabulary.tokens)
        return to_struct_array(
            token_ids=ids,
            token_offsets=offsets,
            packed_ids=packed.cast(pa.binary()),
            decoded=decoded,
        )

    return _with_fields(
        docs,
        round_trip,
        _ENCODED_FIELDS | {"packed_ids": "binary", "decoded": "binary"},
    )


class Encoder:
    """BPE encoder for text blocks. Caches merge results per pre-token and clears the cache when it is full."""

    _ENTRY_OVERHEAD = 120

    def __init__(
        self, vocabulary: Vocabulary, pretokenizer: Pretokenizer, cache_bytes: int
    ) -> None:
        self._vocabulary = vocabulary
        self._pretokenizer = pretokenizer
        self._cache_bytes = cache_bytes
        self._token_sizes = pc.binary_length(vocabulary.tokens).fill_null(0).to_numpy()
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def __call__(self, block: TextBlock) -> pa.Array:
        pretokens = self._pretokenizer.pieces(block)
        codes, uniques = factorize(pretokens.values())
        packed = TextBlock.of(
            self._packed_ids(uniques.to_numpy(zero_copy_only=False).tolist()).take(
                codes
            )
        )
        ids = packed.data.view("<i4")
        bounds = packed.bounds[pretokens.bounds] // 4
        offsets = sizes_to_offsets(self._token_sizes[ids])[:-1] - np.repeat(
            block.bounds[:-1], np.diff(bounds)
        )
        return to_struct_array(
            token_ids=to_list_array(ids, bounds),
            token_offsets=to_list_array(offsets.astype("<i4"), bounds),
        )

    def _packed_ids(self, pretokens: list[bytes]) -> pa.Array:
        if self._cached_bytes > self._cache_bytes:
            self._cache, self._cached_bytes = {}, 0
        cache = self._cache
        merged = dict(
            self._vocabulary.merge(
                [pretoken for pretoken in pretokens if pretoken not in cache]
            )
        )
        cache.update(merged)
        self._cached_bytes += sum(
            map(len, [*merged, *merged.values()])
        ) + self._ENTRY_OVERHEAD * len(merged)
        return pa.array([cache[pretoken] for pretoken in pretokens], pa.large_binary())


def _with_fields(
    docs: DataFrame,
    block_fn: Callable[[TextBlock], pa.Array],
    fields: Mapping[str, str],
) -> DataFrame:
    """Apply ``block_fn`` to the texts and add the ``fields`` of the resulting struct to ``docs`` as columns."""
    limit_arrow_batch_size(docs.sparkSession)
    schema = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"
    encoded = docs.withColumn(
        "token_ids", make_text_udf(block_fn, schema)(make_valid_utf8(text_or_empty()))
    )
    return encoded.withColumns({name: col("token_ids")[name] for name in fields})


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_range, ids, None))
    token_block = TextBlock.of(token_bytes.fill_null(b""))
    row_offsets = sizes_to_offsets(counts)
    unknown_positions = np.flatnonzero(pc.and_(token_bytes.is_null(), ids.is_valid()))
    texts = to_binary_array(token_block.data, token_block.bounds[row_offsets]).cast(
        pa.binary()
    )
    return pc.if_else(
        np.diff(np.searchsorted(unknown_positions, row_offsets)) == 0, texts, None
    )
