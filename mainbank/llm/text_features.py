"""Feature hashing for text: words, word prefixes and suffixes, and binned text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mainbank.llm.blocks import TextBlock
from mainbank.llm.ordinal import SparseRows
from mainbank.llm.text_stats import compute_block_statistics
from mainbank.llm.vectors import factorize, mix_hashes

# (numerator, denominator) pairs of statistics. Each ratio is discretized into bins of width 0.1, one feature per bin.
_RATIOS = (
    ("n_repeat_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_plain_words", "n_words"),
    ("n_stop_words", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_capitals", "n_letters"),
    ("n_letters", "word_chars"),
    ("n_dup_lines", "n_lines"),
)
_BAND_FEATURE_VALUE = 0.2
_PUNCTUATION = ".,;:!?\"'()"


def build_hashed_features(block: TextBlock, width: int) -> SparseRows:
    """Build one sparse row of ``width`` features per text. Word features are the square root of relative term frequency."""
    words = block.words()
    word_ids, vocabulary = factorize(words.values())
    feature_indices = np.array(
        [
            _hash_to_feature_indices(forms, seed, width)[word_ids]
            for seed, forms in enumerate(_get_word_forms(vocabulary))
        ]
    )
    flat_indices, counts = np.unique(
        words.owners() * width + feature_indices, return_counts=True
    )
    values = np.sqrt(counts / words.counts()[flat_indices // width])

    stats = compute_block_statistics(block)
    ratios = np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator in _RATIOS
        ]
    )
    bin_ids = np.minimum(10 * ratios, 10).astype(np.uint64) + 11 * np.arange(
        1, len(_RATIOS) + 1, dtype=np.uint64
    )
    row_ends = np.searchsorted(flat_indices, width * np.arange(1, len(block) + 1))
    insert_indices = np.repeat(row_ends, len(_RATIOS))
    return SparseRows(
        np.insert(
            flat_indices % width, insert_indices, mix_hashes(bin_ids.ravel()) % width
        ).astype(np.int32),
        np.insert(values, insert_indices, _BAND_FEATURE_VALUE).astype(np.float32),
        np.append(0, row_ends) + len(_RATIOS) * np.arange(len(block) + 1),
    )


def _get_word_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each word lowercased and trimmed of punctuation, that form's 6-byte prefix, and the raw 3-byte suffix."""
    normalized = pc.ascii_trim(
        pc.ascii_lower(vocabulary.view(pa.large_string())), _PUNCTUATION
    ).view(pa.large_binary())
    return [
        normalized,
        pc.binary_slice(normalized, 0, 6),
        pc.binary_slice(vocabulary, -3, 2**31 - 1),
    ]


def _hash_to_feature_indices(forms: pa.Array, seed: int, width: int) -> np.ndarray:
    codes, distinct_forms = factorize(forms)
    hashes = [
        xxhash.xxh32_intdigest(form, seed)
        for form in distinct_forms.to_numpy(zero_copy_only=False)
    ]
    return (np.array(hashes, np.int64) % width)[codes]
