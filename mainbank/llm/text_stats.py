"""Exact word, character, line and repetition counts used to assess text quality."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from mainbank.llm.blocks import ByteRanges, TextBlock, make_text_udf
from mainbank.llm.vectors import (
    factorize,
    is_first_occurrence,
    is_repeated,
    to_struct_array,
)

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 3-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end a sentence",
    "n_letters": "ASCII letters and code points beyond ASCII",
    "n_capitals": "characters A to Z",
    "n_exclamations": "exclamation marks",
    "n_plain_words": "words of small letters, but for a first capital and a last punctuation mark",
    "n_stop_words": "common function words",
}
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was with as on be at by this are from",
    "de": "der die und in den von zu das mit ist im für auf nicht ein eine als auch dem sich",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur ne",
}


def text_statistics(text: Column) -> Column:
    """Return a struct column of all ``STATISTICS`` for a non-null text column."""
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    return make_text_udf(
        lambda block: to_struct_array(**compute_block_statistics(block)),
        f"struct<{fields}>",
    )(text)


def compute_block_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute all ``STATISTICS`` for each text in a block."""
    words = block.words()
    text_indices = words.owners()
    word_ids, vocabulary = factorize(words.values())
    stats = {
        "n_words": words.counts(),
        "n_repeat_words": np.bincount(
            text_indices[_in_repeated_ngram(text_indices, word_ids)],
            minlength=len(block),
        ),
        **_compute_line_stats(block, words),
        **{
            name: np.bincount(text_indices, per_word[word_ids], len(block))
            for name, per_word in _compute_word_stats(vocabulary).items()
        },
    }
    return {name: stats[name].astype(np.int64) for name in STATISTICS}


def _compute_word_stats(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Compute each distinct word's contribution to the statistics that are summed over words."""
    words = TextBlock.of(vocabulary)
    is_continuation = words.between("\x80", "\xbf")
    is_upper = words.between("A", "Z")
    is_lower = words.between("a", "z") | words.between("\x80", "\xff")
    is_non_plain = ~is_lower
    first_indices = words.bounds[:-1]
    last_indices = words.bounds[1:] - 1
    is_non_plain[last_indices] &= ~_matches_any_char(words.data[last_indices], ".,;:?!")
    is_non_plain[first_indices] = ~(is_lower | is_upper)[first_indices]
    stop_words = pa.array(
        " ".join(STOP_WORDS.values()).encode().split(), pa.large_binary()
    )
    return {
        "word_chars": words.count(~is_continuation),
        "n_symbols": words.count(_matches_any_char(words.data, SYMBOLS)),
        "n_letters": words.count((is_lower | is_upper) & ~is_continuation),
        "n_capitals": words.count(is_upper),
        "n_exclamations": words.count(words.data == ord("!")),
        "n_plain_words": words.count(is_non_plain) == 0,
        "n_stop_words": pc.is_in(vocabulary, stop_words).to_numpy(zero_copy_only=False),
    }


def _compute_line_stats(block: TextBlock, words: ByteRanges) -> dict[str, np.ndarray]:
    lines = block.runs(block.data != ord("\n"))
    words_before_end = np.searchsorted(words.starts, lines.ends)
    has_words = words_before_end > np.searchsorted(words.starts, lines.starts)
    text_indices = lines.owners()[has_words]
    ends_sentence = _matches_any_char(
        block.data[words.ends[words_before_end[has_words] - 1] - 1], '.?!"'
    )
    is_duplicate = ~is_first_occurrence(
        _factorize_pairs(text_indices, factorize(lines.values().filter(has_words))[0])
    )
    indices_by_stat = {
        "n_lines": text_indices,
        "n_closed_lines": text_indices[ends_sentence],
        "n_dup_lines": text_indices[is_duplicate],
    }
    return {
        name: np.bincount(indices, minlength=len(block))
        for name, indices in indices_by_stat.items()
    }


def _in_repeated_ngram(text_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words in n-grams that repeat within their text. N-grams are factorized word by word, not hashed."""
    starts = np.flatnonzero(
        text_indices[REPEAT_WINDOW - 1 :] == text_indices[: 1 - REPEAT_WINDOW]
    )
    ngram_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
        still_repeated = is_repeated(ngram_ids)
        starts = starts[still_repeated]
        ngram_ids = ngram_ids[still_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return factorize(left << 32 | right)[0]


def _matches_any_char(data: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = np.zeros(256, bool)
    lookup_table[list(characters.encode())] = True
    return lookup_table.take(data)
