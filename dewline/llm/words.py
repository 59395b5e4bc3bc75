"""Dictionary-encoded words for a batch of texts, so each distinct word is processed only once."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dewline.llm.arrays import (
    lengths_to_offsets,
    mix,
    concat_ranges,
    lengths_to_row_indices,
    reduce_rows,
    rolling_reduce,
    to_numpy,
)


class Ngrams(NamedTuple):
    """One value per n-gram, with the row index of its text and the position of its first word."""

    values: np.ndarray
    rows: np.ndarray
    positions: np.ndarray


class Words(NamedTuple):
    """Tokenized texts, where text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace. ``texts`` must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        words = token_lists.flatten()
        non_empty = to_numpy(pc.binary_length(words)) > 0
        encoded = words.dictionary_encode()
        bounds = lengths_to_offsets(non_empty)[to_numpy(token_lists.offsets)]
        return cls(encoded.dictionary, to_numpy(encoded.indices)[non_empty], bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rewritten(self, transform: Callable[[pa.Array], pa.Array]) -> Self:
        """Apply ``transform`` and retokenize, replacing each word with zero or more words."""
        tokens = self.split(transform(self.vocabulary))
        counts = tokens.counts[self.codes]
        codes = tokens.codes[concat_ranges(tokens.bounds[self.codes], counts)]
        return tokens._replace(
            codes=codes, bounds=lengths_to_offsets(counts)[self.bounds]
        )

    def lowered(self) -> Self:
        """Return a copy with all words lowercased."""
        return self._replace(vocabulary=pc.utf8_lower(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence, stable across batches."""
        vocab_bytes = to_numpy(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def grams(self, n: int, hashes: np.ndarray | None = None) -> Ngrams:
        """Hash every n-gram of ``n`` words, reusing precomputed word ``hashes`` if provided."""
        hashes = self.hashes() if hashes is None else hashes
        return self.within_texts(rolling_reduce(hashes, n, mix), n)

    def within_texts(self, values: np.ndarray, n: int) -> Ngrams:
        """Filter per-n-gram ``values`` to the n-grams that do not cross a text boundary."""
        counts = np.maximum(self.counts - n + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        rows = lengths_to_row_indices(counts)
        return Ngrams(values[starts], rows, starts - self.bounds[rows])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per vocabulary entry."""
        return reduce_rows(values[self.codes], self.bounds)


def letters_and_digits(words: pa.Array) -> pa.Array:
    """Lowercase words and replace each run of punctuation and symbols with a space."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", " ")
