"""Find substrings repeated across a host's pages using a suffix array over their token streams.

Suffixes that share their first ``min_tokens`` tokens form a contiguous interval in the array, and
each interval represents one substring. A longer repeat is a run of these substrings. Large hosts
use one suffix array per shard, with intervals merged by substring hash.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dewline.llm.arrays import (
    lengths_to_offsets,
    mix,
    concat_ranges,
    lengths_to_row_indices,
    run_start_mask,
    rolling_reduce,
    to_numpy,
)
from dewline.llm.html_blocks import Block
from dewline.llm.suffix_array import build_suffix_array
from dewline.llm.words import Words

INTERVAL_SCHEMA = (
    "substring BIGINT, pages BIGINT, content BIGINT, lowest BIGINT, highest BIGINT"
)


class HostRepeats:
    """Per-interval statistics: how many distinct ``pages`` contain a substring, and if it recurs.

    Pages are identified by their ``content_hashes``. A substring recurs if the ``lowest`` and
    ``highest`` hashes differ among pages that contain it in a loose block, as flagged by
    ``loose_block_mask``. Interval 0 is the empty substring, which counts all pages.
    """

    def __init__(
        self,
        pages: list[list[Block]],
        content_hashes: np.ndarray,
        loose_block_mask: np.ndarray,
        min_tokens: int,
    ) -> None:
        self.min_tokens = min_tokens
        self.distinct, content_ids = np.unique(content_hashes, return_inverse=True)
        tokens, token_to_page = self._concatenate(pages, content_hashes, content_ids)
        suffix_array, self.ranks = build_suffix_array(tokens, min_tokens)

        occurrences = np.sort(
            self.ranks[suffix_array] * len(self.distinct)
            + content_ids[token_to_page[suffix_array]]
        )
        self.sightings = occurrences[run_start_mask(occurrences)]
        self.pages = np.bincount(self.sightings // len(self.distinct), minlength=1)
        self.pages[0] = len(self.distinct)

        loose_token_mask = np.zeros(len(tokens) + min_tokens - 1, bool)
        loose_token_mask[self.word_places] = np.repeat(
            loose_block_mask, self.word_counts
        )
        overlaps_loose = rolling_reduce(loose_token_mask, min_tokens, np.logical_or)
        self.lowest = np.full(len(self.pages), np.iinfo(np.int64).max)
        self.highest = np.full(len(self.pages), np.iinfo(np.int64).min)
        np.minimum.at(
            self.lowest,
            self.ranks[overlaps_loose],
            content_hashes[token_to_page[overlaps_loose]],
        )
        np.maximum.at(
            self.highest,
            self.ranks[overlaps_loose],
            content_hashes[token_to_page[overlaps_loose]],
        )

    def frequent(self, min_pages: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of substrings on at least ``min_pages`` pages."""
        is_frequent = self.pages >= min_pages
        return self._substrings()[is_frequent], self.pages[is_frequent]

    def intervals(
        self,
        min_pages: float,
        requested_substrings: np.ndarray,
        cross_shard_hashes: np.ndarray,
    ) -> dict:
        """Return statistics for selected intervals as ``INTERVAL_SCHEMA`` columns.

        An interval is selected if it overlaps a loose block, occurs on at least ``min_pages``
        pages or is in ``requested_substrings``. Content that also exists in other shards
        (``cross_shard_hashes``) is excluded from the ``pages`` count and emitted as separate rows,
        with its hash in ``content``.
        """
        substrings = self._substrings()
        is_selected = (self.lowest <= self.highest) | (self.pages >= min_pages)
        is_selected |= to_numpy(pc.is_in(substrings, pa.array(requested_substrings)))
        # Prepend the occurrences of interval 0, since every page contains the empty substring.
        occurrences = np.concatenate([np.arange(len(self.distinct)), self.sightings])
        interval_ids, content_ids = np.divmod(occurrences, len(self.distinct))
        is_cross_shard = (
            is_selected[interval_ids]
            & np.isin(self.distinct, cross_shard_hashes)[content_ids]
        )
        local_page_counts = np.bincount(
            interval_ids[~is_cross_shard], minlength=len(is_selected)
        )[is_selected]
        output_intervals = np.concatenate(
            [np.flatnonzero(is_selected), interval_ids[is_cross_shard]]
        )
        content_hashes = np.pad(
            self.distinct[content_ids[is_cross_shard]], (len(local_page_counts), 0)
        )
        return {
            "substring": substrings[output_intervals],
            "pages": np.pad(local_page_counts, (0, is_cross_shard.sum())),
            "content": pa.array(
                content_hashes,
                mask=np.arange(len(output_intervals)) < len(local_page_counts),
            ),
            "lowest": self.lowest[output_intervals],
            "highest": self.highest[output_intervals],
        }

    def adopt(self, merged: pa.RecordBatch) -> None:
        """Overwrite shard-local statistics with the merged, host-wide ``intervals`` results."""
        indices = to_numpy(
            pc.index_in(self._substrings(), merged["substring"]).fill_null(-1)
        )
        for name in ("pages", "lowest", "highest"):
            getattr(self, name)[indices >= 0] = to_numpy(merged[name])[
                indices[indices >= 0]
            ]

    def block_pages(self) -> np.ndarray:
        """Return the lower median page count over each block's words."""
        return self._per_block(self.pages)

    def block_recurs(self) -> np.ndarray:
        """Return, for each loose block, whether most of its words recur."""
        return self._per_block(self.lowest < self.highest) > 0

    def _concatenate(
        self,
        pages: list[list[Block]],
        content_hashes: np.ndarray,
        content_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token stream and the page index of each token.

        Each block's words are enclosed by a pair of tokens encoding its kind. Each page is
        terminated by its content id.
        """
        blocks = [block for page in pages for block in page]
        words = Words.split(pa.array([block.text for block in blocks], pa.string()))
        encoded = pa.array(
            [f"< {block.kind}" for block in blocks], pa.string()
        ).dictionary_encode()
        kinds = Words(
            encoded.dictionary, to_numpy(encoded.indices), np.arange(len(blocks) + 1)
        )
        block_to_page = lengths_to_row_indices([len(page) for page in pages])
        is_page_end = np.roll(run_start_mask(block_to_page), -1)
        lengths = words.counts + 2 + is_page_end
        offsets = lengths_to_offsets(lengths)
        self.word_counts, self.word_places = words.counts, concat_ranges(
            offsets[:-1] + 1, words.counts
        )

        def build_stream(
            kind_values: np.ndarray, word_values: np.ndarray, page_values: np.ndarray
        ) -> np.ndarray:
            values = np.repeat(kind_values, lengths)
            values[self.word_places] = word_values
            values[offsets[1:][is_page_end] - 1] = page_values[
                block_to_page[is_page_end]
            ]
            return values

        self.token_hashes = build_stream(
            kinds.hashes(), words.hashes(), content_hashes.view(np.uint64)
        )
        first_word_id = len(pages) + len(kinds.vocabulary)
        tokens = build_stream(
            len(pages) + kinds.codes, first_word_id + words.codes, content_ids
        )
        return tokens, np.repeat(block_to_page, lengths)

    def _substrings(self) -> np.ndarray:
        padded = np.pad(self.token_hashes, (0, self.min_tokens - 1))
        hashes = np.zeros(len(self.pages), np.int64)
        hashes[self.ranks] = rolling_reduce(padded, self.min_tokens, mix).view(np.int64)
        return hashes

    def _per_block(self, interval_values: np.ndarray) -> np.ndarray:
        """Take the max over the substrings covering each word, then the lower median per block."""
        padded_values = np.pad(interval_values[self.ranks], (self.min_tokens - 1, 0))
        word_values = rolling_reduce(padded_values, self.min_tokens, np.maximum)[
            self.word_places
        ]
        radix = int(interval_values.max()) + 1
        sorted_keys = np.sort(
            lengths_to_row_indices(self.word_counts) * radix + word_values
        )
        return (
            sorted_keys[
                lengths_to_offsets(self.word_counts)[:-1] + (self.word_counts - 1) // 2
            ]
            % radix
        )
