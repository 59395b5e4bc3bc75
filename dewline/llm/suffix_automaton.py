"""Word-level suffix automaton (Blumer et al., 1985) over a collection of passages."""

import pickle
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

# Excluding the words themselves, a serialized automaton has at most two 21-byte states and three
# 10-byte transitions per word.
MAX_BYTES_PER_WORD = 80

_SEPARATOR = b""  # Words are never empty, so matches cannot cross passage boundaries.


class SuffixAutomaton(NamedTuple):
    """Parallel arrays of each state's transitions, suffix link, longest match and lowest doc id."""

    moves: list[dict[bytes, int]]
    links: array
    lengths: array
    owners: array

    @classmethod
    def build(cls, passages: Iterable[tuple[int, bytes]]) -> Self:
        """Build an automaton from (document id, whitespace-separated words) pairs."""
        automaton = cls([{}], array("i", [-1]), array("i", [0]), array("q", [0]))
        interned_words: dict[bytes, bytes] = {}
        last_state = 0
        for doc_id, passage in sorted(passages):
            for word in (*passage.split(), _SEPARATOR):
                last_state = automaton._extend(
                    last_state, interned_words.setdefault(word, word), doc_id
                )
        return automaton

    @classmethod
    def unpack(cls, serialized: bytes) -> Self:
        """Deserialize an automaton from the output of ``pack``."""
        return cls(*pickle.loads(serialized))

    def pack(self) -> bytes:
        """Serialize the automaton to bytes that Spark can store and transfer."""
        return pickle.dumps(tuple(self))

    def matching_statistics(self, words: Iterable[bytes], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among ids below ``doc_id``."""
        transitions, links, lengths, first_doc_ids = self
        state = length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None or first_doc_ids[
                target
            ] >= doc_id:
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            else:
                state, length = target, length + 1
            yield length

    def _add_state(
        self, transitions: dict[bytes, int], link: int, length: int, doc_id: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        self.owners.append(doc_id)
        return len(self.moves) - 1

    def _extend(self, last_state: int, word: bytes, doc_id: int) -> int:
        transitions, links, lengths, first_doc_ids = self
        new_state = self._add_state({}, 0, lengths[last_state] + 1, doc_id)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state < 0:
            return new_state
        target = links[new_state] = transitions[state][word]
        if lengths[target] > lengths[state] + 1:
            clone = self._add_state(
                transitions[target].copy(),
                links[target],
                lengths[state] + 1,
                first_doc_ids[target],
            )
            links[target] = links[new_state] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        return new_state
