"""Extract dense text features for toxicity classification."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dewline.llm.arrays import lengths_to_row_indices, reduce_rows, to_numpy
from dewline.llm.words import Words

# Common English abusive terms that supplement the learned lexicon, and second-person words in
# English, French, German and Spanish.
LEXICONS = {
    "insult": "bastard dumb fool idiot idiots imbecile jerk loser losers moron morons stupid ugly",
    "profanity": "asshole bitch bullshit crap damn fuck fucking piss shit",
    "threat": "beat destroy die hate hurt kill murder punch shoot stab",
}
SECOND_PERSON = "you your yours yourself youre u ur tu toi vous du dich dir dein deine tú usted eres"

# Characters substituted for letters in obfuscated words.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_OBFUSCATION_PATTERN = r"\pL[0-9@$*#]+\pL|\pL(?:[._*-]\pL){3,}"

# A learned term is a whole word, or a stem of one of these lengths followed by "*".
_STEM_LENGTHS = (4, 5, 6, 7)
_STRONG_EVIDENCE = 16.0
_PROXIMITY_WINDOW = 3


class Lexicon(NamedTuple):
    """Learned terms and the G-test statistics of their association with toxic text."""

    terms: list[str]
    evidence: np.ndarray


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the normalised words and their stems of each length, with nulls for too-short words."""
    normalized = _to_lowercase_letters(words)
    is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
    deobfuscated = words.filter(is_obfuscated)
    for character, letter in _LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, character, letter)
    normalized = pc.replace_with_mask(
        normalized, is_obfuscated, _to_lowercase_letters(deobfuscated)
    )
    lengths = pc.utf8_length(normalized)
    terms = [pc.if_else(pc.greater(lengths, 0), normalized, None)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(normalized, length, 2**30, "*")
        terms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return terms


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return feature arrays keyed by name, with one value per text. Empty text yields all zeros."""
    words = Words.split(texts)
    vocabulary = words.vocabulary
    n_words = np.maximum(words.counts, 1)
    terms = extract_terms(vocabulary)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return words.totals(values) / n_words

    def matches_regex(pattern: str) -> np.ndarray:
        return to_numpy(pc.match_substring_regex(vocabulary, pattern))

    def is_in_word_list(word_list: str) -> np.ndarray:
        return to_numpy(pc.is_in(terms[0], pa.array(word_list.split())))

    learned_terms = pa.array(lexicon.terms, pa.string())
    padded_evidence = np.append(lexicon.evidence, 0)
    term_indices = [
        to_numpy(pc.index_in(term, learned_terms).fill_null(-1)) for term in terms
    ]
    evidence = padded_evidence[term_indices].max(axis=0)
    category_masks = {
        name: is_in_word_list(lexicon_words) for name, lexicon_words in LEXICONS.items()
    }
    is_abusive = np.logical_or.reduce([evidence > 0, *category_masks.values()])
    is_obfuscated = matches_regex(_OBFUSCATION_PATTERN)
    return {
        "learned_density": mean_per_text(evidence > 0),
        "strong_density": mean_per_text(evidence >= _STRONG_EVIDENCE),
        "evidence_density": mean_per_text(np.sqrt(evidence)),
        "highest_evidence": reduce_rows(
            evidence[words.codes], words.bounds, np.maximum
        ),
        **{
            f"{name}_density": mean_per_text(mask)
            for name, mask in category_masks.items()
        },
        "second_person_proximity": _proximity_score(
            words, is_abusive, is_in_word_list(SECOND_PERSON)
        ),
        "capitals_rate": mean_per_text(matches_regex(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$")),
        "exclamation_rate": mean_per_text(matches_regex("!")),
        "punctuation_run_rate": mean_per_text(matches_regex(r"[!?*#$%&@]{2}")),
        "obfuscation_rate": mean_per_text(is_obfuscated),
        "obfuscated_abuse_rate": mean_per_text(is_obfuscated & is_abusive),
    }


def _to_lowercase_letters(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")


def _proximity_score(
    words: Words, is_abusive: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Sum the inverse distances between nearby abusive and second-person words in each text."""
    row_indices = lengths_to_row_indices(words.counts)
    is_second_person = is_second_person[words.codes]
    abusive_positions = np.flatnonzero(is_abusive[words.codes])
    scores = np.zeros(len(words.counts))
    for offset in (*range(-_PROXIMITY_WINDOW, 0), *range(1, _PROXIMITY_WINDOW + 1)):
        positions = abusive_positions[
            (abusive_positions + offset >= 0)
            & (abusive_positions + offset < len(row_indices))
        ]
        positions = positions[
            is_second_person[positions + offset]
            & (row_indices[positions + offset] == row_indices[positions])
        ]
        scores += np.bincount(row_indices[positions], minlength=len(scores)) / abs(
            offset
        )
    return scores
