"""Feature extraction for candidate secrets: character statistics, similarity to natural language, and context words."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

FEATURE_NAMES = (
    "length",
    "entropy",
    "digit_share",
    "class_changes",
    "transition_surprise",
    "dictionary_coverage",
    "path_for",
    "path_against",
    "word_before",
    "neighbours_for",
    "neighbours_against",
    "opening",
    "slashes",
    "in_address",
    "is_assigned",
    "longest_neighbour",
    "has_issuer_prefix",
    "dotted_parts",
    "in_private_key",
)
WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
IDENTIFIER_PATTERN = re.compile(r"[\w-]+")
# Matches text that ends inside a path, URL or data URL, except in a URL's password.
URL_CONTEXT_PATTERN = re.compile(r"/[^\s:]*\Z")
ISSUER_PREFIX_PATTERN = re.compile(r"(?:[a-z]{2,6}[-_]){1,2}[A-Za-z0-9]{16}")
# Matches a later segment of a signed token, but not a file extension or a short attribute name.
DOTTED_SEGMENT_PATTERN = re.compile(r"\.[\w-]{20,}")
DICTIONARY_WORD_LENGTHS = range(12, 2, -1)
CONTEXT_WORDS_PER_SIDE = 3
PREFIX_LENGTH = 4
MIN_OCCURRENCES = 3
NUM_FOLDS = 4

# (path, text before, value, text after, is_secret)
Finding = tuple[str, str, str, str, bool]


@dataclass(frozen=True)
class Vocabulary:
    """Statistics learned from labelled findings: word and bigram counts of non-secret text, and secret log-odds."""

    dictionary: dict[str, int]
    transitions: dict[str, int]
    path_leanings: dict[str, float]
    neighbour_leanings: dict[str, float]
    opening_leanings: dict[str, float]

    @classmethod
    def learn(cls, findings: Sequence[Finding]) -> "Vocabulary":
        """Fit the vocabulary. Of real secrets, only prefixes shared by several values (e.g. an issuer's) are stored."""
        non_secret_texts = [
            f"{before} {'' if is_secret else value} {after}"
            for _, before, value, after, is_secret in findings
        ]
        word_counts = Counter(
            word for text in non_secret_texts for word in set(_tokenize(text))
        )
        contexts = (f"{before} {after}".lower() for _, before, _, after, _ in findings)
        return cls(
            {
                word: count
                for word, count in word_counts.items()
                if count >= MIN_OCCURRENCES
            },
            dict(Counter(a + b for text in contexts for a, b in pairwise(text))),
            _word_log_odds(
                (_tokenize(path), is_secret) for path, *_, is_secret in findings
            ),
            _word_log_odds(
                (_context_word_distances(before, after), is_secret)
                for _, before, _, after, is_secret in findings
            ),
            _word_log_odds(
                ([value[:PREFIX_LENGTH]], is_secret)
                for value, is_secret in {row[2::2] for row in findings}
            ),
        )

    def features(self, path: str, before: str, value: str, after: str) -> list[float]:
        """Return a candidate's feature vector, in ``FEATURE_NAMES`` order."""
        length = max(len(value), 1)
        lowercased = value.lower()
        char_classes = [
            (char.isdigit(), char.isupper(), char.islower()) for char in value
        ]
        path_scores = [
            0.0,
            *(self.path_leanings.get(word, 0.0) for word in _tokenize(path)),
        ]
        word_distances = _context_word_distances(before, after).items()
        context_scores = [
            0.0,
            *(
                self.neighbour_leanings.get(word, 0.0) / distance
                for word, distance in word_distances
            ),
        ]
        return [
            len(value),
            -sum(
                count / length * math.log2(count / length)
                for count in Counter(value).values()
            ),
            sum(map(str.isdigit, value)) / length,
            sum(a != b for a, b in pairwise(char_classes)) / length,
            -sum(
                math.log1p(self.transitions.get(a + b, 0))
                for a, b in pairwise(lowercased)
            )
            / length,
            self._covered(lowercased) / length,
            max(path_scores),
            min(path_scores),
            sum(
                self.neighbour_leanings.get(word, 0.0)
                for word, distance in word_distances
                if distance == 1
            ),
            max(context_scores),
            min(context_scores),
            self.opening_leanings.get(value[:PREFIX_LENGTH], 0.0),
            value.count("/"),
            float(URL_CONTEXT_PATTERN.search(before + value[:1]) is not None),
            float(before.rstrip(" \t\"'").endswith(("=", ":", "=>"))),
            max(map(len, (before + " " + after).split()), default=0),
            float(ISSUER_PREFIX_PATTERN.match(value) is not None),
            len(DOTTED_SEGMENT_PATTERN.findall(value)),
            float(before.rstrip().endswith("PRIVATE KEY-----")),
        ]

    def _covered(self, value: str) -> int:
        """Count the characters covered by dictionary words, using greedy longest match from left to right."""
        offset = covered = 0
        while offset < len(value):
            lengths = (
                length
                for length in DICTIONARY_WORD_LENGTHS
                if offset + length <= len(value)
            )
            substrings = (value[offset : offset + length] for length in lengths)
            word = next(
                (substring for substring in substrings if substring in self.dictionary),
                "",
            )
            offset, covered = offset + max(len(word), 1), covered + len(word)
        return covered


def compute_out_of_fold_features(findings: Sequence[Finding]) -> list[list[float]]:
    """Featurize each finding with a vocabulary fitted on the other folds, to avoid label leakage through rare words."""
    vocabularies = [
        Vocabulary.learn(
            [
                finding
                for index, finding in enumerate(findings)
                if index % NUM_FOLDS != fold
            ]
        )
        for fold in range(NUM_FOLDS)
    ]
    return [
        vocabularies[index % NUM_FOLDS].features(*finding[:-1])
        for index, finding in enumerate(findings)
    ]


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in WORD_PATTERN.findall(text)]


def _context_word_distances(before: str, after: str) -> dict[str, int]:
    """Map nearby words to their distance. All words in an identifier, such as ``PASSWORD_FOR_DB``, share one distance.

    A value's name usually precedes it, so words after the value count as one step farther away.
    """
    leading = IDENTIFIER_PATTERN.findall(before)[::-1]
    trailing = IDENTIFIER_PATTERN.findall(after)
    ranked = [
        *enumerate(leading[:CONTEXT_WORDS_PER_SIDE], 1),
        *enumerate(trailing[:CONTEXT_WORDS_PER_SIDE], 2),
    ]
    return {
        word: distance
        for distance, identifier in sorted(ranked, reverse=True)
        for word in _tokenize(identifier)
    }


def _word_log_odds(examples: Iterable[tuple[Iterable[str], bool]]) -> dict[str, float]:
    """Return, for each frequent word, the smoothed log-odds that a finding containing it is a secret."""
    counts = Counter(
        (word, is_secret) for words, is_secret in examples for word in set(words)
    )
    frequent_words = (
        word
        for word, _ in counts
        if counts[word, True] + counts[word, False] >= MIN_OCCURRENCES
    )
    return {
        word: math.log((counts[word, True] + 1) / (counts[word, False] + 1))
        for word in frequent_words
    }
