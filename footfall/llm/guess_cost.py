"""Password strength estimation by minimum-cost segmentation into patterns (after zxcvbn; Wheeler, 2016).

Costs are in bits, the base-2 logarithm of the number of guesses, so they are additive across segments.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

# Per-segment cost of guessing which pattern the segment follows.
_PART_PENALTY_BITS = 2.0
_MAX_REPEAT_PERIOD = 16

# The top entries in published lists of leaked passwords.
_COMMON_PASSWORDS = """admin letmein welcome iloveyou monkey dragon football baseball master sunshine princess shadow
superman trustno hunter login root guest""".split()

# Words commonly used in placeholder values in examples and templates.
_PLACEHOLDER_WORDS = """password pass secret token key api your my the here change me example sample dummy test
placeholder insert enter replace redacted hidden value string none null true false required optional""".split()

# QWERTY keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = [
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
]
_KEY_POSITIONS = {
    key: (row, 2 * col + row)
    for row, pair in enumerate(_KEYBOARD_ROWS)
    for keys in pair
    for col, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

# Maps leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("4@3!10$57", "aaeiiosst")
_SEPARATORS = " _-."
_ALPHABETS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation + " ",
]
_OTHER_ALPHABET_SIZE = 100

_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
# Date formats, each with the number of dates it can represent.
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))"), n_dates)
    for pattern, n_dates in [
        (_YEAR, 200),
        (rf"{_YEAR}([-/._]?){_MONTH}\2{_DAY}", 200 * 366),
        *(
            (rf"{first}([-/._]?){second}\2{year}", 2 * n_years * 366)
            for first, second in [(_DAY, _MONTH), (_MONTH, _DAY)]
            for year, n_years in [(_YEAR, 200), (r"\d\d", 100)]
        ),
    ]
]


class PatternMatch(NamedTuple):
    """A pattern matched at characters ``[start, end)``, with its guess cost."""

    start: int
    end: int
    pattern: str
    bits: float


class RankedDictionary:
    """Words ranked in the order an attacker would try them: built-in words first, then ``words``."""

    def __init__(self, words: Iterable[str] = ()):
        ranked_words = enumerate(dict.fromkeys([*_PLACEHOLDER_WORDS, *words]), 1)
        self._entries = {word: ("word", math.log2(rank)) for rank, word in ranked_words}
        self._entries |= {
            word: ("common", math.log2(rank))
            for rank, word in enumerate(_COMMON_PASSWORDS, 1)
        }
        self._prefixes = {
            word[:end] for word in self._entries for end in range(1, len(word) + 1)
        }

    def parts(self, value: str) -> Iterator[PatternMatch]:
        """Yield every dictionary match in ``value``, with a penalty for capitalization and leetspeak substitutions."""
        lowered = "".join(character.lower()[0] for character in value)
        for variant in dict.fromkeys([lowered, lowered.translate(_LEET_TRANSLATION)]):
            for start in range(len(value)):
                end = start + 1
                while (
                    end <= len(value) and (word := variant[start:end]) in self._prefixes
                ):
                    if word in self._entries:
                        pattern, bits = self._entries[word]
                        n_substitutions = sum(map(str.__ne__, word, lowered[start:end]))
                        bits += n_substitutions + _case_bits(value[start:end])
                        yield PatternMatch(
                            start,
                            end,
                            "disguised" if n_substitutions else pattern,
                            bits,
                        )
                    end += 1


def find_min_cost_segmentation(
    value: str, dictionary: RankedDictionary
) -> tuple[float, list[PatternMatch]]:
    """Return the cost and segments of the cheapest split of ``value`` into pattern matches and brute-force spans."""
    matches_by_end = defaultdict(list)
    for match in find_pattern_matches(value, dictionary):
        matches_by_end[match.end].append(match)
    bits_per_char = brute_force_bits(value)
    costs, last_segments, span_start = [0.0], [], 0
    for end in range(1, len(value) + 1):
        # Brute-force cost is linear in span length, so the optimal start either stays or advances to this character.
        if costs[end - 1] < costs[span_start] + (end - 1 - span_start) * bits_per_char:
            span_start = end - 1
        span = PatternMatch(
            span_start, end, "brute_force", (end - span_start) * bits_per_char
        )
        best = min(
            [*matches_by_end.pop(end, ()), span],
            key=lambda match: costs[match.start] + match.bits,
        )
        costs.append(costs[best.start] + best.bits + _PART_PENALTY_BITS)
        last_segments.append(best)
    segments, end = [], len(value)
    while end:
        segments.append(last_segments[end - 1])
        end = segments[-1].start
    return costs[-1], segments[::-1]


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes that ``value`` uses."""
    characters = set(value)
    cardinality = sum(
        len(alphabet) for alphabet in _ALPHABETS if not characters.isdisjoint(alphabet)
    )
    return math.log2(max(1, cardinality + _OTHER_ALPHABET_SIZE * (not value.isascii())))


def find_pattern_matches(
    value: str, dictionary: RankedDictionary
) -> Iterator[PatternMatch]:
    """Yield the words, separators, dates, repeats, sequences and keyboard walks in ``value``. Matches may overlap."""
    yield from dictionary.parts(value)
    for i, character in enumerate(value):
        if character in _SEPARATORS:
            yield PatternMatch(i, i + 1, "separator", math.log2(len(_SEPARATORS)))
    for pattern, n_dates in _DATE_PATTERNS:
        yield from (
            PatternMatch(*match.span(1), "date", math.log2(n_dates))
            for match in pattern.finditer(value)
        )
    yield from _find_repeats(value, dictionary)
    yield from _find_walks(
        value,
        "sequence",
        _alphabet_move,
        len(string.ascii_lowercase + string.digits),
        2,
    )
    yield from _find_walks(
        value,
        "keyboard",
        _keyboard_move,
        len(_KEY_POSITIONS),
        len(_ADJACENT_KEY_OFFSETS),
    )


def _case_bits(word: str) -> float:
    n_upper = sum(map(str.isupper, word))
    if not n_upper:
        return 0
    return (
        1
        if word.istitle() or word.isupper()
        else 1 + math.log2(math.comb(len(word), n_upper))
    )


def _find_repeats(value: str, dictionary: RankedDictionary) -> Iterator[PatternMatch]:
    for period in range(1, min(_MAX_REPEAT_PERIOD, len(value) // 2) + 1):
        for match in re.finditer(rf"(?s)(.{{{period}}})\1++", value):
            bits = (
                find_min_cost_segmentation(match[1], dictionary)[0]
                - _PART_PENALTY_BITS
                + math.log2(len(match[0]) // period)
            )
            yield PatternMatch(*match.span(), "repeat", bits)


def _find_walks(
    value: str,
    pattern: str,
    get_move: Callable[[str, str], object],
    n_starts: int,
    n_directions: int,
) -> Iterator[PatternMatch]:
    """Yield maximal runs of two or more moves, scored by start, length, and each turn's position and direction."""
    moves = list(map(get_move, value, value[1:]))
    for run in re.finditer(b"\1\1+", bytes(map(bool, moves))):
        path = moves[run.start() : run.end()]
        n_segments = 1 + sum(prev != curr for prev, curr in zip(path, path[1:]))
        yield PatternMatch(
            run.start(),
            run.end() + 1,
            pattern,
            math.log2(n_starts) + n_segments * math.log2(len(path) * n_directions),
        )


def _alphabet_move(one: str, other: str) -> int | None:
    step = ord(other) - ord(one)
    return step if abs(step) == 1 and (one + other).isalnum() else None


def _keyboard_move(one: str, other: str) -> tuple[int, int] | None:
    if one not in _KEY_POSITIONS or other not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[other][0] - _KEY_POSITIONS[one][0],
        _KEY_POSITIONS[other][1] - _KEY_POSITIONS[one][1],
    )
    return step if step in _ADJACENT_KEY_OFFSETS else None
