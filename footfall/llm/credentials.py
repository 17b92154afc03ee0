"""Secret detection within a single text, based on known secret formats and on credential contexts."""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from footfall.llm.guess_cost import (
    RankedDictionary,
    PatternMatch,
    find_min_cost_segmentation,
)

# Patterns that are reported regardless of guess cost, keyed by kind. The ``value`` group captures the secret.
_SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"(?P<value>AKIA[A-Z0-9]{12,})"),
    "hex": re.compile(r"(?P<value>[0-9a-f]{32,})"),
}
_MIN_PATTERN_LENGTH = 8

PATTERN_KINDS = list(_SECRET_PATTERNS)
SECRET_KINDS = [*PATTERN_KINDS, "password", "weak_password"]

# Values at or above this guess cost are considered unguessable and too complex to be example text.
_STRONG_PASSWORD_BITS = 45
_BLOCK_SIZE = 1024

_NAME_PATTERN = (
    r"(?:pass(?:word|wd|phrase|code)|(?<![a-z])(?:pass|pwd|pin)"
    r"|secret|token|credentials?|(?:api|access|secret|private)[_-]?key)"
)
_VALUE_PATTERN = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"',;&]*[^\s"',;&.]))"""
# Contexts in which a credential typically appears. The last matched group captures the value.
_CONTEXT_PATTERNS = [
    re.compile(pattern, re.IGNORECASE | re.ASCII)
    for pattern in [
        rf"""{_NAME_PATTERN}["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE_PATTERN}""",
        rf"--{_NAME_PATTERN} ++(?!-){_VALUE_PATTERN}",
        rf"""pass(?:word|phrase|code) (?:is|was):? ++(?=["']|[a-z]*+[\d!@#$%*_]){_VALUE_PATTERN}""",
        r"://[^\s:/@]*+:([^\s/@]++)@",
        r"authorization: *+(?:bearer|basic) ++([\w.~+/=-]++)",
    ]
]
# Matches variables, template fields and function calls, which reference a secret rather than contain one.
_REFERENCE_PATTERN = re.compile(
    r"\$[{(]|\$[A-Z_]+$|\{|<|%\(|\[[A-Z]+]|[\w.]+[(\[](?:$|.*[)\]]$)|\w+(?:\.[A-Za-z_]+)+$"
)

# Matches every text in which the patterns above could find a secret. Compatible with RE2, which scans much faster.
PREFILTER_PATTERN = r"(?i:pass|pwd|pin[\x22']?[ \t]*[:=]|--pin|secret|token|credential|key|authorization:)|://\S*@|AKIA|[0-9a-f]{32}"


class Secret(NamedTuple):
    """A secret at code points ``[start, end)``, with the base-2 logarithm of its estimated number of guesses.

    ``match_start`` is the start of the full match: the key name for ``assign`` secrets, otherwise ``start``.
    """

    kind: str
    start: int
    end: int
    guess_bits: float
    match_start: int


def secrets_in(text: str, dictionary: RankedDictionary) -> list[Secret]:
    """Return all secrets, sorted by start offset and then ``SECRET_KINDS`` order. Different kinds may overlap."""
    secrets = [
        Secret(
            kind,
            *match.span("value"),
            _score_value(match["value"], dictionary)[0],
            match.start(),
        )
        for kind, pattern in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= _MIN_PATTERN_LENGTH
    ]
    for start, end in set(_find_credential_spans(text)) - {
        (secret.start, secret.end) for secret in secrets
    }:
        bits, is_filler = _score_value(text[start:end], dictionary)
        if bits >= _STRONG_PASSWORD_BITS or not is_filler:
            secrets.append(
                Secret(
                    "password" if bits >= _STRONG_PASSWORD_BITS else "weak_password",
                    start,
                    end,
                    bits,
                    start,
                )
            )
    return sorted(
        secrets,
        key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind), secret.end),
    )


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for pattern in _CONTEXT_PATTERNS:
        for match in pattern.finditer(text):
            if len(match[match.lastindex]) >= 4 and not _REFERENCE_PATTERN.match(
                match[match.lastindex]
            ):
                yield match.span(match.lastindex)


def _score_value(value: str, dictionary: RankedDictionary) -> tuple[float, bool]:
    """Return a value's guess cost and whether it is all filler. Values too long for a password are scored in blocks."""
    bits, is_filler = 0.0, True
    for block, count in Counter(
        value[i : i + _BLOCK_SIZE] for i in range(0, len(value), _BLOCK_SIZE)
    ).items():
        cost, segments = find_min_cost_segmentation(block, dictionary)
        bits += count * cost
        is_filler &= all(_is_filler(segment, block) for segment in segments)
    return bits, is_filler


def _is_filler(segment: PatternMatch, value: str) -> bool:
    """Return whether a segment is typical of prose, placeholders or masked values."""
    characters = set(value[segment.start : segment.end])
    return segment.pattern in ("word", "separator") or (
        len(characters) == 1 and not characters.pop().isdigit()
    )
