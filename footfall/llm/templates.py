"""Tokenize texts as templates, in which numbers, names and units are typed slots that match any value.

A token is a 64-bit integer: the hash of its value, with its kind stored in the two lowest bits.
"""

import re
import unicodedata

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from footfall.llm.batches import Ragged
from footfall.llm.hashing import GOLDEN_GAMMA, mix64
from footfall.llm.words import WordEncoder, get_worker_encoder

WORD, NUMBER, NAME, UNIT = range(4)
KIND_BITS = 3

# Matches a number, a currency or other unit sign, a Chinese or Japanese character, or a run of other letters.
_TOKEN = re.compile(
    r"\d+(?:[.,:/]\d+)*|[%$€£¥₩°]|[\u3040-\u9fff]|[^\W\d_\u3040-\u9fff]+"
)

# English numerals.
_NUMERALS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
half dozen twice""".split()

# Units of length, mass, volume, time, speed, money and ratio, in the singular.
_UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot ft yard
mile acre hectare mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter liter millilitre litre
cup pint quart gallon second sec minute min hour hr h day week month year mph kph cent dollar euro yen rupee
$ € £ ¥ ₩ % ° percent degree watt volt calorie""".split()

# Words that are capitalized because they start a sentence or a question, not because they are names.
_SENTENCE_STARTERS = frozenset(
    """a an the this that these those each every all some no i it its we you they their there here what which who
whom whose when where why how if then and but or so as at by for from in of on to with after before during while
since because is are was were do does did can could would should has have had find calculate compute solve
determine evaluate suppose assume given let consider write explain express simplify question answer""".split()
)

# Pronouns vary with the names they refer to, so they are all normalized to one token.
_PRONOUNS = "he him his himself she her hers herself".split()

_CANONICAL = {
    **{numeral: (NUMBER, numeral) for numeral in _NUMERALS},
    **{unit + "s": (UNIT, unit) for unit in _UNITS if len(unit) > 1},
    **{unit: (UNIT, unit) for unit in _UNITS},
    "feet": (UNIT, "foot"),
    "inches": (UNIT, "inch"),
    **{pronoun: (WORD, _PRONOUNS[0]) for pronoun in _PRONOUNS},
}


def tokenize_literal_and_template(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the literal tokens and the template tokens of each text, ignoring punctuation and whitespace.

    Literal tokens have no slots and are case-insensitive, so they match copies with different capitalization. In
    the template, adjacent slot tokens of the same kind, such as a full name or "twenty five", merge into one slot.
    """
    tokens, offsets = get_worker_encoder(_build_token_encoder).encode(texts)
    kinds = tokens & KIND_BITS
    values = tokens - kinds
    is_start = np.ones(len(tokens) + 1, bool)
    is_start[1:-1] = (kinds[1:] == WORD) | (kinds[1:] != kinds[:-1])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[starts]
    return Ragged(values, offsets), Ragged(
        np.diff(prefix_sums) | kinds[starts[:-1]], np.searchsorted(starts, offsets)
    )


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` tokens. Slots contribute only their kind to the hash."""
    kinds = tokens & KIND_BITS
    symbols = np.where(kinds == WORD, tokens, kinds)
    hashes = np.full(max(0, len(tokens) - width + 1), width, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += symbols[offset : offset + len(hashes)]
    return mix64(hashes)


def _encode_token(text: str) -> int:
    value = text.casefold()
    if value in _CANONICAL:
        kind, value = _CANONICAL[value]
    else:
        kind = (
            NUMBER
            if text[0].isdigit()
            else NAME if text[0].isupper() and value not in _SENTENCE_STARTERS else WORD
        )
    return xxh3_64_intdigest(value.encode()) & ~KIND_BITS | kind


def _build_token_encoder() -> WordEncoder:
    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            list(
                map(_encode_token, _TOKEN.findall(unicodedata.normalize("NFKC", word)))
            )
            for word in words
        ]

    return WordEncoder(encode_words, np.uint64)
