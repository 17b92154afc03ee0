"""Broadcast a tokenizer file to the executors and load it once per Python worker."""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm.words import WordEncoder, get_worker_encoder

_MAX_FILE_BYTES = 64 * 1024**2

# Normalizers that need no context across the boundary between a word and the following whitespace.
_LOCAL_NORMALIZERS = {"NFC", "NFD", "Lowercase"}
# Split patterns whose matches never extend from a word into whitespace.
_LOCAL_PATTERNS = {
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
}

# Approximate chunk size, in characters, for text without whitespace, such as minified code or Chinese prose.
_STRETCH = 4096
# Letters and digits in every version of Unicode: ASCII, kana, the common Chinese characters and Hangul.
_LETTERS = "0-9A-Za-z\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
# Punctuation that no local split pattern merges with the preceding letter or digit.
_PUNCTUATION = '!"&()+,-./:;=?[]{}、。，'


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A broadcast ``tokenizers`` .json file or SentencePiece .model file. Only the driver needs access to the file.

    Token ids match the library's output for the whole text, with no added special tokens, truncation or padding.
    Texts are split into words, and very long words at punctuation, when the tokenizer config guarantees identical
    ids. Otherwise they are encoded whole.
    """

    def __init__(self, spark: SparkSession, path: str):
        if Path(path).stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        self._content = spark.sparkContext.broadcast(Path(path).read_bytes())
        self._load = (
            _build_sentencepiece_encoder
            if path.endswith(".model")
            else _build_json_encoder
        )

    def coder(self) -> WordEncoder:
        """Return the cached encoder for the current process."""
        return get_worker_encoder(self._load, self._content.value)


def can_split_on_whitespace(config: dict) -> bool:
    """Return whether a .json tokenizer always has a token boundary between a word and the following whitespace."""
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            map(
                _is_local_normalizer,
                _get_pipeline_steps(config["normalizer"], "normalizers"),
            )
        )
        and bool(pre_tokenizers)
        and _is_whitespace_splitter(pre_tokenizers[0])
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers[1:]
        )
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def get_punctuation_boundary(config: dict) -> re.Pattern | None:
    """Return a regex for a .json tokenizer's guaranteed token boundaries between letters and punctuation, or None."""
    if (
        not can_split_on_whitespace(config)
        or _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")[0]["type"]
        == "WhitespaceSplit"
    ):
        return None
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    delimiters = "".join(char for char in _PUNCTUATION if char not in added_token_chars)
    return (
        re.compile(f"(?<=[{_LETTERS}])[{re.escape(delimiters)}]")
        if delimiters
        else None
    )


def split_long_word(word: str, boundary: re.Pattern) -> Iterator[str]:
    """Split a long word into chunks, each ending at the first ``boundary`` match after a fixed minimum length."""
    start = 0
    while match := boundary.search(word, start + _STRETCH):
        yield word[start : match.start()]
        start = match.start()
    yield word[start:]


def _get_pipeline_steps(step: dict | None, name: str) -> list[dict]:
    return [] if step is None else step[name] if step["type"] == "Sequence" else [step]


def _is_local_normalizer(step: dict) -> bool:
    collapses_whitespace = (step.get("pattern"), step.get("content")) == (
        {"Regex": r"\s+"},
        " ",
    )
    return step["type"] in _LOCAL_NORMALIZERS or collapses_whitespace


def _is_whitespace_splitter(step: dict) -> bool:
    if step["type"] == "ByteLevel":
        return step.get("use_regex", True) and not step["add_prefix_space"]
    if step["type"] == "Split":
        keeps_matches = (step["behavior"], step["invert"]) == ("Removed", True)
        return keeps_matches and step["pattern"].get("Regex") in _LOCAL_PATTERNS
    return step["type"] in ("Whitespace", "WhitespaceSplit")


def _build_json_encoder(content: bytes) -> WordEncoder:
    # Avoid CPU oversubscription: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(content)
    boundary = get_punctuation_boundary(config)

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_words(words: list[str]) -> list[list[int]]:
        if boundary is None or max(map(len, words)) <= _STRETCH:
            return encode(words)
        return [
            [
                token
                for chunk in split_long_word(word, boundary)
                for token in encode([chunk])[0]
            ]
            for word in words
        ]

    return WordEncoder(encode_words, np.uint32, can_split_on_whitespace(config))


def _build_sentencepiece_encoder(content: bytes) -> WordEncoder:
    processor = SentencePieceProcessor(model_proto=content)
    return WordEncoder(
        lambda texts: processor.encode(texts, num_threads=1), np.uint32, cut=False
    )
