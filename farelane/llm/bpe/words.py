"""Text normalization and pre-tokenization as configured by a tokenizer file."""

import json
import re
import unicodedata

import regex
from tokenizers import Tokenizer

# The pattern used by a ByteLevel pre-tokenizer with use_regex enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_COMPOSE = {"type": "NFC"}
_LOWER = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")


class PreTokenizer:
    """Normalize and split text in Python, which is several times faster than calling the ``tokenizers`` library.

    The two use different Unicode versions, so text with recently added characters falls back to the library.
    """

    def __init__(self, description: dict) -> None:
        self._words = regex.compile(
            _get_word_pattern(description["pre_tokenizer"] or {})
        )
        normalizer = description["normalizer"]
        steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
        if not self._words.search(" "):
            steps = [step for step in steps if step != _COLLAPSE_WHITESPACE_NORMALIZER]
        if steps != [step for step in (_COMPOSE, _LOWER) if step in steps]:
            raise ValueError(
                "only NFC followed by lower-casing is supported as normalisation"
            )
        self._composes = _COMPOSE in steps
        self._lowers = _LOWER in steps

        minimal_config = description | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        fallback_tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalizer = fallback_tokenizer.normalizer
        self._splitter = fallback_tokenizer.pre_tokenizer

    def normalize(self, text: str) -> str:
        """Apply the tokenizer's normalization steps to the text."""
        if self._normalizer is not None and _has_recent_unicode_chars(text):
            return self._normalizer.normalize_str(text)
        composed = unicodedata.normalize("NFC", text) if self._composes else text
        # The tokenizers library lowercases one character at a time, so sigma never takes its word-final form.
        return composed.replace("Σ", "σ").lower() if self._lowers else composed

    def split(self, text: str) -> list[str]:
        """Split normalized text into words."""
        if _has_recent_unicode_chars(text):
            return [
                text[start:end]
                for _, (start, end) in self._splitter.pre_tokenize_str(text)
            ]
        return self._words.findall(text)


def is_normalization_boundary(char: str) -> bool:
    """Return whether normalization never combines this character with the preceding text.

    This holds for everything except combining marks, Hangul vowel and final jamo, and unassigned code points.
    """
    return (
        unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cn")
        and not 0x1160 <= ord(char) <= 0x11FF
    )


def _has_recent_unicode_chars(text: str) -> bool:
    return not text.isascii() and any(
        unicodedata.ucd_3_2_0.category(char) == "Cn"
        and not is_normalization_boundary(char)
        for char in set(_NON_LATIN_PATTERN.findall(text))
    )


def _get_word_pattern(pre_tokenizer_config: dict) -> str:
    match pre_tokenizer_config.get("pretokenizers", [pre_tokenizer_config]):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "only byte-level tokenizers that find their words by one pattern are supported"
    )
