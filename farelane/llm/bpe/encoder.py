"""Incremental BPE encoding that accepts text in chunks and emits each token once later input cannot change it.

Tokens are returned packed as little-endian unsigned 32-bit integers.
"""

import re
import struct
from collections.abc import Iterator

from farelane.llm.bpe.vocabulary import Vocabulary
from farelane.llm.bpe.words import is_normalization_boundary

# Upper bound on the lookahead of the pre-tokenization patterns, whose longest literal is 'll.
_SPLIT_MARGIN = 4

_CHUNK_CHARS = 1 << 14
_MAX_CACHED_WORD_CHARS = 32
_MAX_CACHED_WORDS = 600_000


class StreamEncoder:
    """Encode texts one at a time, optionally in chunks. The tokens do not depend on the chunk boundaries.

    Between chunks, the encoder buffers a few characters and at most ``3 * lookahead`` bytes of the current word,
    regardless of its length. Only a run of combining marks is buffered in full, because normalization reorders it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._rules = vocabulary.rules
        self._whole_words = _WordCache(vocabulary)
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._special_chars = max(map(len, special_tokens), default=1)
        self.reset()

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._raw) + len(self._normal) + len(self._open_word)

    def reset(self) -> None:
        """Discard any buffered input."""
        self._raw, self._normal, self._open_word = "", "", b""

    def encode(self, text: str) -> Iterator[bytes]:
        """Encode a complete text, yielding the packed tokens chunk by chunk."""
        self.reset()
        for start in range(0, len(text), _CHUNK_CHARS):
            encode_chunk = (
                self.feed if start + _CHUNK_CHARS < len(text) else self.finish
            )
            yield encode_chunk(text[start : start + _CHUNK_CHARS])

    def feed(self, chunk: str) -> bytes:
        """Consume a chunk and return the new tokens that later input cannot change."""
        tokens = self._through_specials(chunk, self._special_chars)
        limit = len(self._raw) - self._special_chars
        boundary = next(
            (
                i
                for i in range(limit, max(limit - len(chunk) - 1, 0), -1)
                if is_normalization_boundary(self._raw[i])
            ),
            0,
        )
        self._normal += self._rules.normalize(self._raw[:boundary])
        self._raw = self._raw[boundary:]
        return tokens + self._through_words(len(self._normal) - _SPLIT_MARGIN)

    def finish(self, chunk: str = "") -> bytes:
        """Consume the final chunk and return all remaining tokens."""
        tokens = self._through_specials(chunk, 0)
        remaining, self._raw = self._raw, ""
        return tokens + self._close(remaining)

    def _through_specials(self, chunk: str, margin: int) -> bytes:
        """Encode the input through the last special token, which is safe because each one terminates the preceding text."""
        raw, consumed, tokens = self._raw + chunk, 0, []
        for match in self._special.finditer(raw):
            if match.start() > len(raw) - margin:
                break
            tokens += [
                self._close(raw[consumed : match.start()]),
                _pack_tokens([self._vocabulary.specials[match.group()]]),
            ]
            consumed = match.end()
        self._raw = raw[consumed:]
        return b"".join(tokens)

    def _close(self, text: str) -> bytes:
        self._normal += self._rules.normalize(text)
        return self._through_words(len(self._normal))

    def _through_words(self, limit: int) -> bytes:
        """Encode the words that end by ``limit``, buffering just enough of the next to resume splitting inside it."""
        text = self._normal
        words = self._rules.split(text)
        partial_start = len(text)
        while (
            words
            and (start := text.rfind(words[-1], 0, partial_start)) + len(words[-1])
            > limit
        ):
            partial_start = start
            words.pop()
        resumed_tokens = (
            self._extend_word(words.pop(0), is_complete=True)
            if words and self._open_word
            else b""
        )
        word_tokens = b"".join(map(self._whole_words.__getitem__, words))
        buffer_start = max(partial_start, limit - _SPLIT_MARGIN)
        self._normal = text[buffer_start:]
        return (
            resumed_tokens
            + word_tokens
            + self._extend_word(text[partial_start:buffer_start], is_complete=False)
        )

    def _extend_word(self, suffix: str, is_complete: bool) -> bytes:
        tokens, self._open_word = self._vocabulary.transduce(
            self._open_word + suffix.encode(), is_complete
        )
        return _pack_tokens(tokens)


class _WordCache(dict):
    """A bounded cache from complete words to packed tokens. Long words are encoded but not cached."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        tokens = _pack_tokens(
            self._vocabulary.transduce(word.encode(), is_complete=True)[0]
        )
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = tokens
        return tokens


def _pack_tokens(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)
