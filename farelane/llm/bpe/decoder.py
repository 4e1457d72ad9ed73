"""Incremental BPE decoding that accepts tokens in chunks of any size and emits only complete characters."""

import codecs
from collections.abc import Iterable
from itertools import repeat
from typing import NamedTuple

from farelane.llm.bpe.vocabulary import Vocabulary


class DecodingRules(NamedTuple):
    """The output bytes for each token id, and the trailing separator to strip from the last token."""

    outputs: dict[int, bytes]
    separator: bytes


def build_decoding_rules(
    vocabulary: Vocabulary, readable: bool = False
) -> DecodingRules:
    """Build the decoding rules specified by the tokenizer file, or always decode to plain text if ``readable`` is set.

    If the file defines no decoder, the raw token strings are joined with spaces. When decoding such a file's
    tokens to plain text, the end-of-word suffix becomes a space.
    """
    if not readable and not vocabulary.has_decoder:
        return DecodingRules(
            {
                token_id: token.encode() + b" "
                for token_id, token in vocabulary.spellings.items()
            },
            b" ",
        )
    separator = b" " if vocabulary.word_ends else b""
    end_ids = vocabulary.word_ends | set(vocabulary.specials.values())
    return DecodingRules(
        vocabulary.contents
        | {token_id: vocabulary.contents[token_id] + separator for token_id in end_ids},
        separator,
    )


class StreamDecoder:
    """Incrementally decode one token sequence, buffering at most three bytes: an incomplete character or a separator.

    Unknown and null ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, rules: DecodingRules) -> None:
        self._rules = rules
        self._pending = b""

    def feed(self, token_ids: Iterable[int | None]) -> str:
        """Consume more tokens and return the characters they complete."""
        data = self._pending + b"".join(
            map(self._rules.outputs.get, token_ids, repeat(b""))
        )
        stripped = data.removesuffix(self._rules.separator)
        text, consumed = codecs.utf_8_decode(
            stripped, "replace", len(stripped) < len(data)
        )
        self._pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any incomplete character and reset the decoder for the next sequence."""
        remaining, self._pending = (
            self._pending.removesuffix(self._rules.separator),
            b"",
        )
        return remaining.decode(errors="replace")
