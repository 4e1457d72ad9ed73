"""Load a byte-level BPE vocabulary from a JSON file in the ``tokenizers`` library format."""

import json
import os
from itertools import repeat
from pathlib import Path

from farelane.llm.bpe.words import PreTokenizer

# Byte-level vocabularies map these bytes to the same Latin-1 characters, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): b for n, b in enumerate(_NON_PRINTABLE_BYTES)
}

# No token is longer than the lookahead, so a window of more than twice that length always emits a token.
_WINDOW_LOOKAHEADS = 3


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class Vocabulary:
    """BPE tokens and merge rules. Raises ``ValueError`` if the file uses options incompatible with streaming.

    Attributes:
        rules: the pre-tokenizer that normalizes text and splits it into words.
        spellings: the token string for each id, as written in the file.
        contents: the decoded bytes for each id.
        word_ends: the ids of tokens with the end-of-word suffix.
        specials: the id for each special token, a string that always encodes as a single token.
        lookahead: the number of bytes that must follow a token in its word before later input cannot change it.
        has_decoder: whether the file defines a decoder to convert tokens back to bytes.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_bpe_options(config)
        model = config["model"]
        self.rules = PreTokenizer(config)
        self.has_decoder = config["decoder"] is not None
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner = [vocab[char] for char in alphabet]
        self._final = [vocab[char + suffix] for char in alphabet]

        self.spellings = {
            token_id: token for token, token_id in (vocab | self.specials).items()
        }
        self.word_ends = {
            token_id
            for token, token_id in vocab.items()
            if suffix and token.endswith(suffix)
        }
        self.contents = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token.removesuffix(suffix)))
            for token, token_id in vocab.items()
        }
        self.contents |= {
            token_id: token.encode() for token, token_id in self.specials.items()
        }
        self.lookahead = self._sufficient_lookahead()

    def transduce(self, word: bytes, is_complete: bool) -> tuple[list[int], bytes]:
        """Encode a word or word prefix, returning its stable tokens and the bytes that are still pending.

        A sliding window moves along the word and emits the tokens followed by at least ``lookahead`` bytes.
        """
        tokens, start, window_size = [], 0, _WINDOW_LOOKAHEADS * self.lookahead
        while len(word) - start > window_size:
            limit = start + window_size - self.lookahead
            for token_id in self._merge(
                [self._inner[byte] for byte in word[start : start + window_size]]
            ):
                if start + len(self.contents[token_id]) > limit:
                    break
                start += len(self.contents[token_id])
                tokens.append(token_id)
        if not is_complete:
            return tokens, word[start:]
        return (
            tokens
            + self._merge(
                [*map(self._inner.__getitem__, word[start:-1]), self._final[word[-1]]]
            ),
            b"",
        )

    def _merge(self, tokens: list[int]) -> list[int]:
        """Repeatedly merge the lowest-rank pair, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        unranked = len(self._merges)
        ranks = [*map(get_rank, zip(tokens, tokens[1:]), repeat(unranked)), unranked]
        while (rank := min(ranks)) < unranked:
            i = ranks.index(rank)
            tokens[i] = merged = self._merges[rank][2]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], merged), unranked)
            if i + 1 < len(tokens):
                ranks[i] = get_rank((merged, tokens[i + 1]), unranked)
        return tokens

    def _sufficient_lookahead(self) -> int:
        """Bound how many trailing bytes later input can affect (based on Berglund and van der Merwe, 2023).

        Initially only the last byte is unstable, since it may or may not end its word. Merges apply in rank
        order. If a merge's right token can be the first unstable token, its left token becomes unstable too.
        ``max_unstable`` maps each token to the maximum length in bytes of an unstable suffix starting with it.
        """
        max_unstable = dict.fromkeys(self._inner + self._final, 1)
        for left, right, merged in self._merges:
            if (
                left not in max_unstable
                or right not in max_unstable
                or merged in max_unstable
            ):
                raise ValueError(
                    "every merge must make a new token out of tokens made before"
                )
            max_unstable[left] = max_unstable[merged] = max(
                max_unstable[left], max_unstable[right] + len(self.contents[left])
            )
        return max(
            max(num_bytes, len(self.contents[token_id]))
            for token_id, num_bytes in max_unstable.items()
        )


def _validate_bpe_options(config: dict) -> None:
    if config["model"].get("type", "BPE") != "BPE":
        raise ValueError("only BPE tokenizers are supported")
    for section in (config["model"], *config["added_tokens"]):
        for option in (
            "dropout",
            "continuing_subword_prefix",
            "ignore_merges",
            "single_word",
            "lstrip",
            "rstrip",
        ):
            if section.get(option):
                raise ValueError(f"the tokenizer option {option} is not supported")
