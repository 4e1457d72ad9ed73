"""Find strict PII matches by format alone, and generate overlapping candidate spans for the classifier.

Every search runs in time linear in the text length, even on long runs of digits or letters.
"""

import re
import unicodedata
from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII type and its offsets in code points; the end is exclusive."""

    kind: str
    start: int
    end: int


# Prefilter: a text that does not match this pattern cannot contain a span of any type.
TRIGGER_PATTERN = (
    "[0-9@\uff01-\uff5e]|" + r"[\[({<](?i:at)[\])}>]|[ \[({<](?i:dot)[ \])}>]"
)

# Typographic variants of ASCII characters: hyphens, no-break and fixed-width spaces, and full-width forms.
_TYPOGRAPHIC_CHAR_PATTERN = re.compile(
    r"[\u2010-\u2012\u00a0\u2000-\u200a\u202f\u3000\uff01-\uff5e]"
)

# A match can only start at the end of the previous match or at the start of a run of local-part characters.
_EMAIL_BODY_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_HERE = re.compile(_EMAIL_BODY_PATTERN)
_EMAIL_LATER = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_BODY_PATTERN}")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r" ?@ ?| ?[\[({<]at[\])}>] ?"
_DOT = r"\.| ?[\[({<]dot[\])}>] ?"
# A local part continues past an apostrophe between two letters, and past a spelled-out dot.
_LOCAL_PART_START_PATTERN = (
    r"(?<![\w.%+-])(?!(?<=\w['’])\w)(?<!\w dot )(?<!dot[\])}>])(?<!dot[\])}>] )"
)
_LOCAL_PART_PATTERN = (
    rf"{_LOCAL_PART_START_PATTERN}[\w.%+-]++(?:(?<=\w)['’]\w[\w.%+-]*+)*+"
)
_LOOSE_EMAIL_PATTERN = re.compile(
    rf"{_LOCAL_PART_PATTERN}(?:{_AT})[\w-]+(?:(?:{_DOT})[\w-]+)+", re.IGNORECASE
)
_AT_HINT_PATTERN = re.compile(r"[@\[({<]")
# Each side of the at sign is a sequence of words separated by dots, which may be spelled out.
_SPELLED_DOT_PATTERN = re.compile(r"[ \[({<](?:dot|Dot|DOT)[ \])}>]")
_WORD_SEPARATOR_PATTERN = rf"{_DOT}| dot |['’](?=\w\w)"
_DOTTED_WORDS_PATTERN = re.compile(
    rf"(?<![\w%+-])(?!at[ \])}}>])[\w%+-]+(?:(?:{_WORD_SEPARATOR_PATTERN})[\w%+-]+)*",
    re.IGNORECASE,
)
_ANY_AT_PATTERN = re.compile(rf"{_AT}| at ", re.IGNORECASE)
# Defanged addresses wrap their dots in brackets to prevent auto-linking.
_OBFUSCATED_DOT_PATTERN = re.compile(r"[\[({](?:\.|dot)[\])}]", re.IGNORECASE)
_DOTTED_NUMBERS_PATTERN = re.compile(
    rf"[0-9]+(?:(?:\.|{_OBFUSCATED_DOT_PATTERN.pattern})[0-9]+)*", re.IGNORECASE
)
_IPV6_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
)
_NUMBER_RUN_PATTERN = re.compile(
    r"\(?\+?[0-9]+(?:(?:[ ./-]| [/-] | ?\(|\)[ -]?)[0-9]+)*"
)
_RUN_PART_PATTERN = re.compile(r"[^ /-][^ ]*")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")

# Valid digit counts for each numeric PII type.
_DIGIT_COUNT_RANGES = {"card": range(13, 20), "phone": range(7, 16)}
_MAX_DIGITS = max(lengths[-1] for lengths in _DIGIT_COUNT_RANGES.values())


def find_strict_spans(text: str) -> list[Span]:
    """Return valid spans in a standard format, ordered by type and start. Spans of different types may overlap.

    Matches emails like a@b.c, IPv4 addresses with octets up to 255, runs of 13 to 19 digits with a valid Luhn
    checksum, and 9 to 15 digits after a plus sign. Substrings of a match that fails validation are not retried.
    """
    spans, pos = [], 0
    while text.find("@", pos) >= 0 and (
        match := _EMAIL_HERE.match(text, pos) or _EMAIL_LATER.search(text, pos)
    ):
        spans.append(Span("email", *match.span()))
        pos = match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match.group())
        ]
    return spans


def normalize_typography(text: str) -> str:
    """Convert typographic spaces, hyphens and full-width characters to ASCII, preserving character offsets."""

    def to_ascii(match: re.Match) -> str:
        return (
            "-"
            if unicodedata.category(match.group()) == "Pd"
            else unicodedata.normalize("NFKC", match.group())
        )

    return text if text.isascii() else _TYPOGRAPHIC_CHAR_PATTERN.sub(to_ascii, text)


def find_candidate_spans(text: str) -> Iterator[tuple[Span, re.Match]]:
    """Yield every span that loosely resembles PII, paired with the match for the full run of text it came from.

    In a run of space-separated numbers, every window with a valid digit count is yielded, however many groups it has.
    """
    if _AT_HINT_PATTERN.search(text):
        yield from (
            (Span("email", *run.span()), run)
            for run in _LOOSE_EMAIL_PATTERN.finditer(text)
        )
    if _SPELLED_DOT_PATTERN.search(text):
        yield from _find_spelled_out_emails(text)
    if _OBFUSCATED_DOT_PATTERN.search(text):
        obfuscated_runs = (
            run
            for run in _DOTTED_NUMBERS_PATTERN.finditer(text)
            if _OBFUSCATED_DOT_PATTERN.search(run.group())
        )
        yield from ((Span("ip", *run.span()), run) for run in obfuscated_runs)
    if ":" in text:
        yield from (
            (Span("ip", *run.span()), run)
            for run in _IPV6_CANDIDATE_PATTERN.finditer(text)
            if extract_digits(run.group())
        )
    for run in _NUMBER_RUN_PATTERN.finditer(text):
        window_starts, digit_count = deque(), 0
        for part in _RUN_PART_PATTERN.finditer(text, *run.span()):
            window_starts.append((part.start(), digit_count))
            digit_count += len(extract_digits(part.group()))
            while window_starts and digit_count - window_starts[0][1] > _MAX_DIGITS:
                window_starts.popleft()
            for start, digits_before in window_starts:
                kinds = (
                    kind
                    for kind, lengths in _DIGIT_COUNT_RANGES.items()
                    if digit_count - digits_before in lengths
                )
                yield from ((Span(kind, start, part.end()), run) for kind in kinds)


def _find_spelled_out_emails(text: str) -> Iterator[tuple[Span, re.Match]]:
    """Yield emails with a spelled-out "dot" on either side of the at sign, each with its local part as the run."""
    for local_part, domain in pairwise(_DOTTED_WORDS_PATTERN.finditer(text)):
        start, end = local_part.start(), domain.end()
        if _ANY_AT_PATTERN.fullmatch(
            text, local_part.end(), domain.start()
        ) and _SPELLED_DOT_PATTERN.search(text, start, end):
            yield Span("email", start, end), local_part


def extract_domain_labels(address: str) -> list[str]:
    """Return the lowercase domain labels of a candidate email, handling obfuscated at signs and dots."""
    return re.split(f"{_DOT}| dot ", _ANY_AT_PATTERN.split(address.lower())[-1])


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NON_DIGIT_PATTERN.sub("", text)


def is_card(number: str) -> bool:
    """Return whether the number has 13 to 19 digits and a valid Luhn checksum."""
    digits = extract_digits(number)
    if len(digits) not in _DIGIT_COUNT_RANGES["card"]:
        return False
    return (
        sum(
            sum(divmod(int(digit) << (i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ip(number: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in number.split("."))
    )


def _is_phone(number: str) -> bool:
    return 9 <= len(extract_digits(number)) <= 15
