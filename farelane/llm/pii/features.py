"""Extract format and context features from candidate spans for the boosted tree classifier."""

import ipaddress
import re
from itertools import pairwise

from farelane.llm.pii.candidates import PII_TYPES, Span, extract_domain_labels, is_card

_CONTEXT_CHARS = 40

# English, German, French and Spanish cue words for each PII type, followed by cue words for non-PII numbers.
CUE_WORDS = {
    "email": "email mail contact write kontakt courriel correo".split(),
    "ip": "ip ipv6 host client address adresse dirección".split(),
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split(),
    "phone": [
        *"phone tel telephone call mobile cell fax telefon handy téléphone portable teléfono móvil".split(),
        *"dial hotline landline sms telefonnummer rufnummer tél celular".split(),
        *[
            "my number",
            "her number",
            "his number",
            "reach me",
            "text me",
            "meine nummer",
            "mon numéro",
            "mi número",
        ],
    ],
}
OTHER_CUE_WORDS = (
    "order invoice ticket tracking serial isbn sku part id ref reference version build release commit total price "
    "population timestamp date page bestellung rechnung commande facture pedido factura"
).split()

# Common top-level domains, and words that follow "at" in ordinary prose rather than in an email address.
TOP_LEVEL_DOMAINS = "com org net edu gov info io eu uk de fr es ch nl ca au".split()
DETERMINERS = (
    "a an the this that each every any some one my your his her its our their".split()
)

_CUE_KIND_BY_WORD = {
    word: kind for kind, words in CUE_WORDS.items() for word in words
} | dict.fromkeys(OTHER_CUE_WORDS, "other")
_WORD = re.compile(r"[^\W_]+")
_GROUP = re.compile(r"[0-9]+")
_DIGIT_MASK_TABLE = str.maketrans("123456789", "0" * 9)
_RUN_BEFORE = re.compile(r"[0-9]\)? \Z")
_RUN_AFTER = re.compile(r" \(?[0-9]")
_DATE = re.compile(
    r"\b(?:(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d)\b"
)
_YEARS = re.compile(r"\(?(?:1\d|20)\d\d(?:\D+(?:1\d|20)\d\d)+")
_EMAIL_DOMAIN = re.compile(
    r".*\W(?!png$|jpe?g$|gif$|svg$|js$|css$)[^\W\d]{2,}", re.IGNORECASE | re.DOTALL
)


def extract_span_features(text: str, span: Span, run: re.Match) -> list[float]:
    """Return a span's feature vector. Context is limited to ``_CONTEXT_CHARS`` on each side and before its run."""
    value = text[span.start : span.end]
    before, before_run = (
        text[max(start - _CONTEXT_CHARS, 0) : start]
        for start in (span.start, run.start())
    )
    after = text[span.end : span.end + _CONTEXT_CHARS]
    return [
        *_format_features(span.kind, value),
        *_context_features(span.kind, before_run, before, after),
        *_list_features(span.kind, value, before, after),
        # Whether the parts of the run before and after the span divide evenly into items of the same length.
        *(
            remaining % (len(value) + 1) == 0
            for remaining in (span.start - run.start(), run.end() - span.end)
        ),
    ]


def _format_features(kind: str, value: str) -> list[float]:
    groups = _GROUP.findall(value)
    lengths = [len(group) for group in groups] or [0]
    return [
        PII_TYPES.index(kind),
        _is_well_formed(kind, value),
        sum(lengths),
        len(groups),
        lengths[0],
        lengths[-1],
        max(lengths),
        min(lengths),
        lengths[len(lengths) // 2],
        int(groups[0][0]) if groups else -1,
        _DATE.search(value) is not None or _YEARS.fullmatch(value) is not None,
        value.count("(") - value.count(")"),
        *map(value.count, " -./(+"),
        value.count(" - ") + value.count(" / "),
    ]


def _is_well_formed(kind: str, value: str) -> bool:
    if kind == "email":
        domain = extract_domain_labels(value)
        if len(domain) < 2 or (
            " at " in value.lower()
            and (domain[0] in DETERMINERS or domain[-1] not in TOP_LEVEL_DOMAINS)
        ):
            return False
        return _EMAIL_DOMAIN.fullmatch(value) is not None and (" @" in value) == (
            "@ " in value
        )
    if kind == "ip" and ":" not in value:
        octets = _GROUP.findall(value)
        return len(octets) == 4 and all(
            len(octet) <= 3 and int(octet) <= 255 for octet in octets
        )
    if kind == "ip":
        try:
            return int(ipaddress.IPv6Address(value)) >= 1 << 124
        except ValueError:
            return False
    return kind == "card" and is_card(value)


def _context_features(
    kind: str, before_run: str, before: str, after: str
) -> list[float]:
    bigrams = pairwise(["", *_WORD.findall(before_run.lower())])
    cues = [
        _CUE_KIND_BY_WORD.get(f"{prev_word} {word}") or _CUE_KIND_BY_WORD.get(word)
        for prev_word, word in bigrams
    ][::-1]
    pii_cue_distance, other_cue_distance = (
        cues.index(cue) if cue in cues else _CONTEXT_CHARS for cue in (kind, "other")
    )
    return [
        pii_cue_distance,
        other_cue_distance,
        pii_cue_distance < other_cue_distance,
        before[-1:].isalnum() or after[:1].isalnum(),
        before[-1:] == "#"
        or any(symbol in before[-2:] + after[:2] for symbol in "$€£"),
        any(char.isdigit() for char in before[-3:] + after[:3]),
    ]


def _list_features(kind: str, value: str, before: str, after: str) -> list[float]:
    """Return features that distinguish a list item from a window that straddles two items.

    On each side of a real item, the run either ends or continues with an item of the same format.
    """
    sides = [
        (_RUN_BEFORE.search(before[-3:]), before[-len(value) - 1 : -1]),
        (_RUN_AFTER.match(after), after[1 : len(value) + 1]),
    ]
    neighbours = [neighbour for continuation, neighbour in sides if continuation]
    same_format = [
        neighbour
        for neighbour in neighbours
        if neighbour.translate(_DIGIT_MASK_TABLE) == value.translate(_DIGIT_MASK_TABLE)
    ]
    return [
        *(continuation is not None for continuation, _ in sides),
        len(neighbours) - len(same_format),
        len(neighbours) - sum(neighbour[0] == value[0] for neighbour in same_format),
        len(neighbours)
        - sum(_is_well_formed(kind, neighbour) for neighbour in same_format),
    ]
