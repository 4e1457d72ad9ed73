"""Synthetic training data for the default model. All numbers and addresses are randomly generated."""

import random
import string

from farelane.llm.pii.candidates import Span, is_card
from farelane.llm.pii.features import CUE_WORDS, OTHER_CUE_WORDS

# Template placeholders: # is any digit, N is 2 to 9, H is a hexadecimal digit and W is a word.
# Labelled as PII, except for card and phone numbers that follow a non-PII cue word such as "order".
_DISTINCTIVE_TEMPLATES = {
    "email": [
        "W [at] W [dot] com",
        "W.W(at)W.org",
        "W @ W.net",
        "Wé@W.fr",
        "W.ñW@Wü.de",
        "W## {at} W {dot} co.uk",
        "d'W@W.com",
        "W at W dot com",
        "W dot W# at W dot ac dot uk",
        "W@W dot net",
    ],
    "ip": [
        "2HHH:HHH:HHHH:HHHH:HH:HHHH:HHHH:HHH",
        "2001:db8::HHHH:H",
        "fe80::HHH:HHHH:HHHH:HHHH",
        "1##[.]N#[.]#[.]1##",
        "N#.1##.N#(.)N",
        "1#[dot]#[dot]N#[dot]N#",
    ],
    "card": ["4### #### #### ####", "5###-####-####-####", "37## ###### #####"],
    "phone": [
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-8##-N##-####",
        "0# ## ## ## ##",
        "0#.##.##.##.##",
        "0N# #### ####",
        "0N## N######",
        "0N##/N######",
        "(0N#) N### ####",
        "(+N#) N## ### ###",
        "00N# N## ### ####",
        "0N## / N## ## ##",
        "0N# - N### ####",
        "N## - N## - ####",
    ],
}
# Labelled as PII only after a matching cue word such as "phone", or if the value is a valid card number.
_AMBIGUOUS_TEMPLATES = {
    "card": ["N###############", "N##############", "N### #### #### ####"],
    "phone": [
        "N#########",
        "N##-####",
        "N## ### ###",
        "N## ## ## ##",
        "0N#########",
        "N## N## ####",
    ],
}
# Card number formats that are identified by their Luhn check digit.
_CHECKSUM_TEMPLATES = ["N###############", "4### #### #### ####", "5###.####.####.####"]
# Digit sequences that are split into arbitrary groups. These also need a matching cue word to count as PII.
_UNGROUPED_TEMPLATES = {
    "card": [
        "4###############",
        "5###############",
        "N###############",
        "37#############",
    ],
    "phone": [
        "N#######",
        "N########",
        "0N########",
        "0N#########",
        "00N#N########",
        "00N#N#########",
    ],
}
# Negative examples: dates, times, amounts, versions, codes, lists and file names.
_NON_PII_TEMPLATES = [
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/2#/20##",
    "20##-1#-2# 1#:3#:4#",
    "1#:2#:3#",
    "19##-20##",
    "19## 19## 20##",
    "N.###.###",
    "N# ### ###",
    "N.###.###.###",
    "N#.######",
    "N##.#######",
    "N#.#####, N#.#####",
    "#.##.####.###",
    "978-#-##-######-#",
    "978##########",
    "1#########",
    "1############",
    "HH:HH:HH:HH:HH:HH",
    "# # # # # # # #",
    "## ## ## ## ## ## ##",
    "### ### ### ### ###",
    "N####-####",
    "$N######",
    "N######.## €",
    "H" * 40,
    "W#########W",
    "W@2x.png",
    "W@#.##.#",
    "W @W.W",
    "N @ #.##",
    "W[#::N]",
    "N##.N##.9##.###",
    "N######",
    "N#######",
    "W at the dot com",
    "W at a dot W",
    "W at W dot W",
    "W dot W at W",
    "N[.]##",
    "1#[.]#[.]#",
    "N##[.]9##[.]#[.]#",
    "19## - 20##",
    "N# 000 - N# 000",
    "N### / N###",
    "N## - N###",
    "1#.0N. - 2#.0N.20##",
    *(
        " ".join([token] * count)
        for token in ("##", "19##", "20##", "####")
        for count in (11, 16)
    ),
]


def generate_example_texts(
    count: int = 6000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate pairs of a text and its PII spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    scenario = rng.choices(
        ["telling", "plain", "checked", "harmless", "listed", "regrouped"],
        [7, 5, 1, 7, 3, 3],
    )[0]
    if scenario == "listed":
        return _generate_list_example(rng)
    cue_type = rng.choices(
        ["own", "none", "other"], [8 if scenario == "regrouped" else 2, 3, 1]
    )[0]
    suffix = rng.choice(["", "", ".", ",", "!", ")"])
    if scenario == "telling":
        kind = rng.choice(["email", "ip", "card", "phone", "phone", "phone"])
        value = _fill_template(rng, rng.choice(_DISTINCTIVE_TEMPLATES[kind]))
        is_pii = cue_type != "other" or kind not in _AMBIGUOUS_TEMPLATES
    elif scenario == "plain":
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        value = _fill_template(rng, rng.choice(_AMBIGUOUS_TEMPLATES[kind]))
        is_pii = cue_type == "own" or is_card(value)
    elif scenario == "checked":
        kind = "card"
        value = _generate_valid_card(rng, rng.choice(_CHECKSUM_TEMPLATES))
        is_pii = True
        suffix = _fill_template(
            rng, rng.choice(["", " 0N/2#", " ###", " N###########"])
        )
    elif scenario == "regrouped":
        kind = rng.choice(list(_UNGROUPED_TEMPLATES))
        template = rng.choice(_UNGROUPED_TEMPLATES[kind])
        value = _regroup_digits(
            rng,
            (
                _generate_valid_card(rng, template)
                if kind == "card"
                else _fill_template(rng, template)
            ),
        )
        is_pii = cue_type == "own"
        if kind == "card":
            suffix = _fill_template(
                rng, rng.choice([suffix, " 1# 2#", " 0N 2# ###", " ###"])
            )
    else:
        kind = None
        value = _fill_template(rng, rng.choice(_NON_PII_TEMPLATES))
        is_pii = False

    cues = {"own": CUE_WORDS.get(kind), "other": OTHER_CUE_WORDS}.get(cue_type)
    prefix = _fill_template(rng, "W " * rng.randint(0, 6))
    if cues:
        prefix += rng.choice(cues) + _fill_template(
            rng, rng.choice([" ", ": ", " W ", " W W ", " W W W: "])
        )
    text = prefix + value + suffix + _fill_template(rng, " W" * rng.randint(0, 6))
    return text, [Span(kind, len(prefix), len(prefix) + len(value))] if is_pii else []


def _generate_list_example(rng: random.Random) -> tuple[str, list[Span]]:
    """Generate a space-separated list of card or phone numbers, optionally surrounded by unrelated numbers."""
    kind = rng.choice(["card", "phone"])
    has_cue = rng.choice([True, False])
    noise_template, max_noise = rng.choice(["N", "N#", "N##", "N####"]), rng.choice(
        [0, 0, 4]
    )
    # An ambiguous phone number has no check digit, so finding its start requires a cue word and no surrounding noise.
    ambiguous = (
        _AMBIGUOUS_TEMPLATES[kind]
        if kind == "card" or (has_cue and not max_noise)
        else []
    )
    templates = rng.choice(
        [[rng.choice(_DISTINCTIVE_TEMPLATES[kind] + ambiguous)]] * 3
        + [_DISTINCTIVE_TEMPLATES[kind]]
    )
    text = _fill_template(rng, "W " * rng.randint(0, 6))
    spans = []
    text += f"{rng.choice(CUE_WORDS[kind])}: " * has_cue + _fill_template(
        rng, f"{noise_template} " * rng.randint(0, max_noise)
    )
    for template in rng.choices(templates, k=rng.randint(1, 6)):
        value = (
            _generate_valid_card(rng, template)
            if kind == "card"
            else _fill_template(rng, template)
        )
        spans.append(Span(kind, len(text), len(text) + len(value)))
        text += f"{value} "
    return (
        text
        + _fill_template(
            rng,
            f"{noise_template} " * rng.randint(0, max_noise) + "W " * rng.randint(0, 6),
        ),
        spans,
    )


def _regroup_digits(rng: random.Random, digits: str) -> str:
    sizes = rng.choice([[1], [2], [2], [3], [1, 2, 2], [2, 3, 4]])
    groups = []
    while digits:
        size = rng.choice(sizes)
        groups.append(digits[:size])
        digits = digits[size:]
    return " ".join(groups)


def _generate_valid_card(rng: random.Random, template: str) -> str:
    value = ""
    while not is_card(value):
        value = _fill_template(rng, template)
    return value


def _fill_template(rng: random.Random, template: str) -> str:
    alphabets = {
        "#": string.digits,
        "N": "23456789",
        "H": "0123456789abcdef",
        "W": string.ascii_lowercase,
    }
    expanded = "".join(
        char * rng.randint(3, 8) if char == "W" else char for char in template
    )
    return "".join(rng.choice(alphabets.get(char, char)) for char in expanded)
