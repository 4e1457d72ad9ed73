"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random
from statistics import mean

import pytest

from farelane.llm.pii.candidates import (
    PII_TYPES,
    find_strict_spans,
    normalize_typography,
    find_candidate_spans,
)
from farelane.llm.pii.examples import generate_example_texts
from farelane.llm.pii.model import default_pii_model, train_pii_model
from farelane.llm.pii.redaction import redact_pii
from farelane.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_corpus,
    collect_by_doc_id,
    make_texts_df,
    with_passthrough_columns,
)
from tests.odd_tables import make_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid(kind, match.group())
    ]


@pytest.fixture(scope="module")
def model():
    return default_pii_model()


def redacted(spark, texts, model):
    return collect_by_doc_id(redact_pii(make_texts_df(spark, texts), model), "redacted")


def test_strict_spans_match_reference_patterns():
    rng, seen_kinds = Random(1), set()
    fragments = [
        *"@.+- (_é017",
        "a",
        "a@b.c",
        "255",
        "256",
        "0001",
        "1.2.3.4",
        "4111111111111111",
        "+49 30",
        "5550",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        assert find_strict_spans(text) == plain_spans(text), text
        seen_kinds |= {span.kind for span in find_strict_spans(text)}
    assert seen_kinds == set(PII_TYPES)


def test_unicode_variants_are_treated_like_ascii(spark, model):
    cases = {
        "😀\u00a0card 4111\u00a01111\u00a01111\u00a01111\u202f!": "😀\u00a0card [CARD]\u202f!",
        "phone 415\u2011555\u20110132": "phone [PHONE]",
        "tel +33\u202f1\u202f99\u202f00\u202f12\u202f34": "tel [PHONE]",
        "phone ４１５－５５５－０１３２": "phone [PHONE]",
        "write to jo＠example．org": "write to [EMAIL]",
    }
    non_pii = [
        "we sold 1\u00a0200\u00a0000\u00a0000 units",
        "on 2023\u201102\u201122",
        "in 1990–1991",
    ]
    assert redacted(spark, [*cases, *non_pii], model) == [*cases.values(), *non_pii]


def test_normalize_typography_preserves_character_offsets():
    all_chars = "".join(map(chr, range(0x11000)))
    assert all(
        new == old or new.isascii()
        for old, new in zip(all_chars, normalize_typography(all_chars), strict=True)
    )


def test_redaction_depends_on_format_and_context(spark, model):
    cases = {
        "😀 jo@example.org, 203.0.113.9 and +1 (415) 555-0134.": "😀 [EMAIL], [IP] and [PHONE].",
        "Try (415) 555-0134 or jo [at] example [dot] org.": "Try [PHONE] or [EMAIL].",
        "4111111111111111 4012888888881881 from 2001:db8::8a2e:370:7334": "[CARD] [CARD] from [IP]",
        "Phone: 4155550134": "Phone: [PHONE]",
        "card 4111 1111 1111 1112": "card [CARD]",
    }
    non_pii = [
        "Order: 4155550134",
        "On 2021-03-04 12:30:11, ISBN 978-3-16-148410-0, 1914-1918, pi 3.14159265",
    ]
    assert redacted(spark, [*cases, *non_pii], model) == [*cases.values(), *non_pii]


def test_finds_candidates_inside_long_digit_sequence():
    # The numbers are synthetic.
    padding = "12 " * 1000
    for kind, number in [
        ("card", "4012 8888 8888 1881"),
        ("phone", "0033 1 99 00 12 34"),
    ]:
        assert (kind, len(padding), len(padding + number)) in dict(
            find_candidate_spans(f"{padding}{number} {padding}")
        )


def test_redacts_every_card_and_phone_in_space_separated_list(spark, model):
    # The numbers are synthetic.
    cards = [
        "4111 1111 1111 1111",
        "4012 8888 8888 1881",
        "5555 5555 5555 4444",
        "6011 0009 9013 9424",
    ]
    number_lists = [("[CARD]", cards[:3]), ("[CARD]", cards * 25)]
    for template in ("(415) 555-01{}", "020 7946 00{}", "01 99 71 12 {}"):
        number_lists.append(
            ("[PHONE]", [template.format(suffix) for suffix in range(10, 40)])
        )
    cases = {
        " ".join(numbers): " ".join([tag] * len(numbers))
        for tag, numbers in number_lists
    }
    cases[f"1 2 3 4 5 6 7 {cards[1]} 1 2 3 4 5 6 7"] = (
        "1 2 3 4 5 6 7 [CARD] 1 2 3 4 5 6 7"
    )
    non_pii = [
        " ".join(map(str, numbers)) for numbers in (range(1, 200), range(1900, 2030))
    ]
    assert redacted(spark, [*cases, *non_pii], model) == [*cases.values(), *non_pii]


def test_redacts_numbers_with_many_digit_groups_and_long_emails(spark, model):
    cases = {
        "phone: 00 33 1 99 00 12 34": "phone: [PHONE]",
        "card 41 11 11 11 11 11 11 11 12 25": "card [CARD] 12 25",
        "call 0 2 0 7 9 4 6 0 0 1 8 today": "call [PHONE] today",
        f"to {'jo.' * 100}e [at] example [dot] org": "to [EMAIL]",
    }
    assert redacted(spark, cases, model) == list(cases.values())


def test_redacts_obfuscated_pii_but_not_similar_text(spark, model):
    cases = {
        "ask jane at example dot org today": "ask [EMAIL] today",
        "Look at Jane DOT Roe AT mail DOT example DOT com.": "Look at [EMAIL].",
        "jane [dot] roe [at] example [dot] org": "[EMAIL]",
        "sean dot o'brien@example.org": "[EMAIL]",
        "seen from 192[.]0[.]2[.]44 and 198.51.100(dot)7.": "seen from [IP] and [IP].",
        "my number is 4155550132": "my number is [PHONE]",
        "Telefon 089 / 99998 - 123 bitte": "Telefon [PHONE] bitte",
    }
    non_pii = [
        "they laughed at the dot com boom",
        "aim at each dot in turn",
        "good at polka dot patterns",
        "a red dot appeared at noon",
        "release 1[.]2[.]3",
        "the number 4155550132 is even",
        "from 1914 - 1918, some 12 000 - 15 000 a year",
    ]
    assert redacted(spark, [*cases, *non_pii], model) == [*cases.values(), *non_pii]


def test_redacts_whole_email_when_strict_match_is_partial(spark, model):
    texts = [
        "o'brien@example.org",
        "josé.garcia@example.org",
        "jo@mail.exämple.org",
        "'jo@example.org'",
    ]
    rows = collect_by_doc_id(
        redact_pii(make_texts_df(spark, texts), model), "redacted", "spans"
    )
    assert [result for result, _ in rows] == ["[EMAIL]"] * 3 + ["'[EMAIL]'"]
    assert [[span[:3] for span in spans if span.certain] for _, spans in rows] == list(
        map(plain_spans, texts)
    )
    assert [len(spans) for _, spans in rows] == [2, 2, 2, 1]


def test_long_repetitive_texts_yield_few_candidates():
    texts = [
        "a'" * 100_000 + " [",
        "a dot " * 50_000,
        "a [dot] " * 50_000,
        "1[.]" * 50_000,
        "a at " * 50_000 + "dot ",
    ]
    assert [len(list(find_candidate_spans(text))) for text in texts] == [0, 0, 0, 1, 0]


def test_every_window_with_valid_digit_count_is_a_candidate():
    rng = Random(3)
    for _ in range(50):
        text = " ".join("7" * rng.choice([1, 1, 1, 2, 4, 25]) for _ in range(40))
        group_spans = [match.span() for match in re.finditer("7+", text)]
        windows = [
            (start, end, text[start:end].count("7"))
            for start, _ in group_spans
            for _, end in group_spans
        ]
        expected = {
            ("card", *window) for *window, n_digits in windows if 13 <= n_digits <= 19
        }
        expected |= {
            ("phone", *window) for *window, n_digits in windows if 7 <= n_digits <= 15
        }
        assert set(dict(find_candidate_spans(text))) == expected


def test_generalizes_to_unseen_formats_and_contexts(spark, model):
    def fill_and_redact(templates):
        texts = [
            re.sub("#", lambda _: str(rng.randrange(10)), template)
            for template in templates * 20
        ]
        return zip(texts, redacted(spark, texts, model))

    rng = Random(4)
    pii_templates = [
        "You can call the desk on 011-44-20-7946-0### after noon.",
        "Her mobile is 07700 9## ### these days.",
        "Tel. (02) 5550 ####, weekdays only.",
        "Reach me at (212)555-01## tonight.",
        "Telefon 089 / 99998 - ### bitte.",
        "Mi teléfono es 9# ### ## ## por la tarde.",
        "Fax 03-5555-01## for a copy.",
        "The visa ending there was 4### #### #### #### ### in full.",
        "Charge the card 3056 ###### #### instead.",
        "Write to jo##<at>example<dot>org about it.",
    ]
    non_pii_templates = [
        "The scores were 1#-2#, 2#-1# and 1#-1# that night.",
        "It weighs 12 ### ### tonnes in all.",
        "See pages 12##-13## of the second volume.",
        "The patent is EP 2 ### ### B1 as granted.",
        "It lies at 48.85#### 2.29#### on the map.",
        "Kernel 5.15.0-10##.1# fixed it.",
        "The paper is at 10.1000/18####.2#### online.",
        "The law 2016/6## applied from 25/05/2018 on.",
        "Trains leave at 06.1# 07.2# 08.3# daily.",
        "The parcel 1Z 999 AA1 01 #### #### arrived.",
    ]
    recall = mean(
        not re.search("[0-9]", result) for _, result in fill_and_redact(pii_templates)
    )
    specificity = mean(
        text == result for text, result in fill_and_redact(non_pii_templates)
    )
    assert recall >= 0.8 and specificity >= 0.9


def test_keeps_overlapping_strict_spans(spark, model):
    (row,) = redact_pii(make_texts_df(spark, ["jo@10.0.0.1 x"]), model).collect()
    assert [tuple(span) for span in row.spans] == [
        ("email", 0, 11, 1, True),
        ("ip", 3, 11, 1, True),
    ]
    assert row.redacted == "[EMAIL] x"


def test_precision_and_recall_on_held_out_texts(spark, model):
    examples = [
        (text, spans)
        for text, spans in generate_example_texts(1500, seed=9)
        if not find_strict_spans(text)
    ]
    spans_by_doc = collect_by_doc_id(
        redact_pii(make_texts_df(spark, [text for text, _ in examples]), model), "spans"
    )
    predicted = {
        (doc_id, *span[:3])
        for doc_id, spans in enumerate(spans_by_doc)
        for span in spans
    }
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) > 0.96 * max(len(predicted), len(expected))


def test_trains_model_on_custom_labels(spark):
    rng = Random(2)
    numbers = [rng.randrange(10**7, 10**8) for _ in range(200)]
    rows = [
        (f"order {number}", [{"kind": "phone", "start": 6, "end": 14}])
        for number in numbers[:100]
    ]
    rows += [(f"phone {number}", []) for number in numbers[100:]] + [
        (None, []),
        ("x", None),
    ]
    labelled_df = make_df(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    custom_model = train_pii_model(labelled_df)
    assert redacted(spark, ["order 55501347", "phone 55501347"], custom_model) == [
        "order [PHONE]",
        "phone 55501347",
    ]
    with pytest.raises(ValueError, match="too few"):
        train_pii_model(labelled_df.limit(0))


def test_handles_edge_case_and_very_long_texts(spark, model):
    adversarial = [
        "a" * 500_000 + " @",
        "7" * 500_000,
        "9" * 9000 + ".1.1.1",
        "@" * 100_000,
        "+1" + " " * 99_999,
    ]
    texts = [*EDGE_CASE_TEXTS, *adversarial]
    assert redacted(spark, texts, model) == [text or "" for text in texts]
    assert redacted(spark, [" x ".join([*adversarial, "jo@example.org"])], model)[
        0
    ].endswith(" x [EMAIL]")


def test_handles_column_name_collisions_duplicates_and_empty_input(spark, model):
    documents_df = with_passthrough_columns(
        make_texts_df(spark, ["a@b.c"] * 2), "spans", "redacted", "record"
    )
    result_df = redact_pii(documents_df, model)
    assert result_df.columns == documents_df.columns
    assert (
        collect_by_doc_id(result_df, "redacted", "record")
        == [("[EMAIL]", "record")] * 2
    )
    assert redact_pii(documents_df.limit(0), model).collect() == []


def test_personal_data_spans_match_reference_on_sample_data(spark, sample_dir):
    texts = dict(query_corpus(sample_dir, "SELECT doc_id, text FROM documents"))
    rows = personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PII_TYPES] == [
            sum(span[0] == kind for span in spans) for kind in PII_TYPES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
