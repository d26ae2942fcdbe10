"""Test PII detection against reference regexes, and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playweave.llm import jobs
from playweave.llm.kernels.recognizers import find_spans, redact
from playweave.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_dataset,
    documents,
    add_extra_columns,
)
from tests.support import collect_tuples

CARD_NUMBER = "4111 1111 1111 1111"
REFERENCE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}
TEXT_FRAGMENTS = [
    *"@@..+- (a_é\n01",
    "b.c",
    "256",
    "0255",
    "1.2.3",
    "5550123",
    CARD_NUMBER,
    "\U0001f3b5",
]


def is_luhn_valid(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_spans(text, 0.5) if span.base
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("pay GB82 WEST 1234 5698 7654 32 NOW", "pay [IBAN] NOW"),
        ("pay BE68 5390 0754 7034 SOON", "pay [IBAN] SOON"),
        ("pay GB83 WEST 1234 5698 7654 32", None),
        ("4111 1111 1111 1112", None),
        (f"order {CARD_NUMBER}", "order [CARD]"),
        (f"+1 (202) 555-0123 {CARD_NUMBER}", "[PHONE] [CARD]"),
        ("ssn 078-05-1120", "ssn [SSN]"),
        ("part 078-05-1120", None),
        ("call 020 7946 0958", "call [PHONE]"),
        ("call about order 020 7946 0958", None),
        ("12345678Z and 12345678A", "[DNI] and 12345678A"),
        ("from 2001:db8::7334 at 10:30", "from [IPV6] at 10:30"),
        ("to 1.2.3.4@example.com.", "to [EMAIL]."),
    ],
)
def test_redaction_depends_on_checksums_and_context(text, redacted):
    assert redact(text, find_spans(text, 0.5)) == (redacted or text)


@pytest.mark.parametrize(
    "unit", ["1", "1.", "1 ", "a", "a@", "a.", "+1", "+1 (", "AB12", "a@b.c"]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(f"{unit * 100_000}.1.1.1 a@b.c", 0.5)
    assert time.process_time() - start_time < 15


def test_report_counts_and_hashes_base_spans(spark, tmp_path):
    pii_text = f"\U0001f3b5 a@example.com 10.0.0.1, {CARD_NUMBER}; +44 20 7946 0958 GB82WEST12345698765432"
    texts = [*EDGE_CASE_TEXTS, pii_text, pii_text]
    dataset = create_corpus_dataset(tmp_path, documents=[*enumerate(texts)])
    rows = sorted(collect_tuples(jobs.personal_data_report(spark, dataset.folder)))
    for (_, *counts, digest, reported_spans), text in zip(rows, texts, strict=True):
        spans = reference_pii_spans(text or "")
        base_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert digest == hashlib.sha256(base_spans.encode()).hexdigest()
        assert reported_spans == (
            f"{base_spans},iban:64:86" if text == pii_text else base_spans
        )


def test_redaction_only_modifies_texts_containing_pii(spark):
    docs = add_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "mail a@example.com"]), "spans", "score"
    )
    redacted_df = redact_personal_data(docs)
    assert [row.text for row in redacted_df.sort("doc_id").collect()] == [
        *EDGE_CASE_TEXTS,
        "mail [EMAIL]",
    ]
    assert_extra_columns_preserved(redacted_df, "spans", "score")
    assert_extra_columns_preserved(find_personal_data(docs), "score")
