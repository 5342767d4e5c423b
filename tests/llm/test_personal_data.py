"""PII detection and redaction. All addresses, numbers and credentials here are synthetic test data."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobatlas.llm import queries
from jobatlas.llm.personal_data import PiiDetector, redact, with_pii_spans
from tests.compare import load, explain_plan
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, documents

HIGH_CONFIDENCE_PII_TYPES = ("email", "ip", "card", "phone")
CARD = "4111111111111111"
DETECTOR = PiiDetector()

REDACTION_CASES = {
    "🚀 kim.lee@mail.example, not kim@localhost": "🚀 [EMAIL], not kim@localhost",
    "192.0.2.255 192.0.2.256 version 1.2.3": "[IP] 192.0.2.256 version 1.2.3",
    f"4111 1111-1111 1111, {CARD[:-1]}2": f"[CARD], {CARD[:-1]}2",
    "+1 (202) 555-0100 or +1 234": "[PHONE] or +1 234",
    "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432": "[IBAN], GB83WEST12345698765432",
    "BE68 5390 0754 7034 BIC GKCCBEBB": "[IBAN] BIC GKCCBEBB",
    "AT611904300234573201 250 EUR": "[IBAN] 250 EUR",
    "BE68539007547034 BE68539007547034": "[IBAN] [IBAN]",
    "from [2001:db8::8a2e:370:7334]:443 or 2001:DB8:0:0:0:0:0:1.": "from [[IPV6]]:443 or [IPV6].",
    "2024:06:01 12:30:45, rows[2000::10], 2001:db8::1::2": "2024:06:01 12:30:45, rows[2000::10], 2001:db8::1::2",
    f"{CARD} {CARD}": "[CARD_AMONG_DIGITS] [CARD_AMONG_DIGITS]",
    f"order 12345 {CARD}": f"order 12345 {CARD}",
    "Amex 378282246310005": "Amex [SHORT_CARD]",
    "row 378282246310005": "row 378282246310005",
    "call 030 901820 or (202) 555-0100": "call [PLAIN_PHONE] or [NATIONAL_PHONE]",
    "from 1914-1918 on": "from 1914-1918 on",
    "SSN: 078-05-1120, not 666-05-1120": "SSN: [SSN], not 666-05-1120",
    "part 078-05-1120": "part 078-05-1120",
    'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'api_key = "[SECRET]"',
    "see 0a1b2c3d4e5f6a7b8c9d0e1f": "see 0a1b2c3d4e5f6a7b8c9d0e1f",
    "root@192.0.2.1!": "[EMAIL]!",
}


def certain(text):
    return [
        span[:3]
        for span in DETECTOR.spans(text)
        if span.kind in HIGH_CONFIDENCE_PII_TYPES
    ]


def test_redaction():
    assert {
        text: DETECTOR.redacted(text) for text in REDACTION_CASES
    } == REDACTION_CASES


def test_context_adjusts_score_without_dropping_high_confidence_spans():
    texts = [
        "version 10.0.0.1",
        "at 10.0.0.1",
        f"server{' ' * 50}10.0.0.1",
        "10.0.0.1 is the Server",
    ]
    assert [span.score for text in texts for span in DETECTOR.spans(text)] == [
        0.25,
        0.6,
        0.6,
        0.95,
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-_+ ()07é٣", "255", "256", "1.2.", "a@b.c", "+4930", CARD]
        ),
        max_size=14,
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert certain("".join(fragments)) == brute_force.find_validated_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize(
    "filler",
    [
        "a",
        "1",
        "1 ",
        "1.",
        "a@",
        "a@b",
        "+1 ",
        "+1(",
        "AB12",
        "10.0.0.1 ",
        "a-",
        "0.0.0.0",
        "BE68 ",
        "2001:",
    ],
)
def test_redacts_long_repetitive_input_in_linear_time(filler):
    start_time = time.process_time()
    assert DETECTOR.redacted(
        filler * (200_000 // len(filler)) + "; kim@mail.example"
    ).endswith("; [EMAIL]")
    assert time.process_time() - start_time < 10


def test_sample_documents(spark, dirty_dir):
    expected = {
        row["doc_id"]: brute_force.find_validated_spans(row["text"])
        for row in load(dirty_dir, "documents")
    }
    rows = queries.personal_data_spans(spark, dirty_dir).collect()
    assert len(rows) == len(expected) and any(expected.values())
    for row in rows:
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in expected[row.doc_id]
        )
        assert row.base_sha256 == brute_force.sha256(
            serialized_spans
        ) and row.spans.startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in HIGH_CONFIDENCE_PII_TYPES
        )


def test_edge_cases_and_empty_table(spark):
    df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            document(1, EDGE_CASE_DOCUMENTS[5]["text"] + " 🚀 kim@mail.example"),
        ],
    )
    end = len(EDGE_CASE_DOCUMENTS[5]["text"]) + 19
    actual = [row.spans for row in with_pii_spans(df).collect()]
    assert actual == [[]] * len(EDGE_CASE_DOCUMENTS) + [[("email", end - 16, end, 0.8)]]
    redacted_df = redact(df)
    assert redacted_df.columns == df.columns and "Exchange" not in explain_plan(
        redacted_df
    )
    assert [row.text for row in redacted_df.collect()] == [
        row["text"] for row in EDGE_CASE_DOCUMENTS
    ] + [EDGE_CASE_DOCUMENTS[5]["text"] + " 🚀 [EMAIL]"]
    assert with_pii_spans(df.limit(0)).isEmpty()
