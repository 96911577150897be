"""Test PII detection and masking. Addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from funnelkit.llm.personal_data import (
    find_personal_data,
    mask_spans,
    personal_data_report,
)
from tests.inspection import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, write_corpus


def digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = (
        sum(divmod(digit << n % 2, 10)) for n, digit in enumerate(digits(match)[::-1])
    )
    return 16 <= len(digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def test_report_matches_reference_regexes_on_fuzzed_text(spark, tmp_path):
    parts = [*"0129.- +@()a_\n\U0001f600"]
    parts += ["4111111111111111", "255.", "256.", "1.2.", "b@c.d", "007"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    report = personal_data_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))
    rows = report.collect()
    assert len(rows) == len(texts)
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in REFERENCE_RULES)
    for row in rows:
        spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        ]
        assert row.spans.startswith(",".join(spans))
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert sum(row[f"n_{kind}"] for kind in REFERENCE_RULES) == len(spans)


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.85)],
        "Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.6)],
        "card 4111111111111112": [],
        "to GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "IBAN GB82WEST12345698765433": [],
        "amex 378282246310005": [("short_card", 0.65)],
        "378282246310005": [],
        "call (202) 555-0143": [("local_phone", 0.65)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        f"call {'x' * 40} (202) 555-0143": [],
        "078-05-1120 is my SSN": [("ssn", 0.65)],
        "SSN 666-05-1120": [],
    }
    rows = find_personal_data(make_df(spark, "documents", enumerate(cases))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.spans] for row in rows
    } == cases


def test_texts_with_long_runs_or_many_matches_are_fully_scanned(spark):
    texts = [run * 500_000 + " b@c.de" for run in ("1", "a", "1-", "a.")] + [
        "1.2.3.4 " * 20_000
    ]
    pii_df = find_personal_data(make_df(spark, "documents", enumerate(texts)))
    actual = pii_df.selectExpr("doc_id", "size(spans)", "element_at(spans, -1).end")
    expected = [(n, 1, len(text)) for n, text in enumerate(texts[:4])] + [
        (4, 20_000, 159_999)
    ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_masking_merges_overlaps_and_keeps_every_row(spark):
    rows = [(None, "\U0001f600 a@10.0.0.1 or +12025550143.")] * 2 + [(1, None)]
    pii_df = find_personal_data(make_df(spark, "documents", rows))
    masked = [
        text
        for (text,) in pii_df.select(
            mask_spans(F.col("text"), F.col("spans"))
        ).collect()
    ]
    assert sorted(masked, key=str) == [None, *["\U0001f600 [email] or [phone]."] * 2]
    assert find_personal_data(make_df(spark, "documents", [])).isEmpty()


def test_masks_iban_and_card_numbers_despite_trailing_text(spark):
    # These numbers are synthetic test data.
    cases = {
        "BE68 5390 0754 7034 BIC GKCCBEBB": "[iban] BIC GKCCBEBB",
        "AT611904300234573201 1200 EUR": "[iban] 1200 EUR",
        "ES91 2100 0418 4502 0005 1332 DE89 3704 0044 0532 0130 00": "[iban] [iban]",
        "card 4111 1111 1111 1111 12/29": "card [leading_card] 12/29",
        "visa 4111111111111111 0129 737": "visa [leading_card] 0129 737",
    }
    negatives = [
        "BE68 5390 0754 7035 BIC",
        "card 4111 1111 1111 1112 12",
        "4111 1111 1111 1111 12",
    ]
    cases |= {text: text for text in negatives}
    pii_df = find_personal_data(make_df(spark, "documents", enumerate(cases)))
    assert (
        dict(
            pii_df.select("text", mask_spans(pii_df["text"], pii_df["spans"])).collect()
        )
        == cases
    )
