"""All addresses, numbers and dates in these tests are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.pii.candidates import generate_candidates
from shelfcast.llm.pii.examples import (
    generate_synthetic_annotations,
    extract_verified_annotations,
    build_seed_annotations,
)
from shelfcast.llm.pii.model import SpanBoostingConfig
from shelfcast.llm.pii.redaction import find_personal_data, redact_personal_data
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    check_passthrough_and_collect,
    generate_prose,
)
from tests.rows import collect_sorted

FRAGMENTS = [
    "4111 1111 1111 1111",
    "5500-0000-0000-0004",
    "+1 (555) 010-9999",
    "10.0.0.1",
    "255",
]
FRAGMENTS += [
    "256",
    "0",
    "007",
    "1.2",
    ".",
    "-",
    " ",
    " ",
    "+",
    "(",
    "@",
    "a@b.c",
    "_x",
    "é",
    "😀",
]


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 16 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    return SpanBoostingConfig().fit(generate_synthetic_annotations(spark))


def test_verified_spans_match_reference_without_shuffles_or_python_udfs(spark, model):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0000000000001.2.3.4.5.6.7.8",
        "é 10.0.0.1, " * 3000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    findings_df = find_personal_data(documents(spark, rows), model)
    verified_spans = [
        (doc_id, sorted(s[:3] for s in spans if s.proven))
        for doc_id, spans in findings_df.collect()
    ]
    assert sort_rows(verified_spans) == sort_rows(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(findings_df))


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark, model):
    texts = [
        "a" * 500_000 + " @",
        "x@" + "a." * 100_000 + "a",
        "1 " * 20_000,
        "1" * 40_000,
    ]
    findings = collect_sorted(
        find_personal_data(documents(spark, enumerate(texts)), model)
    )
    assert [[s.kind for s in spans if s.proven] for _, spans in findings] == [
        [],
        ["email"],
        [],
        [],
    ]


def test_held_out_precision_and_recall(spark, model):
    annotated_df = generate_synthetic_annotations(spark, 2000, seed=1).withColumn(
        "doc_id", F.col("text")
    )
    true_spans = {
        (row.text, *span[:2]) for row in annotated_df.collect() for span in row.spans
    }
    findings = find_personal_data(annotated_df, model).collect()
    detected_spans = {(text, *span[:2]) for text, spans in findings for span in spans}
    model_spans = {
        (text, *span[:2])
        for text, spans in findings
        for span in spans
        if not span.proven
    }
    assert len(detected_spans & true_spans) > 0.97 * len(true_spans)
    assert len(model_spans & true_spans) > 0.95 * len(model_spans)


def test_context_disambiguates_spans_with_same_format(spark, model):
    redactions = {
        "Please call 2025550143 today": "Please call [PHONELIKE] today",
        "She was born 1984-03-12.": "She was born [BIRTHDATE].",
        "😀 jo [at] example [dot] org or jo@example.org": "😀 [MAILBOX] or [EMAIL]",
        "ring +1 (202) 555-0143 from 192.0.2.1": "ring [PHONE] from [IP]",
        "it is (202) 555-0143, or 4111111111111111": "it is [PHONELIKE], or [CARD]",
        "both +1 (202) 555-0143 4111111111111111 here": "both [PHONELIKE] [CARDLIKE] here",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 20_000),
        "Your order 2025550143 left",
        "Released on 1984-03-12.",
    ]
    clean_texts += [
        "at 12:30:45, version 2.0.",
        "commit 04dbebab9185687331eeaaf9ac699e1188f962",
    ]
    rows = list(enumerate([*redactions, *clean_texts]))
    docs = documents(spark, rows)
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    assert (
        check_passthrough_and_collect(redact_personal_data(docs, model), docs)
        == expected
    )


def test_generates_candidates_for_obfuscated_email_variants(spark):
    at_variants = [" at ", " @ ", "(at)", " [at] "]
    dot_variants = [".", " dot ", "(dot)", " [dot] "]
    texts = [
        f"write to jane{at}my-example{dot}com"
        for at in at_variants
        for dot in dot_variants
    ]
    candidates_df = documents(spark, enumerate(texts)).select(
        "doc_id", F.inline(generate_candidates(F.col("text")))
    )
    assert collect_sorted(candidates_df, "doc_id", "start", "end", "kind") == [
        (doc_id, 9, len(text), "mailbox") for doc_id, text in enumerate(texts)
    ]


def test_verified_annotations_are_deduplicated_and_include_context(spark):
    text = "no. 7 ring +1 202 555 0143 or ping 192.0.2.1 now"
    assert collect_sorted(
        extract_verified_annotations(
            documents(spark, [(1, text), (2, text), (3, None)])
        )
    ) == [
        (" or ping 192.0.2.1 now", []),
        (" ring +1 202 555 0143 or ping ", [(6, 21, "phonelike")]),
    ]


def test_seed_annotations_keep_all_verified_snippets_and_upweight_synthetic_examples(
    spark,
):
    docs = documents(spark, [(n, f"ring +1 202 5{n:06d} now") for n in range(30_000)])
    annotated_df = build_seed_annotations(docs)
    assert collect_sorted(annotated_df.groupBy("weight").count()) == [
        (1, 30_000),
        (3, 12_000),
    ]
    texts = [
        "Please call 2025550143 today",
        "Your order 2025550143 left",
        "born 1984-03-12",
    ]
    findings_df = find_personal_data(
        documents(spark, enumerate(texts)), SpanBoostingConfig().fit(annotated_df)
    )
    kinds = [[span.kind for span in spans] for _, spans in collect_sorted(findings_df)]
    assert kinds == [["phonelike"], [], ["birthdate"]]


def test_handles_empty_input(spark, no_documents):
    empty_model = SpanBoostingConfig().fit(extract_verified_annotations(no_documents))
    assert (
        find_personal_data(no_documents, empty_model).isEmpty()
        and not empty_model.thresholds
    )
