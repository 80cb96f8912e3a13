"""Tests for PII detection and masking. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from cuadre.llm.pii import find_personal_data, mask_personal_data
from cuadre.llm.queries import personal_data_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match, digits: 10 <= len(digits) <= 15,
    ),
}


def build_reference_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES)
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_query_matches_regex_reference(spark, tmp_path, small_texts):
    rng = random.Random(0)
    parts = [
        "a@b.co",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "_",
        "x",
        "1",
        "256",
        "007",
        "1.2.3.4",
        "🙂",
        "\n",
        "(",
        "٣",
    ]
    parts += ["4111 1111 1111 1111", "+1 (202) 555-0143", "12345678"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, *small_texts.values()]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    result_df = personal_data_spans(spark, str(tmp_path))
    assert sorted(row[:-1] for row in result_df.collect()) == [
        build_reference_report(*row) for row in enumerate(texts)
    ]
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_validators_and_context_words_determine_pii_type_and_score(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 soon": [("iban", 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE88370400440532013000": [],
        "Social Security no. 123-45-6789": [("ssn", 0.7)],
        "see 123-45-6789": [],
        "ssn 000-45-6789": [],
        "(202) 555-0143 es su TELÉFONO": [("local_phone", 0.7)],
        "call +1 (202) 555-0143": [("phone", 0.9)],
        "call about order 202-555-0143": [],
        "version 1.2.3.4": [("ip", 0.3)],
        "visa 4111-1111-1111-1111": [("card", 1.0)],
        "visa 4111-1111-1111-1112": [],
    }
    rows = sorted(
        find_personal_data(create_documents_df(spark, enumerate(expected))).collect()
    )
    assert [[(span.kind, span.score) for span in row.spans] for row in rows] == list(
        expected.values()
    )


def test_masking_preserves_all_rows_and_columns(spark):
    expected = {
        None: None,
        "": "",
        "clean 123": "clean 123",
        "🙂 a@b.co,10.0.0.1\n": "🙂 <EMAIL>,<IP>\n",
        "root@10.0.0.1 x": "<EMAIL> x",
        "é" * 1020 + " a@b.co " + "🙂" * 3000: "é" * 1020 + " <EMAIL> " + "🙂" * 3000,
        "ñ a@b.co " * 20_000: "ñ <EMAIL> " * 20_000,
        "a" * 300_000 + "@ " + "1-" * 100_000: "a" * 300_000 + "@ " + "1-" * 100_000,
        "a@b" + ".c" * 100_000: "<EMAIL>",
    }
    documents_df = create_documents_df(
        spark, [(None, text) for text in expected] + [(1, "a@b.co")] * 2
    )
    result_df = mask_personal_data(documents_df)
    assert result_df.columns == documents_df.columns
    assert [row.text for row in result_df.collect()] == [
        *expected.values(),
        "<EMAIL>",
        "<EMAIL>",
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
