"""Tests for PII detection and redaction. All personal data here is synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    read_sample_rows,
    write_documents,
)
from tests.support import assert_rows_equal, executed_plan, to_tuples
from varve.llm import pii, queries
from varve.llm.pii_examples import generate_synthetic_examples

FRAGMENTS = (
    *(
        "a@b.co",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "  ",
        "+",
        "(",
        ")",
        "🙂",
        "é",
        "\n",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
    ),
    *(
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "+4930123456789",
        "99999999999",
    ),
)


def passes_luhn(match):
    digits = [int(digit) for digit in re.sub("[^0-9]", "", match)][::-1]
    checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


CONCLUSIVE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def reference_conclusive_spans(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (regex, is_valid)) in enumerate(CONCLUSIVE_RULES.items())
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    )
    return [span for _, _, span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(generate_synthetic_examples(spark))


def redact_texts(spark, model, texts):
    docs = create_documents_df(spark, list(enumerate(texts)))
    redacted = pii.redact_personal_data(docs, model)
    assert redacted.dtypes == docs.dtypes
    return [text for _, text in sorted(to_tuples(redacted.select("doc_id", "text")))]


def test_personal_data_spans_query_returns_all_conclusive_spans(
    spark, model, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(pii, "fit", lambda examples: model)
    rng = random.Random(1)
    rows = read_sample_rows(data_dir) + edge_case_rows()
    rows += [(3000 + n, "".join(rng.choices(FRAGMENTS, k=25))) for n in range(300)]
    rows += rows[-3:]
    result = queries.personal_data_spans(spark, write_documents(tmp_path, rows)).cache()

    def summarize_spans(spans):
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in CONCLUSIVE_RULES
        )
        return *counts, sha256(",".join(spans).encode()).hexdigest()

    assert_rows_equal(
        result.drop("spans"),
        [
            (doc_id, *summarize_spans(reference_conclusive_spans(text)))
            for doc_id, text in rows
        ],
    )
    spans_by_doc = dict(to_tuples(result.select("doc_id", "spans")))
    result.unpersist()
    assert all(
        set(reference_conclusive_spans(text)) <= set(spans_by_doc[doc_id].split(","))
        for doc_id, text in rows
    )
    assert not any(
        spans_by_doc[doc_id]
        for doc_id, text in rows
        if not re.search(r"@|[0-9].*[0-9].*[0-9]", text or "")
    )
    assert_rows_equal(
        queries.personal_data_spans(spark, write_documents(tmp_path, [])), []
    )


def test_context_disambiguates_identical_formats(spark, model):
    cases = {
        "Please call me on 555-010-0199.": "Please call me on [PHONE].",
        "It is order 555-010-0199.": None,
        "🙂 She was born on 12/03/1984, \ufeffhere.": "🙂 She was born on [BIRTH_DATE], \ufeffhere.",
        "It was published 12/03/1984.": None,
        "ssn 123-45-6789\ufeff or jo [at] example [dot] org": "ssn [NATIONAL_ID]\ufeff or [EMAIL]",
        "Send it to DE89 3704 0044 0532 0130 00 today": "Send it to [IBAN] today",
        "+1 (555) 010-0199 from 10.0.0.1": "[PHONE] from [IP]",
        "Licensed under version 2.0 since 2019, at 12:30:45.": None,
    }
    assert redact_texts(spark, model, list(cases)) == [
        redacted or text for text, redacted in cases.items()
    ]


def test_held_out_precision_and_recall(spark, model):
    predictions = pii.find_personal_data(
        generate_synthetic_examples(spark, 1500, seed=7), model
    )
    rows = to_tuples(predictions.select("document.spans", "spans"))
    true_spans, predicted_spans = (
        {
            (n, span["kind"], span["start"], span["end"])
            for n, row in enumerate(rows)
            for span in row[column]
        }
        for column in range(2)
    )
    assert len(true_spans & predicted_spans) > 0.93 * max(
        len(true_spans), len(predicted_spans)
    )


def test_long_runs_and_many_spans_take_linear_time(spark, model):
    runs = ["a" * 300_000 + " @", "1" * 300_000, "1 " * 150_000, "+1" + "(" * 300_000]
    texts = [*runs, "a@b" + ".c" * 150_000, "é a@b.co" * 20_000, None, ""]
    assert redact_texts(spark, model, texts) == [
        *runs,
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
        None,
        "",
    ]


def test_no_python_runs_on_the_executors(spark, model, monkeypatch):
    plans = []
    original_materialize = pii.materialize
    monkeypatch.setattr(
        pii,
        "materialize",
        lambda df: plans.append(executed_plan(df)) or original_materialize(df),
    )
    plans.append(
        executed_plan(
            pii.redact_personal_data(
                create_documents_df(spark, [(1, "a@b.co 12")]), model
            )
        )
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))


def test_untrained_model_redacts_only_conclusive_spans(spark):
    untrained_model = pii.fit(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained_model, ["a@b.co or call 555-010-0199"]) == [
        "[EMAIL] or call 555-010-0199"
    ]
