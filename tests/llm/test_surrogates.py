"""Surrogates preserve PII type, format and coreference without collisions. All PII and secrets are synthetic."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest

from loanlens.llm.surrogates import replace_personal_data, pseudonymize_documents
from loanlens.operators import lookup
from loanlens.session import session_settings
from loanlens.sources.scratch import checkpoint_to_table
from tests.llm.support import (
    collect_and_check_columns,
    create_corpus,
    edge_case_rows,
    generate_text,
)
from tests.support import final_plan, collect_sorted_rows
from tests.test_scale import shuffled_rows_per_task

KEY = "made-up key"
BROADCAST_FILTERS_ONLY_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}
PII_SAMPLES = {
    "éva.34@mail7.example.com": "email",
    "JO_1@EXAMPLE.ORG": "email",
    "+1 (017) 555-7713": "phone",
    "202-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ipv4",
    "2001:db8:0:1::ff00:42": "ipv6",
    "4111 1111 1111 1111": "card",
    "0759539412582376": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "000-12-3456": "ssn",
    "0123456789abcdef" * 2: "secret",
    "sk-MadeUpForThisTest0000": "secret",
}


def run_pii_replacement(spark, texts, key: str = KEY) -> list[dict]:
    return sorted(
        collect_and_check_columns(
            replace_personal_data(create_corpus(spark, enumerate(texts)), key)
        ),
        key=lambda row: row["doc_id"],
    )


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


@pytest.fixture(scope="module")
def samples(spark):
    return dict(
        zip(
            PII_SAMPLES,
            run_pii_replacement(spark, [f'Use "{sample}".' for sample in PII_SAMPLES]),
            strict=True,
        )
    )


@pytest.mark.parametrize("sample", PII_SAMPLES)
def test_replacement_preserves_format_of_each_pii_type(samples, sample):
    row, kind = samples[sample], PII_SAMPLES[sample]
    surrogate = re.fullmatch(r'Use "(.*)"\.', row["text"])[1]
    assert (
        row["replaced_kinds"] == [kind]
        and surrogate != sample
        and shape(surrogate) == shape(sample)
    )
    normalized = surrogate.replace(" ", "")
    if kind == "card":
        assert (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(normalized[::-1])
            )
            % 10
            == 0
        )
    elif kind == "iban":
        assert (
            int(
                "".join(
                    str(int(character, 36))
                    for character in normalized[4:] + normalized[:4]
                )
            )
            % 97
            == 1
        )
    elif kind == "ipv4":
        assert all(int(octet) < 256 for octet in normalized.split("."))
    elif kind in ("ipv6", "secret"):
        assert re.fullmatch(
            r"sk-\w+" if sample.startswith("sk-") else "[0-9a-f:]+", normalized
        )


def test_surrogate_depends_on_key_not_corpus(spark, samples):
    with_same_key, with_other_key = (
        run_pii_replacement(spark, ['Use "202-555-0142".'], key)[0]["text"]
        for key in (KEY, "other")
    )
    assert with_same_key == samples["202-555-0142"]["text"] != with_other_key


def test_entity_gets_same_surrogate_across_formats(spark):
    texts = [
        "4111-1111-1111-1111 Jo@Example.org",
        "4111111111111111 jo@example.org",
        "+1 (826) 555-4081 192.0.2.1",
    ]
    first, second, adjacent = run_pii_replacement(spark, texts)
    assert first["text"] != second["text"] == first["text"].replace("-", "").lower()
    assert adjacent["replaced_kinds"] == ["phone", "ipv4"]


def test_detects_secrets_by_variable_name(spark):
    (row,) = run_pii_replacement(
        spark, ["password=madeup1234 and API_KEY: 'madeup1234', but not madeup1234"]
    )
    assert re.fullmatch(
        r"password=(?!madeup)(\w{10}) and API_KEY: '\1', but not madeup1234",
        row["text"],
    )


def test_birth_date_surrogate_preserves_layout_and_is_consistent_across_formats(spark):
    texts = [
        "born 1980-05-17",
        "DOB: 5/17/1980",
        "geboren am 17.05.1980",
        "Sent 1980-05-17, stubborn 17.05.1980",
    ]
    *birth_date_rows, non_pii_row = run_pii_replacement(spark, texts)
    surrogate = date.fromisoformat(birth_date_rows[0]["text"].removeprefix("born "))
    assert surrogate != date(1980, 5, 17) and abs(surrogate.year - 1980) <= 5
    assert [row["text"] for row in birth_date_rows[1:]] == [
        f"DOB: {surrogate:%d/%m/%Y}",
        f"geboren am {surrogate:%d.%m.%Y}",
    ]
    assert (
        all(row["replaced_kinds"] == ["birth_date"] for row in birth_date_rows)
        and non_pii_row["text"] == texts[-1]
    )


def test_birth_date_surrogates_are_valid_and_unique(spark):
    birth_dates = {date(1980, 1, 1) + timedelta(offset) for offset in range(1500)}
    rows = run_pii_replacement(
        spark, [f"born {birth_date}" for birth_date in birth_dates]
    )
    surrogates = {date.fromisoformat(row["text"].removeprefix("born ")) for row in rows}
    assert len(surrogates) == len(birth_dates) and not surrogates & birth_dates


def test_replaces_street_number_and_name(spark):
    texts = [
        "At 221 Madeup Street, not 7 Old Madeup Rd.",
        "Back to 221 Madeup Street",
        "Take 3 Green Stones",
    ]
    two_address_row, repeated_row, non_pii_row = run_pii_replacement(spark, texts)
    match = re.fullmatch(
        r"At ([1-9]\d\d [A-Z][a-z]+ Street), not [1-9] [A-Z][a-z]+ Rd\.",
        two_address_row["text"],
    )
    assert "Madeup" not in two_address_row["text"] and two_address_row[
        "replaced_kinds"
    ] == ["street", "street"]
    assert (repeated_row["text"], non_pii_row["text"]) == (
        f"Back to {match[1]}",
        texts[-1],
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quill met John Quill. Later Mrs. Quill left, and Mary's cat too.",
        "Ask Ms. Xanthe O'Hale-Voss or Dr. Brask about Quill pens.",
        "Анна Петрова и Иван Петров",
        "Ελένη Παπαδοπούλου",
    ]
    family, titled, russian, greek = run_pii_replacement(spark, texts)
    pattern = (
        r"(\w+a) (\w+) met (\w+[dosn]) \2\. Later Mrs\. \2 left, and \1's cat too\."
    )
    assert not {"Mary", "Quill", "John"} & set(
        re.fullmatch(pattern, family["text"]).groups()
    )
    assert titled["replaced_kinds"] == ["female_name", "surname", "surname"] and titled[
        "text"
    ].endswith("Quill pens.")
    assert re.fullmatch(
        "[А-Я][а-я]+[ая] [А-Я][а-я]+а и [А-Я][а-я]+[нрв] [А-Я][а-я]+[вн]",
        russian["text"],
    )
    assert re.fullmatch("[Α-Ω][ά-ώ]+[αη] [Α-Ω][ά-ώ]+[ηυ]", greek["text"])
    assert "Петров" not in russian["text"] and "Ελένη" not in greek["text"]


@pytest.mark.usefixtures("as_if_large")
def test_surrogates_in_dense_value_space_are_unique_and_disjoint_from_originals(spark):
    addresses = [".".join(str(number)) for number in range(1000, 7000)]
    surrogates = [
        row["text"]
        for row in run_pii_replacement(spark, [*addresses, *[addresses[0]] * 3000])
    ]
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )
    assert Counter(surrogates)[surrogates[0]] == 3001


def test_preserves_clean_and_edge_case_rows_and_fully_scans_long_text(spark):
    clean_texts = [
        "Apache License, Version 2.0. On 2024-01-15 pi was 3.14159265358979 in 1.2.3.4.5"
    ]
    clean_texts += ["a" * 300_000, "1 " * 50_000]
    clean_rows = [*enumerate(clean_texts), *edge_case_rows()]
    long_text = generate_text(1, 100_000)
    pii_rows = [(7, f"{long_text} 192.0.2.44"), *[(None, "192.0.2.44")] * 2]
    docs = create_corpus(spark, clean_rows + pii_rows).selectExpr(
        "*", "0L AS n_chars", "1 AS replaced_kinds"
    )
    result = pseudonymize_documents(docs, KEY)
    assert result.dtypes == docs.dtypes
    actual = collect_and_check_columns(result)
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in actual
    )
    changed = Counter((row["doc_id"], row["text"]) for row in actual) - Counter(
        clean_rows
    )
    ((_, surrogate), _), _ = changed.most_common()
    assert surrogate != "192.0.2.44" and changed == {
        (None, surrogate): 2,
        (7, f"{long_text} {surrogate}"): 1,
    }


def test_documents_without_pii_are_not_shuffled(spark, event_folder):
    texts = [
        generate_text(i, 10) if i % 20 else f"Write to jo{i}@example.org"
        for i in range(2000)
    ]
    docs = checkpoint_to_table(create_corpus(spark, enumerate(texts)), "documents")
    actual = []
    with session_settings(spark, BROADCAST_FILTERS_ONLY_CONF):
        result = replace_personal_data(docs, KEY)
        stages = shuffled_rows_per_task(
            spark,
            event_folder,
            lambda: actual.extend(collect_and_check_columns(result)),
        )
    assert sorted(row["doc_id"] for row in actual) == list(range(2000))
    assert {
        row["doc_id"] for row in actual if row["text"] != texts[row["doc_id"]]
    } == set(range(0, 2000, 20))
    assert sum(map(sum, stages)) < len(texts) / 4


@pytest.mark.parametrize(("filter_bytes", "is_sifted"), [(64, True), (32, False)])
def test_prefilter_preserves_edge_case_rows_and_is_skipped_when_saturated(
    spark, monkeypatch, filter_bytes, is_sifted
):
    clean_rows = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(100)]
    pii_rows = [
        (doc_id, "Ping 192.0.2.44") for doc_id in [*range(55), 0, 900, 904, None, None]
    ]
    docs = create_corpus(spark, clean_rows + pii_rows + edge_case_rows()).select(
        "doc_id", "text"
    )
    expected = replace_personal_data(docs, KEY)
    monkeypatch.setattr(lookup, "_FILTER_BYTES", filter_bytes)
    with session_settings(spark, BROADCAST_FILTERS_ONLY_CONF):
        result = replace_personal_data(docs, KEY)
        assert ("LeftAnti" in final_plan(result)) == is_sifted
        assert result.schema == expected.schema and collect_sorted_rows(
            result
        ) == collect_sorted_rows(expected)


def test_handles_empty_input_and_rejects_empty_key(spark):
    assert run_pii_replacement(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        run_pii_replacement(spark, [], "")
