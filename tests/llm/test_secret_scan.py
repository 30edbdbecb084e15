"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exists

from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import pattern_secrets
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, assert_other_columns_preserved
from tiercast.llm import queries
from tiercast.llm.secret_scan import (
    ALPHABETS,
    CHARACTER_CLASSES,
    RandomnessTestSuite,
    randomness_statistic,
    redact_secrets,
    with_secrets,
)

NON_SECRET_TOKENS = [
    "internationalisations",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "AbstractSingletonProxyFactoryBean",
    "test_reads_the_second_file_twice_2024",
    "how-to-bake-bread-in-10-easy-steps",
    "org/apache/commons/lang3/StringUtils",
    "31415926535897932384626433832795",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "XXXXXXXXXXXXXXXX0000000000000000",
]


def random_tokens(alphabet, length, n):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(n)]


def generate_edge_case_texts():
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "secret",
        "to\u212aen",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        "Q7Z" * 3,
    ]
    fragments += ["c0ffee" * 2, "9", "é📱", "\ufeff", "\n", " ", "x.y-z/"]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]


def test_pattern_detection_matches_reference_regexes(table):
    texts = [
        *generate_edge_case_texts(),
        f"{LONG_TEXT} token={'x' * 12}",
        f"é {'ab12' * 4}" * 3000,
    ]
    secrets_df = with_secrets(table(enumerate(texts))).select(
        "doc_id", F.filter("secrets", lambda s: s.kind != "random")
    )
    expected = list(enumerate(map(pattern_secrets, texts)))
    assert (
        min(Counter(kind for _, spans in expected for kind, *_ in spans).values()) > 10
    )
    assert_rows_equal(secrets_df, expected)


def test_randomness_statistic_matches_reference_formulas(table):
    def compute_statistic(token, alphabet):
        n, k = len(token), len(alphabet)
        values = np.array([alphabet.index(symbol) for symbol in token]) - (k - 1) / 2
        chi_squared = sum(
            (token.count(symbol) - n / k) ** 2 / (n / k) for symbol in alphabet
        )
        uniformity = (
            ((chi_squared / (k - 1)) ** (1 / 3) - 1 + 2 / (9 * (k - 1))) ** 2
            * 9
            * (k - 1)
            / 2
        )
        class_counts = [
            (
                len(re.findall(pattern, token)),
                n * len(re.findall(pattern, alphabet)) / k,
            )
            for pattern in CHARACTER_CLASSES
        ]
        n_runs = 1 + np.count_nonzero(np.diff(values > 0))
        runs_z = ((n + 1) / 2 - n_runs) / ((n - 1) / 4) ** 0.5
        serial_z = values[1:] @ values[:-1] / np.var(np.arange(k)) / (n - 1) ** 0.5
        independence = (
            [runs_z, serial_z]
            @ np.linalg.inv([[1, 0.75], [0.75, 1]])
            @ [runs_z, serial_z]
        )
        return (
            uniformity
            + sum(
                (observed - expected) ** 2 / expected
                for observed, expected in class_counts
                if expected
            )
            + independence
        )

    rows = [
        (token, alphabet)
        for alphabet in ALPHABETS
        for token in [*random_tokens(alphabet, 30, 5), alphabet]
    ]
    tokens_df = table(rows, "token string, alphabet string")
    tokens_df = tokens_df.withColumn(
        "statistic", randomness_statistic(col("token"), col("alphabet"))
    )
    assert_rows_equal(
        tokens_df, [(*row, float(compute_statistic(*row))) for row in rows]
    )


def test_detection_rate_increases_with_random_token_length(table):
    rows = [
        (length, f"see {t}.")
        for length in (20, 32, 64)
        for a in ALPHABETS
        for t in random_tokens(a, length, 40)
    ]
    rows += [(0, f"see {token}.") for token in NON_SECRET_TOKENS]
    is_detected = exists(
        "secrets",
        lambda s: (s.kind == "random")
        & (s.start == 4)
        & (s.end == F.length("text") - 1),
    )
    detection_rates = dict(
        with_secrets(table(rows))
        .groupBy("doc_id")
        .agg(avg(is_detected.cast("int")))
        .collect()
    )
    assert (
        detection_rates[0] == 0
        and 0.7
        < detection_rates[20]
        < 0.97
        < detection_rates[32]
        <= detection_rates[64]
        == 1
    )


def test_keys_after_prefix_or_path_are_detected_once_and_redacted(table):
    key_formats = [
        ("key_", 1, 40),
        ("sk_", 3, 32),
        ("otp_", 2, 32),
        ("com/my-app/", 5, 40),
        ("a_", 6, 40),
        ("a/", 7, 40),
    ]
    rows = [
        (prefix, key, f"é {NON_SECRET_TOKENS[5]} {prefix}{key}.")
        for prefix, alphabet_index, length in key_formats
        for key in random_tokens(ALPHABETS[alphabet_index], length, 40)
    ]
    redacted_counts = Counter()
    for row in redact_secrets(
        with_secrets(table(rows, "prefix string, key string, text string"))
    ).collect():
        assert row.text.startswith(f"é {NON_SECRET_TOKENS[5]} ")
        assert sum(span.kind == "random" for span in row.secrets) <= 1
        # The end of a path may also be redacted, since it could be the start of a base64 key.
        before, _, after = row.text.split()[-1].partition("[SECRET]")
        redacted_counts[row.prefix] += row.prefix.startswith(before) and after == "."
    assert min(redacted_counts.values()) >= 36, redacted_counts


def test_borderline_token_is_not_flagged_among_many_non_secret_tokens(table):
    tokens_df = table(
        [(token,) for token in random_tokens(ALPHABETS[5], 20, 50)], "token string"
    )
    borderline_token = (
        tokens_df.where(RandomnessTestSuite().p_value(col("token")).between(0.01, 0.04))
        .first()
        .token
    )
    (long_token,) = random_tokens(ALPHABETS[5], 60, 1)
    texts = [
        borderline_token,
        " ".join([borderline_token, *NON_SECRET_TOKENS]),
        " ".join([long_token, *NON_SECRET_TOKENS]),
    ]
    secrets_df = with_secrets(table(enumerate(texts))).select(
        "doc_id", F.filter("secrets", lambda s: s.kind == "random")
    )
    assert_rows_equal(
        secrets_df, [(0, [("random", 0, 20)]), (1, []), (2, [("random", 0, 60)])]
    )


def test_redaction_replaces_exactly_the_detected_spans(table):
    def redact_spans(text, spans):
        secret_offsets = {i for _, start, end in spans for i in range(start, end)}
        return "".join(
            (
                c
                if i not in secret_offsets
                else "" if i - 1 in secret_offsets else "[SECRET]"
            )
            for i, c in enumerate(text)
        )

    docs_df = table(enumerate(generate_edge_case_texts()))
    expected = [
        (row.doc_id, redact_spans(row.text, row.secrets))
        for row in with_secrets(docs_df).collect()
    ]
    assert_rows_equal(redact_secrets(docs_df), expected)


def test_detection_and_redaction_handle_edge_case_rows(odd_docs):
    secrets_df = with_secrets(odd_docs)
    assert_rows_equal(
        secrets_df.select("doc_id", "secrets"),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert_other_columns_preserved(secrets_df, odd_docs, ["secrets"])
    redacted_df = redact_secrets(odd_docs)
    assert_rows_equal(redacted_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_other_columns_preserved(redacted_df, odd_docs)
    assert with_secrets(odd_docs.limit(0)).count() == 0
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_physical_plan(secrets_df) + get_physical_plan(redacted_df),
    )


def test_secret_findings_query_matches_reference(spark, folder, documents):
    findings = queries.secret_findings(spark, folder).collect()
    assert len(findings) == len(documents) and sum(row.n_random for row in findings) > 5
    for row in findings:
        spans = pattern_secrets(documents[row.doc_id]["text"])
        kind_counts = Counter(kind for kind, *_ in spans)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == span_strings
