"""Tests for secret scanning. All keys, tokens and passwords here are fake test data."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm import jobs
from forecourt.llm.expressions import let
from forecourt.llm.randomness import ENCODINGS, benjamini_hochberg, run_randomness_tests
from forecourt.sources.tables import create_small_df
from tests.llm.corpus import assert_jvm_only, documents, write_corpus_table
from tests.support import physical_plan

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "apikey",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        "= '",
        '":"',
        " ",
        "\n",
        "😀",
    ),
    *(
        "abc",
        "hunter22",
        "AKIA",
        "AKIAMADEUP00",
        "FORATEST",
        "0123456789ab",
        "deadbeefcafe",
        "é",
    ),
]


def reference_regex_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def reference_p_value(token):
    alphabet = next(
        symbols for _, pattern, symbols in ENCODINGS if re.fullmatch(pattern, token)
    )
    n, size = len(token), len(alphabet)

    def chi_squared(groups):
        counts = np.array([sum(map(token.count, group)) for group in groups])
        expected = np.array([len(group) for group in groups]) * n / size
        return ((counts - expected) ** 2 / expected).sum()

    def z_score(ratio, dof):
        return (np.cbrt(ratio) - 1 + 2 / 9 / dof) / (2 / 9 / dof) ** 0.5

    class_chars = (
        re.findall(pattern, alphabet)
        for pattern in ("[0-9]", "[a-z]", "[A-Z]", "[+/_-]")
    )
    classes = list(filter(None, class_chars))
    values = np.array([*map(alphabet.index, token)])
    products = (values[1:] - (size - 1) / 2) * (values[:-1] - (size - 1) / 2)
    runs = -np.sign(products).sum()
    serial = products.sum() / np.arange(size).var()
    uniformity = z_score(chi_squared(alphabet) / (size - 1), size - 1)
    statistic = chi_squared(classes) + uniformity**2
    statistic += (runs**2 + (serial + 0.75 * runs) ** 2 / (1 - 0.75**2)) / (n - 1)
    mean = len(classes) + 2 + min(n, 64)
    z = z_score(statistic / mean, mean**2 / (mean + min(n, 64)))
    return 1 / (1 + np.exp(-1.5976 * z - 0.070566 * z**3))


def reference_findings(text):
    patterns = (
        f"[A-Za-z0-9{extra_chars}]{{16,}}={{0,2}}" for extra_chars in ("", "+/", "_-")
    )
    tokens = {
        match.span(): match[0].rstrip("=")
        for pattern in patterns
        for match in re.finditer(pattern, text)
    }
    tokens = {
        span: token
        for span, token in tokens.items()
        if not re.fullmatch("[A-Z]?[a-z]+", token)
    }
    weights = {(start, end): np.log2(end - start) for start, end in tokens}
    total_weight, spans = sum(weights.values()), []
    tests = sorted(
        (reference_p_value(token) * total_weight / weights[span], span)
        for span, token in tokens.items()
    )
    n_discoveries = max(
        (rank for rank, (value, _) in enumerate(tests, 1) if value <= 0.02 * rank),
        default=0,
    )
    for start, end in sorted(span for _, span in tests[:n_discoveries]):
        if spans and start < spans[-1][1]:
            start, end = spans[-1][0], max(end, spans.pop()[1])
        spans.append((start, end))
    return [text[start:end] for start, end in spans]


def test_regex_findings_match_reference_and_preserve_all_spans(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token=abcdef",
        "token=" + "a" * 24,
        "😀 token=abcdefg " * 5000,
    ]
    write_corpus_table(tmp_path, "documents", enumerate(texts))
    findings_df = jobs.secret_findings(spark, str(tmp_path))
    assert_jvm_only(physical_plan(findings_df))
    assert "Exchange" not in physical_plan(findings_df)
    rows = sorted(findings_df.collect())
    assert min(np.sum([row[1:4] for row in rows], axis=0)) > 50
    for row, text in zip(rows, texts, strict=True):
        spans = reference_regex_spans(text)
        assert list(row[1:4]) == [
            sum(s.startswith(kind) for s in spans) for kind, *_ in RULES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == spans


def test_randomness_statistics_match_standard_formulas(spark):
    token = "9f3a07c1be52d8460fa9e1375c0b2d68e4a7"
    result = spark.range(1).select(run_randomness_tests(lit(token))).head()[0]
    values = np.array([int(symbol, 16) for symbol in token])
    n = len(token)
    chi_squared = ((np.bincount(values, minlength=16) - n / 16) ** 2 / (n / 16)).sum()
    n_runs = 1 + np.count_nonzero(np.diff(values > 7))
    n_digits = (values < 10).sum()
    products = (values[1:] - 7.5) * (values[:-1] - 7.5) / np.arange(16).var()
    assert result[:5] == (
        "hex",
        pytest.approx((n_digits - n * 10 / 16) ** 2 / (n * 10 / 16 * 6 / 16)),
        pytest.approx(((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / (2 / 135) ** 0.5),
        pytest.approx((n_runs - (n + 1) / 2) / ((n - 1) / 4) ** 0.5),
        pytest.approx(products.sum() / (n - 1) ** 0.5),
    )


def test_benjamini_hochberg_applies_weighted_step_up_procedure(spark):
    cases = [
        ([(0.04, 1.0), (0.045, 1.0)], [0.04, 0.045]),
        ([(0.04, 1.0), (0.9, 1.0)], []),
        ([(0.04, 9.0), (0.9, 1.0)], [0.04]),
        ([(0.9, 1.0), (0.03, 1.0), (0.001, 1.0)], [0.03, 0.001]),
        ([], []),
    ]
    schema = (
        "tests array<struct<p_value: double, weight: double>>, expected array<double>"
    )
    discoveries = let(col("tests"), lambda tests: benjamini_hochberg(tests, 0.05))[
        "p_value"
    ]
    rows = (
        create_small_df(spark, cases, schema).select(discoveries, "expected").collect()
    )
    assert all(actual == expected for actual, expected in rows)
