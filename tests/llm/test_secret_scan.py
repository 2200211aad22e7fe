"""Test secret patterns against reference regexes and randomness statistics by simulation.

All credentials in this file are fake test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from eventweir.llm.randomness import ENCODINGS, chi_squared_cdf, infer_encoding
from eventweir.llm.secret_scan import (
    find_secrets,
    compute_evidence_threshold,
    secret_scan,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_rows,
    make_arrow_table,
    write_table,
)
from tests.support import sort_rows, collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
EDGE_CASE_SECRET_TEXTS = (
    "😀 é PassWord : 'hunter22' token=short API_KEY\"=abc.def-ghi apikey=token=123456",
    f"token = \"{'0a' * 12}\" {'b' * 23} x{'c' * 24}y secret=token =abcdefgh",
    f"AKIA{'B' * 15} xAKIAAKIA{'7' * 26}z to\u212aen=abcdefgh \u017fecret=abcdefgh",
    f"{make_random_text(1, 100_000)} passwd:at_the_very_end",
)
IDENTIFIER_PARTS = (
    "get set user account by name request handler factory default config value index buffer "
    "stream reader local share python library service manager create update"
).split()


def reference_scan(text):
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in PATTERNS]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def make_random_key(rng, encoding, length):
    return "".join(rng.choices(sorted(encoding.characters), k=length))


def make_random_identifier(rng):
    parts = rng.sample(IDENTIFIER_PARTS, rng.randint(4, 7))
    separator = rng.choice(["", "_", "-", "/"])
    return separator.join(parts if separator else map(str.title, parts))


def get_flagged_ids(spark, texts):
    findings = find_secrets(documents(spark, enumerate(texts))).collect()
    return {
        id_ for id_, spans in findings if any(span.kind == "random" for span in spans)
    }


def test_pattern_results_match_reference_regexes(spark, sample_dir, tmp_path):
    sample = read_rows(sample_dir, "documents", "doc_id", "text")
    rows = [
        *sample,
        *make_edge_case_rows(5000),
        *enumerate(EDGE_CASE_SECRET_TEXTS, 6000),
    ]
    findings = collect_sorted_rows(
        secret_scan(spark, write_table(tmp_path, "documents", make_arrow_table(rows)))
    )
    matches = [
        (
            *row[:5],
            ",".join(
                span for span in row[5].split(",") if not span.startswith("random")
            ),
        )
        for row in findings
    ]
    assert matches == sort_rows((id_, *reference_scan(text)) for id_, text in rows)
    assert any(row[6] for row in findings) and all(
        any(row[1:4]) for row in findings if row[6]
    )


def test_assignment_span_covers_name_and_value(spark):
    texts = ["😀 PassWord : 'hunter22' token=short", f"token={'a' * 24}"]
    findings = find_secrets(documents(spark, enumerate(texts))).collect()
    assert {id_: [span[:3] for span in spans] for id_, spans in findings} == {
        0: [("assign", 2, 22)],
        1: [("assign", 0, 30), ("hex", 6, 30)],
    }


def test_detects_random_keys_among_identifiers(spark):
    rng = random.Random(2)
    keys = [
        make_random_key(rng, encoding, n)
        for encoding in ENCODINGS
        for n in (24, 40, 80) * 10
    ]
    identifiers = [make_random_identifier(rng) for _ in range(3000)]
    flagged_ids = get_flagged_ids(
        spark, [f"see {string} here" for string in keys + identifiers]
    )
    true_positives = sum(id_ < len(keys) for id_ in flagged_ids)
    assert true_positives >= 0.9 * len(keys) and len(
        flagged_ids
    ) - true_positives <= 0.05 * len(flagged_ids)


def test_key_at_end_of_path_has_code_point_offsets(spark):
    key = make_random_key(random.Random(3), infer_encoding("aZ0"), 40)
    prefix = "😀 /usr/local/share/service_accounts/"
    ((_, (span,)),) = find_secrets(documents(spark, [(1, f"{prefix}{key}.")])).collect()
    assert span[:4] == ("random", len(prefix), len(prefix) + 40, "base62")


def test_non_random_strings_raise_threshold_only_for_similar_lengths(spark):
    keys = [
        "kQ7mXbbTe4LwwRnz",
        make_random_key(random.Random(3), infer_encoding("aZ0"), 40),
    ]
    assert get_flagged_ids(spark, keys) == {0, 1}
    assert get_flagged_ids(spark, keys + ["AaaaaaaaBbbbbbbbCcccc"] * 5000) == {1}


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_random_string_statistics_have_expected_means(encoding):
    rng = random.Random(4)
    results = [
        encoding.statistics(make_random_key(rng, encoding, 48)) for _ in range(2000)
    ]
    means = {name: np.mean([result[name] for result in results]) for name in results[0]}
    expected_classes_mean = 2 if len(encoding.characters) > 36 else 1
    assert means == pytest.approx(
        {"alphabet": 1, "classes": expected_classes_mean, "runs": 1, "serial": 1}, 0.15
    )
    assert infer_encoding(make_random_key(rng, encoding, 2000)) is encoding


@pytest.mark.parametrize(
    ("test", "string"),
    [
        ("alphabet", "77a7aa777a7aa77a777aa7a77a77a7aa"),
        ("runs", "08273645190918273645afbecdcebfad"),
        ("serial", "00112233445566778899aabbccddeeff"),
    ],
)
def test_each_statistic_detects_its_non_random_pattern(test, string):
    encoding = infer_encoding(string)
    assert encoding.statistics(string)[test] > 15 and encoding.p_value(string) == 1


def test_chi_squared_approximation_matches_simulation():
    for noncentrality in (0, 16, 64):
        samples = np.random.default_rng(5).noncentral_chisquare(
            5, noncentrality, 400_000
        )
        for probability in (0.01, 0.05, 0.5, 0.99):
            approximation = chi_squared_cdf(
                np.quantile(samples, probability), 5, noncentrality
            )
            assert approximation == pytest.approx(probability, rel=0.25)


def test_evidence_threshold_follows_fdr_step_up_procedure():
    one_in_32, one_in_1024 = 5 * 16, 10 * 16
    assert compute_evidence_threshold({one_in_32: 1, 0: 9}, 0.05) is None
    assert (
        compute_evidence_threshold({one_in_1024: 1, one_in_32: 1, 0: 8}, 0.05)
        == one_in_1024
    )
    assert (
        compute_evidence_threshold({one_in_1024: 1, one_in_32: 6, 0: 3}, 0.05)
        == one_in_32
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
