import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from instalake.llm.queries import secret_report
from instalake.llm.secret_scan import RULES, Rule, build_index, candidates, find_secrets
from instalake.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, get_query_plan, records

# All credentials here are fake test data.
TEXTS = [
    *EDGE_CASE_TEXTS,
    '😀é API_KEY" = "made-up" and Passwd:short and apikey=madeup',
    "token:token: abcdefg",
    "toKen=İstanbul Key toKen=abcdefg",
    f"AKIA{'X' * 15} AKIA{'X' * 16} {'a' * 23} {'0f' * 12}G{'0F' * 12} secret={'e' * 40}",
    f"ghp_{'x' * 36} xoxb-{'0' * 10} AIza{'x' * 35} sk_live_{'x' * 16} Bearer {'x' * 20} db://user:madeup@host",
    f"eyJ{'x' * 8}.eyJ{'x' * 8}.{'x' * 8}\n-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
    generate_text(1, 50_000) + " password=madeup" * 3000,
]


def matches_term(term: str | Query, text: str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        matches_term(subterm, text) for subterm in term.terms
    )


def brute_force_secret_scan(rows, rules):
    for doc_id, text in rows:
        for rule_index, rule in enumerate(rules):
            for match in re.finditer(rule.pattern, text or "", re.ASCII):
                if len(match[rule.group]) >= rule.min_length:
                    yield doc_id, rule_index, rule.kind, *match.span()


def test_trigram_query_requires_only_mandatory_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == Query(
        True, frozenset({"aki", "kia"})
    )
    query = build_trigram_query(r"(abcd|x[yz]z)\d+end(ing)?")
    assert [
        matches_term(query, text)
        for text in ("abc bcd end", "xzz end", "abc end", "xyz")
    ] == [True, True, False, False]
    for pattern in (
        "[0-9a-f]+",
        "abc|.",
        "(abc)*",
        "[^abc]{3}",
        r"\p{L}abc",
        "[a-z&&[^x]]abc",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [
        RULES[0].pattern,
        "a(bc)+d{2,}e?f",
        "(ab|c[de]|)xy[^q]z{4}",
        r"\babc?é[a-c]{2}yz.",
    ],
)
@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(
        st.from_regex(
            pattern, fullmatch=True, alphabet=st.characters(max_codepoint=255)
        )
    )
    assert matches_term(build_trigram_query(pattern), text)


def test_find_secrets_matches_brute_force_without_python_udfs(spark, as_if_huge):
    rows = [(i * 37 - 300, text) for i, text in enumerate(TEXTS)] + [
        (None, "token=madeup")
    ]
    secrets_df = find_secrets(documents(spark, [*rows, rows[6]]))
    expected = list(brute_force_secret_scan(rows, RULES))
    assert {row[2] for row in expected} == {rule.kind for rule in RULES}
    assert_same_rows(secrets_df, expected)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(secrets_df))


def test_full_index_supports_new_rules_and_prunes_candidates(spark):
    docs_df = documents(spark, [(0, "xyz abc"), (1, "abc"), (2, "ABCxyz"), (64, None)])
    rule = Rule("new", "ABC.*xyz")
    index = build_index(docs_df)
    assert candidates(index, [build_trigram_query(rule.pattern)]).collect() == [
        (0, [0b101])
    ]
    assert find_secrets(docs_df, [rule], index).collect() == [(2, 0, "new", 0, 6)]


def test_no_documents(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_dir):
    generic_rules = [
        RULES[0],
        Rule("access", "AKIA[A-Z0-9]+", 0, 20),
        Rule("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = []
    for row in records(data_dir, "documents"):
        spans = sorted(
            brute_force_secret_scan([(row["doc_id"], row["text"])], generic_rules),
            key=lambda span: (span[3], span[1]),
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for *_, kind, start, end in spans
        )
        counts = (
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(secret_report(spark, data_dir), expected)
