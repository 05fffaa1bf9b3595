import re

import pytest

from instalake.llm.license_templates import NAME, TEMPLATES, Template, either, optional
from instalake.llm.licenses import REPLACEABLE_WORDS, TemplateAutomaton, scan_licenses
from instalake.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_texts,
    documents,
    generate_text,
    find_word_matches,
)
from tests.support import assert_same_rows, records

# Synthetic license template.
MARKUP = f"{optional('The Tiny ' + optional('Free') + ' License')} You {either('may', 'are free to')} ask {NAME} for it"


def spans(templates, text: str) -> list[tuple]:
    return [
        (match[0], text[match[4] : match[5]])
        for match in TemplateAutomaton(templates, 4).scan(as_texts([text]))[1][0]
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é😀 YOU may,\nask Zoë for it. More", "YOU may,\nask Zoë for it"),
        (
            "The Tiny License: you are free to ask a b c d for it",
            "The Tiny License: you are free to ask a b c d for it",
        ),
        (
            "the tiny free license you may ask for it for it",
            "the tiny free license you may ask for it for it",
        ),
        ("The Tiny you may ask me for it", "you may ask me for it"),
        ("You may not ask me for it", None),
        ("You may ask for it", None),
        ("You may ask a b c d e for it", "You may ask a b c d e for it"),
        ("You may ask me for", None),
    ],
)
def test_only_optional_and_replaceable_regions_may_vary(text, expected):
    assert spans([Template("tiny", "license", MARKUP)], text) == (
        [("tiny", expected)] if expected else []
    )


def test_templates_may_be_one_word_or_begin_with_a_replaceable_region():
    templates = [
        Template("word", "mention", "copyleft"),
        Template("named", "notice", f"{NAME} is free"),
    ]
    assert spans(templates, "Tool is free, copyleft") == [
        ("named", "is free"),
        ("word", "copyleft"),
    ]


@pytest.mark.parametrize(
    "markup",
    ["a <<endOptional>>", "<<beginOptional>> a", optional("a"), 'a <<var;match="b+">>'],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([Template("broken", "license", markup)], 4)


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.label} {template.form}"
)
def test_template_matches_its_own_text_unless_truncated(template):
    rendered = re.sub(
        r'<<var;match="([^"|]*)[^"]*">>',
        r"\1",
        template.markup.replace(NAME, "Example Authors"),
    )
    required_text = re.sub(
        "<<beginOptional>>.*?<<endOptional>>", " ", rendered, flags=re.DOTALL
    )
    assert spans([template], re.sub("<<.*?>>", " ", rendered)) and spans(
        [template], required_text
    )
    assert not spans(
        [template], required_text[: find_word_matches(required_text)[-1].start()]
    )


@pytest.mark.parametrize(
    "template",
    [t for t in TEMPLATES if t.form == "license"],
    ids=lambda template: template.label,
)
@pytest.mark.parametrize("words", [21, 5000])
def test_matches_copyright_holder_lists_of_any_length(template, words):
    required_markup = re.sub(
        "<<beginOptional>>.*?<<endOptional>>", " ", template.markup, flags=re.DOTALL
    )
    # Build a synthetic copyright holder list and a copy of the license truncated partway through that list.
    holders = generate_text(1, words)
    text = re.sub(
        r'<<var;match="([^"|]*)[^"]*">>', r"\1", required_markup.replace(NAME, holders)
    ).strip(" \n.")
    truncated = text[: text.rindex(holders) + 30]
    assert spans(TEMPLATES, text) == [(template.label, text)]
    assert (
        spans(TEMPLATES, f" {generate_text(2, 50)} ".join([text, truncated, text, ""]))
        == [(template.label, text)] * 2
    )
    assert TemplateAutomaton(TEMPLATES, REPLACEABLE_WORDS).scan(as_texts([text]))[
        2
    ] == [1]


def test_undelimited_replaceable_region_is_length_limited():
    templates = [
        Template(
            "open",
            "notice",
            f"{optional('Copyright ' + NAME)} made by {NAME} {optional('only')}",
        )
    ]
    assert spans(templates, "Copyright a b c d e made by f g h i j k") == [
        ("open", "made by f g h i")
    ]


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000) + " CC BY-NC"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "cc by"),
        (8, "nc"),
        (9, long_text),
        (9, long_text),
    ]
    match = (
        "cc-by-nc",
        "mention",
        100_000,
        100_003,
        len(long_text) - 8,
        len(long_text),
    )
    expected = [
        (doc_id, len(find_word_matches(text)), [], 0.0) for doc_id, text in rows[:-2]
    ]
    assert_same_rows(
        scan_licenses(documents(spark, rows)),
        [*expected, *2 * [(9, 100_003, [match], 3 / 100_003)]],
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_report_matches_phrase_search_and_adds_labels(spark, data_dir):
    phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    report = {row.doc_id: row for row in license_report(spark, data_dir).collect()}
    for document in records(data_dir, "documents"):
        words = [match[0] for match in find_word_matches(document["text"])]
        normalized_text = f" {' '.join(words)} "
        hits = {
            normalized_text.count(" ", 0, phrase_match.start()): label
            for label, phrase in phrases.items()
            for phrase_match in re.finditer(f"(?= {phrase} )", normalized_text)
        }
        row, labels = report[document["doc_id"]], sorted(set(hits.values()))
        assert row[1:6] == (
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert {"mit", "gpl-3", "all-rights-reserved"} <= {
        row.labels for row in report.values()
    }
