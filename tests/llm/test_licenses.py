import pytest

from tests.llm.support import collect_by_id, documents, terms
from tests.support import values
from tillhouse.llm.licenses import NOTICES, Notice, scan_licenses


def reference_license_matches(text, notices):
    tokens, matches = terms(text), []
    for notice_id, notice in enumerate(notices):
        required_words = [
            (offset, word)
            for offset, (word, is_required) in enumerate(notice.words())
            if is_required
        ]
        first_offset, first_word = required_words[0]
        for start in (i for i, word in enumerate(tokens) if word == first_word):
            if all(
                tokens[
                    start + offset - first_offset : start + offset - first_offset + 1
                ]
                == [word]
                for offset, word in required_words
            ):
                matches.append((start, notice_id, notice.label))
    return sorted(matches)


def test_scan_matches_reference(spark, texts):
    notices = [*NOTICES, Notice("echo", "[w w w]"), Notice("single", "[one]")]
    texts = [
        *texts,
        *(notice.wording for notice in NOTICES),
        "CC BY-NC " * 3000,
        "nc by cc by",
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts), notices))
    for doc_id, text in enumerate(texts):
        assert results[doc_id].n_words == len(terms(text))
        assert [
            match[:3] for match in results[doc_id].matches
        ] == reference_license_matches(text, notices)


def test_key_phrases_are_required_and_optional_words_raise_score(spark):
    texts = [
        "Licensed under the GNU General Public License, version 3.",
        "GNU General Public License version 3",
        "Licensed under the GNU General Private License, version 3.",
        "Released under the MIT License. All rights reserved.",
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    expected_labels = [["gpl-3"], ["gpl-3"], [], ["all-rights-reserved", "mit"]]
    assert [results[doc_id].labels for doc_id in range(4)] == expected_labels
    assert 1 == results[0].score > results[1].score > results[2].score == 0


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = documents(
        spark, ["cc by nc", "cc by nc", "cc by", "x x nc"], ids=[1, 1, None, None]
    )
    assert (
        values(scan_licenses(docs), "doc_id", "size(matches)")
        == [(None, 0)] * 2 + [(1, 1)] * 2
    )
    assert scan_licenses(documents(spark, [])).count() == 0


def test_notice_without_key_phrase_raises():
    with pytest.raises(ValueError, match="key phrase"):
        Notice("mine", "do what you like").words()
