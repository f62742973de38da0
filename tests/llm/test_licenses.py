"""Test license template matching, and check license mentions against their SQL definition."""

from random import Random

import pytest

from tests.comparing import assert_matches_definition, assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe, generate_sentence
from wattledger.llm.licenses import license_scan, with_licenses
from wattledger.llm.token_automaton import TokenAutomaton

TEMPLATE = (
    'Granted by <<var;name="who";original="us";match=".+">> to <<var;name="n";match="one|all of">> '
    "you <<beginOptional>>for <<beginOptional>>just<<endOptional>> today<<endOptional>>"
)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("granted by ann to one you", [(0, 6)]),
        ("so granted by a b c to all of you for just today", [(1, 13)]),
        ("granted by ann to one you for today", [(0, 8)]),
        ("granted by ann to one you just today", [(0, 6)]),
        ("granted by to to one you granted by bo to one you", [(0, 6), (6, 12)]),
        ("granted by to one you", []),
        ("granted by a b c d to one you", []),
        ("granted by ann to all you", []),
        ("granted not by ann to one you", []),
    ],
)
def test_only_optional_and_replaceable_regions_may_differ(text, spans):
    matches = TokenAutomaton([TEMPLATE], max_replaced_words=3).matches(
        text.encode().split()
    )
    assert [match[:2] for match in matches] == spans


@pytest.mark.parametrize(
    "template",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a<<endOptional>>",
        "<<beginOptional>>a",
        "<<b>>a",
    ],
)
def test_rejects_invalid_template(template):
    with pytest.raises(ValueError, match="template"):
        TokenAutomaton([template])


def test_distinguishes_license_grants_from_mentions(spark, corpus):
    isc_text = """Copyright (c) 2020 Made Up Ltd. Permission to use, copy, modify, and distribute this
    # software for any purpose with or without fee is hereby granted, provided that the above
    # copyright notice and this permission notice appear in all copies."""
    cases = [
        (isc_text, "isc", 1.0),
        (isc_text.replace("any purpose", "no purpose"), "", 0.0),
        ("I prefer the MIT license to cc-by, CC BY!", "cc-by,mit", 0.5),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0", 1.0),
        (
            "Licensed under the GNU General Public License, version 3",
            "gpl,gpl-3.0",
            1.0,
        ),
        (
            generate_sentence(Random(5), 100_000) + " Released under the MIT License",
            "mit",
            1.0,
        ),
        ("submit license, apache licenseé", "", 0.0),
        *((text, "", 0.0) for text in EDGE_CASE_TEXTS),
    ]
    data_dir = corpus(documents=enumerate(case[0] for case in cases))
    result_df = license_scan(spark, data_dir)
    expected = [(i, *case[1:]) for i, case in enumerate(cases)]
    assert_same_rows(result_df.select("doc_id", "labels", "score"), expected)
    assert_matches_definition(
        result_df.drop("labels", "score"), "license_mentions", data_dir
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "🙂 é: (Copyright 2020 Año. All rights  reserved.)"
    documents_df = make_dataframe(
        spark, "documents", [(None, text)] * 2, "licenses", "n_words"
    )
    matches = [
        match for row in with_licenses(documents_df).collect() for match in row.licenses
    ]
    assert [text[match.start : match.end] for match in matches] == [text[6:-2]] * 2
