"""Test benchmark contamination detection against its SQL definition and hand-computed cases."""

from random import Random

import pytest

from tests.comparing import assert_matches_definition, assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe, generate_sentence
from wattledger.llm.decontamination import benchmark_contamination, with_contamination

WORDS = [f"w{index}" for index in range(30)]
ITEMS = [
    (10, " ".join(WORDS)),
    (9, " ".join(WORDS[5:25])),
    (9, "Short ítem"),
    (2, None),
    (3, "?!"),
]


def test_partial_item_overlaps_match_sql_definition(spark, corpus):
    excerpts = [
        " ".join(["x", *WORDS[i : i + size]])
        for i in range(20)
        for size in (12, 13, 14)
    ]
    threshold_texts = ["short ítem" + " x" * count for count in (38, 39)]
    variants = [
        "SHORT -- ítem!",
        "short Ítem",
        "ashort ítem",
        generate_sentence(Random(3), 50_000) + ITEMS[0][1],
    ]
    texts = [*EDGE_CASE_TEXTS, *excerpts, *threshold_texts, *variants]
    data_dir = corpus(documents=enumerate(texts), benchmark=ITEMS * 2)
    result_df = benchmark_contamination(spark, data_dir)
    assert_matches_definition(result_df, "benchmark_contamination", data_dir)


def test_overlapping_ngrams_of_mixed_lengths_match_sql_definition(spark, corpus):
    rng = Random(5)

    def generate_text(n_words):
        return " ".join(rng.choices("ab", k=n_words))

    items = [*map(generate_text, (6, 7, 9, 12, 13, 13, 14, 20, 60, 200)), "a " * 20]
    texts = [*map(generate_text, range(0, 600, 3)), "a " * 5000]
    data_dir = corpus(documents=enumerate(texts), benchmark=enumerate(items))
    result_df = benchmark_contamination(spark, data_dir)
    assert_matches_definition(result_df, "benchmark_contamination", data_dir)


@pytest.mark.parametrize("automaton_bytes", [1000, 20])
def test_span_offsets_refer_to_original_text(spark, automaton_bytes):
    items = [
        (10, "Who built it?", "the año team"),
        (9, "built it first", None),
        (None, "end", ""),
    ]
    benchmark_df = spark.createDataFrame(
        items, "item_id int, question string, answer string"
    )
    text = "🙂 WHO  built\nit, first? Not the año-team; end"
    documents_df = make_dataframe(
        spark, "documents", [(None, text), (None, text)], "hit_spans", "n_hit"
    )
    rows = with_contamination(
        documents_df,
        benchmark_df,
        ["question", "answer"],
        automaton_bytes=automaton_bytes,
    ).collect()

    assert rows[0] == rows[1]
    assert (rows[0].n_words, rows[0].n_hit, rows[0].item_ids) == (10, 8, ["10", "9"])
    matched_texts = [text[span.start : span.end] for span in rows[0].hit_spans]
    assert matched_texts == ["WHO  built\nit, first", "the año-team; end"]


def test_empty_benchmark_produces_no_matches(spark, corpus):
    result_df = benchmark_contamination(spark, corpus(documents=[(1, "two words")]))
    assert_same_rows(result_df.drop("items_sha256"), [(1, 2, 0, 0, False)])
