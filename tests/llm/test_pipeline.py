"""Test that each pipeline stage handles its injected bad records and preserves clean documents."""

from random import Random

import pytest

from corpus_pipeline import STAGES, run
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_dataframe, generate_sentence

# Dummy credential for testing.
SECRET = "password=made-up-1"


def test_pipeline_applies_all_stages_in_sequence(spark, corpus):
    rng = Random(9)
    clean_texts = [generate_sentence(rng, 120) for _ in range(60)]
    low_quality_texts = [
        generate_sentence(rng, 120).replace(" ", "### ") for _ in range(30)
    ]
    benchmark_item = generate_sentence(rng, 30)
    secret_context = generate_sentence(rng, 120)
    duplicates = [clean_texts[0], clean_texts[1].replace(" ", "  ", 1).lower()]
    texts = [
        *clean_texts,
        *low_quality_texts,
        *duplicates,
        f"{generate_sentence(rng, 100)} {benchmark_item}",
        f"{secret_context} {SECRET}",
    ]
    data_dir = corpus(
        documents=[(i, text, "en", "web", len(text)) for i, text in enumerate(texts)],
        labels=[(i, int(i < 60)) for i in range(20, 80)],
        benchmark=[(0, benchmark_item)],
    )

    expected = [
        *enumerate(clean_texts),
        (len(texts) - 1, f"{secret_context} password=[REDACTED]"),
    ]
    assert_same_rows(
        run(spark, data_dir).drop("token_ids", "n_tokens"),
        [(i, text, "en", "web", len(text), True) for i, text in expected],
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_case_rows_and_preserves_colliding_columns(
    spark, corpus, all_cases_at_once, name
):
    long_text = generate_sentence(Random(10), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, long_text),
    ]
    colliding_columns = [
        "score",
        "fingerprint",
        "contaminated",
        "findings",
        "others",
        "a.b",
    ]
    documents_df = make_dataframe(spark, "documents", rows, *colliding_columns)
    data_dir = corpus()

    def check(name):
        result_df = dict(STAGES)[name](spark, documents_df, data_dir)
        expected = [rows[0], *rows[3:]] if name == "simhash_near_dedup" else rows
        result_df = result_df.drop("token_ids", "n_tokens", "round_trip")
        assert result_df.dtypes == documents_df.dtypes
        passthrough_values = (None, None, None, *["own"] * len(colliding_columns))
        assert_same_rows(result_df, [row + passthrough_values for row in expected])

    all_cases_at_once(check)
