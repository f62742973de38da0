"""Test all corpus queries on empty tables, and those verifiable in SQL on realistic data."""

import pytest

import corpus_pipeline
from tests.comparing import assert_matches_definition
from wattledger.llm.decontamination import benchmark_contamination
from wattledger.llm.embedding_dedup import embedding_near_duplicates
from wattledger.llm.licenses import license_scan
from wattledger.llm.main_text import page_main_text
from wattledger.llm.quality import quality_scores
from wattledger.llm.repeats import repeated_passages
from wattledger.llm.simhash import simhash_near_duplicates
from wattledger.llm.toxicity import toxicity_scores
from wattledger.llm.unigram import sentencepiece_round_trip

QUERIES = [
    corpus_pipeline.run,
    benchmark_contamination,
    embedding_near_duplicates,
    license_scan,
    page_main_text,
    quality_scores,
    repeated_passages,
    sentencepiece_round_trip,
    simhash_near_duplicates,
    toxicity_scores,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, corpus, all_cases_at_once, query):
    data_dir = corpus()

    def check(query):
        assert query(spark, data_dir).collect() == []

    all_cases_at_once(check)


def test_contamination_matches_sql_definition(spark, small_dir):
    result_df = benchmark_contamination(spark, small_dir)
    assert_matches_definition(result_df, "benchmark_contamination", small_dir)


def test_license_mentions_match_sql_definition(spark, small_dir):
    result_df = license_scan(spark, small_dir).drop("labels", "score")
    assert_matches_definition(result_df, "license_mentions", small_dir)


def test_tokenization_round_trips_realistic_documents(spark, small_dir):
    assert sentencepiece_round_trip(spark, small_dir).filter("NOT round_trip").isEmpty()
