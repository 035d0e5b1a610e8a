import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from barloom.llm.suffix_automaton import SuffixAutomaton
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    corpus,
    random_text,
    with_colliding_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "soft": "la li lo ma mi mo na",
    "hard": "krz pft tsk gr bl ek ux",
    "greek": "λα μο νι τε ρυ",
}


def _count_greedy_phrases(text: bytes, sample: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.fixture(scope="module")
def labelled(spark):
    rng, langs = random.Random(0), [*SYLLABLES] * 20
    texts = [random_text(rng, 60, SYLLABLES[lang]) for lang in langs]
    return with_colliding_columns(
        corpus(
            spark,
            [*texts, "unlabelled words", None, "123"],
            lang=[*langs, None, "mute", "digits"],
        )
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_automaton_phrase_count_matches_naive_substring_search(sample, text):
    byte_matrix = np.frombuffer(text.encode(), np.uint8)[None]
    assert SuffixAutomaton.of(sample.encode()).count_phrases(
        byte_matrix
    ) == _count_greedy_phrases(text.encode(), sample.encode())


def test_predicts_language_of_held_out_documents(spark, market_dir):
    labels = pq.read_table(
        f"{market_dir}/documents.parquet", columns=["doc_id", "lang"]
    ).to_pandas()
    predictions = queries.language_id(spark, market_dir).toPandas().merge(labels)
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert len(predictions) == len(labels) and predictions.score.between(0, 1).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_prediction_uses_full_text_and_is_case_insensitive(spark, model):
    rng = random.Random(1)
    soft, hard, greek = (
        random_text(rng, 3000, syllables) for syllables in SYLLABLES.values()
    )
    texts = [f"{soft[:5000]} {hard}", hard, greek.upper(), "mali lona", "日本語"]
    _, langs, scores = zip(
        *sorted_tuples(
            identify_languages(corpus(spark, texts), model),
            "doc_id",
            "lang_pred",
            "score",
        )
    )
    assert langs[:4] == ("hard", "hard", "greek", "soft")
    assert scores[4] < 0.01 < scores[0] < scores[1]


def test_texts_without_letters_are_undetermined_and_other_columns_are_preserved(
    spark, model
):
    predictions_df = identify_languages(
        with_colliding_columns(corpus(spark, EDGE_CASE_TEXTS * 2)).selectExpr(
            "*", "'old' AS score"
        ),
        model,
    )
    assert_colliding_columns_preserved(predictions_df)
    for text, (_, lang, score) in zip(
        EDGE_CASE_TEXTS * 2,
        sorted_tuples(predictions_df, "doc_id", "lang_pred", "score"),
        strict=True,
    ):
        assert (
            lang in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )


def test_fit_uses_only_labelled_texts_with_letters_regardless_of_partitioning(
    labelled, model
):
    refitted_model = fit_language_model(labelled.repartition(3))
    assert set(model) == set(SYLLABLES)
    assert all(
        np.array_equal(model[lang].edges, refitted_model[lang].edges)
        for lang in SYLLABLES
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(labelled, max_languages=2)


def test_filter_keeps_requested_languages(spark, model):
    docs_df = corpus(spark, ["lamina molo", "krzek tskux", "42", None])
    assert (
        sorted_tuples(filter_by_language(docs_df, model)) == sorted_tuples(docs_df)[:2]
    )
    assert sorted_tuples(
        filter_by_language(docs_df, model, ["hard", "und"], min_score=0), "doc_id"
    ) == [(1,)]


def test_handles_ties_single_language_models_and_empty_inputs(spark, model):
    docs_df = corpus(spark, ["lamina molo"])
    assert sorted_tuples(
        identify_languages(docs_df, dict.fromkeys("ba", model["soft"])),
        "lang_pred",
        "score",
    ) == [("a", 0)]
    assert sorted_tuples(
        identify_languages(docs_df, {"only": model["soft"]}), "lang_pred", "score > 0.5"
    ) == [("only", True)]
    assert sorted_tuples(
        identify_languages(docs_df, fit_language_model(corpus(spark, []))),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(corpus(spark, []), model).collect() == []
