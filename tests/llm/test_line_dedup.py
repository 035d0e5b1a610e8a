import pytest

from barloom.llm import line_dedup, queries
from barloom.llm.line_dedup import remove_boilerplate
from tests.builders import sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    corpus,
    with_colliding_columns,
)


@pytest.fixture(autouse=True, params=["listed", "joined"])
def either_route(request, monkeypatch, conf) -> None:
    if request.param == "joined":
        monkeypatch.setattr(line_dedup, "MAX_LISTED_LINES", -1)
        conf("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_query_matches_reference_sql(spark, market_dir):
    expected = run_sql(queries.read_reference_sql("line_dedup"), market_dir)
    assert any(expected["lines_removed"].to_pylist())
    assert_same_rows(queries.line_dedup(spark, market_dir), expected)


def test_removes_line_only_from_sites_where_its_frequency_exceeds_ratio(spark):
    pages = [
        ("small", "menu\nfirst\n\n  menu\r", "first\n", 2),
        ("small", "menu", "", 1),
        ("small", "own\n\nown\nown", "own\n\nown\nown", 0),
        ("large", "menu\na", "menu\na", 0),
        ("large", "menu\nb", "menu\nb", 0),
        ("large", None, None, 0),
        ("large", "", "", 0),
        (None, "footer\nc", "c", 1),
        (None, "Footer\nfooter", "Footer", 1),
        ("lone", "menu", "menu", 0),
    ]
    sites, texts, cleaned_texts, removed_counts = zip(*pages)
    result_df = remove_boilerplate(
        corpus(spark, texts, source=sites), ratio=0.5, min_pages=2
    )
    assert sorted_tuples(result_df, "doc_id", "text", "lines_removed") == list(
        zip(range(len(pages)), cleaned_texts, removed_counts)
    )


def test_rows_with_duplicate_ids_count_as_separate_pages(spark):
    docs_df = corpus(
        spark,
        ["ad\nkept", "own\nad", "ad\ntwice", "ad\ntwice"],
        doc_id=[1, 1, None, None],
    )
    assert sorted_tuples(remove_boilerplate(docs_df), "doc_id", "text") == [
        (None, "twice")
    ] * 2 + [(1, "kept"), (1, "own")]


def test_preserves_edge_case_texts_and_other_columns(spark):
    texts = [text and f"{text}\nshared footer" for text in EDGE_CASE_TEXTS]
    docs_df = with_colliding_columns(corpus(spark, texts))
    cleaned_df = remove_boilerplate(docs_df, site="site", count_as=None)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert sorted_tuples(cleaned_df, "doc_id", "text") == list(
        enumerate(EDGE_CASE_TEXTS)
    )
    assert_colliding_columns_preserved(cleaned_df)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_boilerplate(corpus(spark, [])).collect() == []
