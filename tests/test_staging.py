from barloom.operators.staging import versions_as_of, stage_prices, stage_tickers
from tests.builders import (
    staged_bars,
    day,
    ticker_version,
    evening,
    input_frame,
    price,
    sorted_tuples,
)


def test_deduplication_keeps_latest_version_across_sources_and_breaks_ties_by_content(
    spark,
):
    versions = [
        price("LATER", 0, 1.0),
        price("LATER", 0, 2.0, _source="alt_feed", _loaded_at=evening(5)),
        price("SOURCE", 0, 9.0, _source="alt_feed"),
        price("SOURCE", 0, 3.0),
        price("CONTENT", 0, 9.0, open=float("nan")),
        price("CONTENT", 0, 4.0, open=-1.0),
    ]
    expected = [("CONTENT", 4.0), ("LATER", 2.0), ("SOURCE", 3.0)]
    assert sorted_tuples(staged_bars(spark, versions), "ticker", "close") == expected
    assert (
        sorted_tuples(staged_bars(spark, versions[::-1] * 2), "ticker", "close")
        == expected
    )


def test_latest_version_with_null_price_deletes_bar(spark):
    raw_df = input_frame(
        spark,
        "raw_prices",
        [price("A", 0), price("A", 0, adj_close=None, _loaded_at=evening(1))],
    )
    assert stage_prices(raw_df).isEmpty()
    assert sorted_tuples(stage_prices(versions_as_of(raw_df, evening(0))), "date") == [
        (day(0),)
    ]


def test_fills_defaults_only_for_missing_corporate_actions(spark):
    versions = [
        price("A", 0, -1.0, dividend=None, split_ratio=None, volume=None),
        price("A", 1, 0.0, dividend=0.5, split_ratio=0.0),
        price("A", 2, 1.0, dividend=float("nan"), split_ratio=4.0),
    ]
    cleaned = sorted_tuples(
        staged_bars(spark, versions), "close", "volume", "dividend", "split_ratio"
    )
    assert cleaned == [
        (-1.0, None, 0.0, 1.0),
        (0.0, 1000, 0.5, 1.0),
        (1.0, 1000, 0.0, 4.0),
    ]


def test_current_metadata_is_not_filled_from_older_versions(spark):
    versions = [
        ticker_version("A"),
        ticker_version("A", evening(1), sector=None, groups=["b", "a"]),
    ]
    current_df = stage_tickers(input_frame(spark, "raw_tickers", versions))
    assert "benchmark" not in current_df.columns
    assert sorted_tuples(current_df, "sector", "groups") == [(None, ["b", "a"])]
