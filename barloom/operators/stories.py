"""Join news stories to the market moves of the first trading day whose digest could include them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.expressions import aggregate, derive, literal, present, project
from barloom.functions.rolling import lag_expr
from barloom.operators.flags import RULE_SIGNALS, digest_rules
from barloom.operators.market import Market
from barloom.operators.sizing import broadcast_if_small
from barloom.settings import DigestSettings
from barloom.sources.scratch import materialize

_DIGEST_TIMEZONE = "America/New_York"
_DIGEST_HOUR = 18
_UTC_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ| \d\d:\d\d UTC)\z"


def stories_with_moves(
    headlines: DataFrame, market: Market, settings: DigestSettings = DigestSettings()
) -> DataFrame:
    """Return one row per ticker and story, left-joined to the first bar with a digest due at or after publication.

    Bars are looked up once per ticker and day, regardless of the number of stories on that day.
    """
    stories = materialize(_stories_with_digest_date(headlines), "stories")
    ticker_counts = aggregate(stories, ["story"], story_tickers="count(*)")
    lookup_keys = stories.selectExpr("ticker AS named", "known_on").dropna().distinct()

    start_date = stories.selectExpr("min(known_on)").first()[0]
    signals = market.signals(["return_1d", "volume_ratio", *RULE_SIGNALS], start_date)
    bars = derive(signals, previous_date=lag_expr("date"))
    is_next_bar = "ticker = named AND known_on <= date AND coalesce(previous_date < known_on, true)"
    rules = present(
        f"if({rule.fires()}, {literal(rule.name)}, NULL)"
        for rule in digest_rules(settings)
    )
    moves = project(
        bars.join(lookup_keys, F.expr(is_next_bar)),
        "ticker",
        "known_on",
        "date",
        "return_1d",
        "volume_ratio",
        rules=rules,
    )
    joined = stories.join(materialize(moves, "moves"), ["ticker", "known_on"], "left")
    return project(
        joined.join(broadcast_if_small(ticker_counts), "story"),
        *(
            "ticker",
            "item_no",
            "story.title",
            "story.publisher",
            "story_tickers",
            "published_at",
        ),
        *("date", "return_1d", "volume_ratio"),
        rules="coalesce(rules, array())",
    )


def _stories_with_digest_date(headlines: DataFrame) -> DataFrame:
    """Deduplicate stories per ticker and add the date of the first digest due at or after publication."""
    stories = aggregate(
        headlines,
        ["ticker", "struct(title, publisher, published) AS story"],
        item_no="min(item_no)",
    )
    utc_ts = "try_cast(regexp_replace(story.published, 'Z| UTC', '') AS TIMESTAMP_NTZ)"
    parsed = derive(
        stories,
        published_at=f"if(story.published RLIKE {literal(_UTC_TIMESTAMP_PATTERN)}, {utc_ts}, NULL)",
    )
    local_ts = f"convert_timezone('UTC', {literal(_DIGEST_TIMEZONE)}, published_at)"
    digest_date = f"CAST({local_ts} + INTERVAL {24 - _DIGEST_HOUR} HOURS - INTERVAL 1 SECOND AS DATE)"
    return derive(
        parsed, known_on=f"if(year({digest_date}) <= 9999, {digest_date}, NULL)"
    )
