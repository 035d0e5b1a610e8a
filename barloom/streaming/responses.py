"""Streaming ingestion of provider responses."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.expressions import derive, literal, project
from barloom.jobs.audit import LoadAudit, load_metadata
from barloom.operators.loading import (
    FAILURE,
    as_price_versions,
    with_novelty,
    with_row_counts,
)
from barloom.operators.provider import normalize_bars, validate_responses
from barloom.schemas import RAW_PRICES
from barloom.settings import Settings
from barloom.sources.scratch import materialize
from barloom.sources.warehouse import Draft, Warehouse
from barloom.streaming.runner import start_stream


def follow_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    clock: Callable[[], datetime],
    settings: Settings = Settings(),
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends new and restated bars from provider responses to the raw prices table.

    Untracked tickers are included; future-dated bars are skipped. ``clock`` supplies each micro-batch's load
    timestamp. Every response, including failures, gets a row in ``load_outcomes``, and every micro-batch gets a
    row in ``load_log``.
    """
    source = settings.load.source

    def process_batch(batch_df: DataFrame, _: int) -> list[Draft]:
        now = clock()
        audit = LoadAudit(warehouse, "stream", now, load_metadata(now.date(), None))
        # A batch may contain several responses per ticker. Give each an ID and materialize to keep the IDs stable.
        with_ids = project(
            validate_responses(batch_df),
            "*",
            response_no="monotonically_increasing_id()",
        )
        validated = materialize(with_ids, "responses")
        eligible_bars = normalize_bars(validated, ["response_no"]).filter(
            f"date <= {literal(now.date())}"
        )
        bars = materialize(
            with_novelty(eligible_bars, warehouse.read_or_empty(RAW_PRICES), source),
            "judged-bars",
        )
        outcomes = project(validated, "response_no", "ticker", "verdict", error=FAILURE)
        outcomes = derive(outcomes, outcome="if(error IS NULL, 'processed', 'failed')")
        outcomes_draft = audit.draft_outcomes(
            with_row_counts(outcomes, bars, "response_no")
        )
        prices_draft = warehouse.draft_part(
            RAW_PRICES.name, audit.load_id, as_price_versions(bars, source, now)
        )
        log_draft, _ = audit.draft_result(outcomes_draft)
        return [prices_draft, outcomes_draft, log_draft]

    return start_stream(warehouse, "responses", responses, process_batch, every=every)
