SELECT as_of, count(section)::INT AS flagged_count,
    coalesce(list(ticker ORDER BY position) FILTER (ticker IS NOT NULL), []) AS tickers,
    concat_ws(E'\n\n', '# Daily Digest — ' || as_of,
        '> Descriptive analytics only — not investment advice. Signal values are computed deterministically; '
            || 'the narrative section (when present) is LLM-generated from those values and may be imperfect.',
        '## Market breadth',
        concat_ws(chr(10), '- Tickers observed: ' || tickers_observed, '- Above slow MA: ' || pct_above_slow_ma,
            '- Positive 21d return: ' || pct_positive_21d, '- Volume spikes: ' || pct_volume_spike),
        '## Narrative', '_LLM narrative disabled._', '## Flagged tickers (' || flagged_count || ')',
        string_agg(section, E'\n\n' ORDER BY position),
        if(flagged_count = 0, E'_Nothing met the digest rules today._\n---\n', E'---\n')) AS markdown
FROM printed_breadth LEFT JOIN digest_sections USING (as_of)
GROUP BY as_of, tickers_observed, pct_above_slow_ma, pct_positive_21d, pct_volume_spike
