WITH blocks AS (
    SELECT as_of, position,
        concat_ws(chr(10), '## ' || ticker, 'Why flagged (rule output, verbatim):',
            array_to_string(reason_lines, chr(10)),
            if(metrics IS NULL, NULL, 'Signal values:'),
            array_to_string(['- ' || metric[1] || ' = ' || metric[2] FOR metric IN metrics], chr(10)),
            if(stories IS NULL, 'Recent headlines: none available.', 'Recent headlines (verbatim, may be noise):'),
            array_to_string([concat('- ', story[1], ' (' || story[2] || ')') FOR story IN stories], chr(10))) AS block
    FROM digest_entries
)
SELECT as_of,
    concat_ws(E'\n\n', 'Trading date: ' || as_of,
        concat('Universe breadth on ', as_of, ': ', tickers_observed, ' tickers observed; ',
            pct_above_slow_ma, ' above their slow MA; ', pct_positive_21d, ' with positive 21d returns; ',
            pct_volume_spike, ' with a volume spike.'),
        'Flagged tickers (' || count(block) || '):', string_agg(block, E'\n\n' ORDER BY position)) AS prompt
FROM printed_breadth LEFT JOIN blocks USING (as_of)
GROUP BY as_of, tickers_observed, pct_above_slow_ma, pct_positive_21d, pct_volume_spike
