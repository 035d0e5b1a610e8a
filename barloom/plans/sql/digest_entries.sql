-- Each picked ticker with its reasons, printed metrics and headlines.
WITH printed AS (
    SELECT as_of, ticker, list([name, printf('%.4f', value)] ORDER BY name) AS metrics
    FROM (
        UNPIVOT (SELECT * EXCLUDE (position, reason_count, flagged_total) FROM top_flagged)
        ON COLUMNS(* EXCLUDE (as_of, ticker))
    )
    GROUP BY ALL
), news AS (
    SELECT ticker, list([title, nullif(publisher, '')] ORDER BY position) AS stories FROM top_headlines GROUP BY ALL
)
SELECT as_of, ticker, position, ['- ' || reason FOR reason IN reasons] AS reason_lines, metrics, stories
FROM top_flagged JOIN (SELECT date AS as_of, ticker, reasons FROM flag_reasons) USING (as_of, ticker)
LEFT JOIN printed USING (as_of, ticker) LEFT JOIN news USING (ticker)
