-- Each source's newest version of each bar.
SELECT * FROM ordered_versions
QUALIFY version_no = max(version_no) OVER (PARTITION BY date, ticker, _source)
