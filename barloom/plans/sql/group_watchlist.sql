WITH latest AS (
    SELECT date AS as_of, ticker, list(rule ORDER BY rule_no) AS rules
    FROM flag_rules WHERE date = (SELECT max(date) FROM fct_daily_signals) GROUP BY ALL
)
SELECT group_name, ticker, as_of,
    row_number() OVER (PARTITION BY group_name ORDER BY len(rules) DESC NULLS LAST, ticker)::INT AS position, rules,
    count(*) OVER (PARTITION BY group_name) AS members, count(rules) OVER (PARTITION BY group_name) AS members_flagged
FROM group_members LEFT JOIN latest USING (ticker) QUALIFY position <= least(15, members_flagged)
