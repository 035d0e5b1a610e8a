WITH pages AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT doc_id, source, site_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM pages
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS line_pages FROM trimmed
), judged AS (
    SELECT *, content <> '' AND line_pages >= 3 AND line_pages / site_pages > 0.01 AS boilerplate FROM counted
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT boilerplate), '') AS text,
        count(*) FILTER (boilerplate) AS lines_removed
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(lines_removed, 0)::INTEGER AS lines_removed
FROM pages LEFT JOIN cleaned USING (doc_id)
