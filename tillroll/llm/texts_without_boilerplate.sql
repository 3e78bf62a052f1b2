WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, source, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM placed),
judged AS (SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS goes FROM trimmed),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
        count(*) FILTER (goes) AS removed_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, length(cleaned.text) AS n_chars, coalesce(removed_lines, 0)::INT AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
