WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
word AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingle AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM word WINDOW onwards AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 0)
),
sized AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingle USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS shared
    FROM shingle one JOIN shingle other USING (shingle) GROUP BY ALL
),
link AS (
    SELECT one, other FROM overlap JOIN sized a ON a.doc_id = one JOIN sized b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN link ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sized JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
