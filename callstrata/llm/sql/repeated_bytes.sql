-- What is left of every document, from a count of every 200-byte string in the corpus.
WITH encoded AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, strlen(coalesce(text, '')) AS n_bytes FROM documents
), starts AS (
    SELECT doc_id, bytes, unnest(range(n_bytes - 199)) AS place FROM encoded
), repeats AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, place, bytes[place + 1:place + 200] AS content FROM starts)
    QUALIFY count(*) OVER (PARTITION BY content) > 1
), gaps AS (
    SELECT doc_id, place, lag(place + 200) OVER (PARTITION BY doc_id ORDER BY place) AS covered_to
    FROM (SELECT doc_id, place FROM repeats UNION ALL SELECT doc_id, n_bytes FROM encoded)
    QUALIFY covered_to IS NULL OR covered_to < place
), remains AS (
    SELECT doc_id, n_bytes, count(*) FILTER (place < n_bytes) AS n_spans,
           unhex(string_agg(hex(bytes[coalesce(covered_to, 0) + 1:place]), '' ORDER BY place)) AS kept
    FROM gaps JOIN encoded USING (doc_id)
    GROUP BY doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256
FROM remains
