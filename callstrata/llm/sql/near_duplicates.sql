-- Every document's group, from the Jaccard similarity of all pairs that share a three-word shingle.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), postings AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN postings USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT ours.doc_id AS source, theirs.doc_id AS target, count(*) AS shared
    FROM postings AS ours JOIN postings AS theirs USING (shingle)
    GROUP BY source, target
), links AS MATERIALIZED (
    SELECT source, target
    FROM pairs JOIN sizes AS ours ON ours.doc_id = source JOIN sizes AS theirs ON theirs.doc_id = target
    WHERE 100 * shared >= 85 * (ours.n_shingles + theirs.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON other = source
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
