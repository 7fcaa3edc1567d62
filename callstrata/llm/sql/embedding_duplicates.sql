-- Every vector's links and group, from the cosines of all pairs of one length.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector, len(embedding) AS dimension
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT ours.vec_id AS source, theirs.vec_id AS target
    FROM usable AS ours JOIN usable AS theirs USING (dimension)
    WHERE source <> target AND list_cosine_similarity(ours.vector, theirs.vector) >= 0.95
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, target FROM reachable JOIN links ON other = source
)
SELECT vec_id, (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable
GROUP BY vec_id
