-- Links and components of vectors, by comparing all pairs within each label.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reachable (vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, origin FROM reachable JOIN links USING (vec_id) WHERE origin < other
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(origin) AS component_id,
    vec_id = min(origin) AS kept
FROM reachable
GROUP BY vec_id
