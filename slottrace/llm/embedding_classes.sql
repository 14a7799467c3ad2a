-- Classes of vectors that a cosine of 0.93 links within a label, by comparing all pairs.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.93
), reached(id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
)
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links,
    min(other) AS component_id, id = min(other) AS kept
FROM reached GROUP BY id
