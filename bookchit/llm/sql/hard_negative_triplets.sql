WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
pairs AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable anchor JOIN usable other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0),
positives AS (
    FROM pairs WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, good.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, good.vec_id ORDER BY bad.score DESC, bad.vec_id))::INTEGER AS rank,
    bad.vec_id AS negative_id, good.score AS positive_score, bad.score AS negative_score
FROM positives good JOIN pairs bad USING (anchor_id)
WHERE NOT bad.alike AND 100 * bad.score BETWEEN 30 * good.score AND 90 * good.score
QUALIFY rank <= 10
