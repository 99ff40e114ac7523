-- Positives and windowed negatives of every hundredth vector, by scoring all its pairs.
WITH components AS (
    SELECT
        vec_id,
        label,
        generate_subscripts(embedding, 1) AS axis,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT
        a.vec_id AS anchor_id,
        c.vec_id,
        a.label = c.label AS same_label,
        sum(a.x * c.x)::BIGINT AS score
    FROM components AS a
    JOIN components AS c ON a.axis = c.axis AND a.vec_id <> c.vec_id
    WHERE a.vec_id % 100 = 0
    GROUP BY ALL
),
positives AS (
    FROM scores
    WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    p.anchor_id,
    p.vec_id AS positive_id,
    row_number() OVER (
        PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id
    )::INTEGER AS rank,
    n.vec_id AS negative_id,
    p.score AS positive_score,
    n.score AS negative_score
FROM positives AS p
JOIN scores AS n ON p.anchor_id = n.anchor_id AND NOT n.same_label
WHERE 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
