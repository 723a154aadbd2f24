WITH RECURSIVE crc32 AS (
    -- One bit of the id's decimal text per step.
    SELECT doc_id, 0 AS bit, 4294967295 AS state FROM documents
    UNION ALL
    SELECT doc_id, bit + 1,
        xor(state >> 1, (xor(state, ascii((doc_id::VARCHAR)[bit // 8 + 1]) >> bit % 8) & 1) * 3988292384)
    FROM crc32 WHERE bit < 8 * length(doc_id::VARCHAR)
), folds AS (
    SELECT doc_id, xor(arg_max(state, bit), 4294967295) % 7 = 2 AS held_out FROM crc32 GROUP BY doc_id
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) || ['']) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(times), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
    sum(log10((coalesce(times, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
