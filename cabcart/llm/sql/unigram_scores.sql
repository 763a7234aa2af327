-- Each document's log10 probability under add-one unigrams. A space stands for the end of text.
-- The table "folds" says which documents are held out of the counts.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token
    FROM ({{document_words}}) JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT CAST(sum(c) AS BIGINT) AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
