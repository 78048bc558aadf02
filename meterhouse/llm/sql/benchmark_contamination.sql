-- Every window of every item is compared with every run of as many words in the documents, as text.
WITH docs AS (
    WITH texts AS (FROM documents) SELECT doc_id, words FROM {{unpunctuated_words}}
), items AS (
    WITH texts AS (FROM benchmark)
    SELECT item_id, words, least(len(words), 13) AS size FROM {{unpunctuated_words}} WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS run
    FROM items
), runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS following
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), doc_windows AS (
    SELECT doc_id, size, place, array_to_string(following[:size], ' ') AS run
    FROM runs, (SELECT DISTINCT size FROM items)
    WHERE size <= len(following)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM doc_windows NATURAL JOIN item_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
