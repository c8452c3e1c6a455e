-- uses: document_terms, item_terms
-- Compares each window of an item with every place where a document has its first word.
WITH windows AS (
    SELECT DISTINCT item_id, terms[start] AS term, terms[start:start + 9] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(terms) - 9, 1))) AS start FROM item_terms)
),
places AS (
    SELECT *, list(term) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(terms) AS term, unnest(range(len(terms))) AS start FROM document_terms)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + len(phrase))) AS place
        FROM places JOIN (SELECT DISTINCT term, len(phrase) AS size FROM windows) USING (term)
        JOIN windows ON phrase = ahead[1:size]
    ) GROUP BY ALL
)
SELECT doc_id, len(terms) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(list_count(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM document_terms LEFT JOIN hits USING (doc_id)
