-- uses: document_terms, item_terms
-- Scores every document for every item with which it shares a term.
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(terms) AS term FROM document_terms) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, sum(n) AS all_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, docs
),
gains AS (
    SELECT doc_id, term, (w * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * docs // all_terms))))::BIGINT AS gain
    FROM counts JOIN lengths USING (doc_id) JOIN weights USING (term), corpus
),
scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT item_id, unnest(list_distinct(terms)) AS term FROM item_terms) JOIN gains USING (term) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
