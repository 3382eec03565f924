"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', latest, NULL) AS refers_to
FROM payloads
"""

BACKOFF_SCORES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), grams AS (
    SELECT doc_id, place, word, lag(word) OVER along || ' ' || word AS bigram,
        lag(word, 2) OVER along || ' ' || lag(word) OVER along || ' ' || word AS trigram
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
        count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS one,
        count(bigram) OVER (PARTITION BY bigram) - count(bigram) OVER (PARTITION BY bigram, doc_id) AS two,
        count(trigram) OVER (PARTITION BY trigram) - count(trigram) OVER (PARTITION BY trigram, doc_id) AS three
    FROM grams
), scored AS (
    SELECT *, CASE
        WHEN three > 0 THEN three / lag(two) OVER along
        WHEN two > 0 THEN pow(0.4, least(place, 3) - 2) * two / lag(one) OVER along
        ELSE pow(0.4, least(place, 3) - 1) * if(one > 0, one, 0.4) / total
    END AS score
    FROM elsewhere WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log_score,
    pow(10, -avg(log10(score))) AS perplexity, count(*) FILTER (one > 0) AS shared_words,
    count(*) FILTER (two > 0) AS shared_bigrams, count(*) FILTER (three > 0) AS shared_trigrams
FROM split LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""
