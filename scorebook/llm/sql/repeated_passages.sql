WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS word_list FROM documents
), numbered AS (
    SELECT doc_id, unnest(word_list) AS word, generate_subscripts(word_list, 1) AS place FROM split
), fifty_words AS (
    SELECT *, if(count(*) OVER ahead = 50, md5(string_agg(word, ' ') OVER ahead), NULL) AS passage FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen_before FROM fifty_words
), covered AS (
    SELECT *, bool_or(seen_before) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
