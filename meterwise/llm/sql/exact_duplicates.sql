-- Documents that are equal without white space, and which of them stays.
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       sha256(squeezed) AS text_sha256
FROM texts
WINDOW w AS (PARTITION BY squeezed ORDER BY n_points DESC, doc_id)
