-- Pairs of agreements of one meter point whose half-open ranges overlap.
WITH a AS (SELECT * FROM agreement WHERE valid_to IS NULL OR valid_from < valid_to)
SELECT x.mpxn, x.id AS id_a, y.id AS id_b, x.account_id,
       greatest(x.valid_from, y.valid_from) AS overlap_from,
       CASE WHEN x.valid_to IS NULL THEN y.valid_to WHEN y.valid_to IS NULL THEN x.valid_to
            ELSE least(x.valid_to, y.valid_to) END AS overlap_to
FROM a x JOIN a y ON x.mpxn = y.mpxn AND x.id < y.id
 AND (y.valid_to IS NULL OR x.valid_from < y.valid_to) AND (x.valid_to IS NULL OR y.valid_from < x.valid_to)
