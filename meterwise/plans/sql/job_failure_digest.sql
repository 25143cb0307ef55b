-- Per job and UTC day with failures: counts, latest error and accounts.
SELECT job_name, CAST(ran_at AS DATE) AS date, count(*) FILTER (WHERE status = 'failure') AS failures,
       count(*) AS runs,
       arg_max(error_message, (ran_at, id)) FILTER (WHERE status = 'failure') AS last_error,
       count(DISTINCT account_id) FILTER (WHERE status = 'failure') AS accounts
FROM job_run GROUP BY ALL HAVING count(*) FILTER (WHERE status = 'failure') > 0
