-- Per job: latest outcome, ever succeeded, run and failure counts, last success.
SELECT job_name, arg_max(status, (ran_at, id)) AS latest_status, bool_or(status = 'success') AS ever_succeeded,
       count(*) AS runs, count(*) FILTER (WHERE status = 'failure') AS failures,
       max(ran_at) FILTER (WHERE status = 'success') AS last_success_at
FROM job_run GROUP BY job_name
