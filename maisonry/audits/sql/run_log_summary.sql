-- Load health per job and source.
SELECT dag_id, source, count(*) AS n_runs, count(*) FILTER (status = 'success') AS n_success,
       coalesce(sum(records) FILTER (status = 'success'), 0)::BIGINT AS total_records,
       median(duration_s::DOUBLE) FILTER (status = 'success') AS median_duration_s,
       max(ran_at) FILTER (status = 'success') AS last_success_at,
       last(status ORDER BY ran_at NULLS FIRST, id) AS last_status
FROM run_log
GROUP BY ALL
