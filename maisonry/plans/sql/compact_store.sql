-- The deliveries of the run log's months: first those before July 2025, then all, of which those are skipped.
WITH months AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(ran_at)))::DATE AS mois,
           count(*) AS n_runs, sum(coalesce(records, 0))::BIGINT AS total_records
    FROM run_log
    GROUP BY ALL
)
SELECT 1 AS pass_no, mois, 'appended' AS outcome, n_runs, total_records FROM months WHERE mois < DATE '2025-07-01'
UNION ALL
SELECT 2, mois, CASE WHEN mois < DATE '2025-07-01' THEN 'skipped' ELSE 'appended' END, n_runs, total_records FROM months
