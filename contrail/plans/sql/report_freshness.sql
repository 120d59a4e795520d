SELECT
    day,
    count(*) AS reports,
    count(*) FILTER (age > 60) AS stale_reports,
    count(*) FILTER (age < 0) AS future_reports,
    quantile_cont(age, 0.5) AS median_age_s,
    quantile_cont(age, 0.99) AS p99_age_s
FROM (
    SELECT day, epoch(strptime(snapshot_id, '%Y%m%d_%H%M%S')) - last_contact AS age
    FROM distinct_states
    WHERE last_contact BETWEEN -62135596800 AND 253402300799
)
GROUP BY day
