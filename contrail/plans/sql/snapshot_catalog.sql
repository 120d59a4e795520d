SELECT *, is_snapshot AND file_name = max(file_name) FILTER (is_snapshot) OVER () AS is_latest
FROM (
    SELECT
        file_name,
        starts_with(file_name, 'flights_raw_') AND ends_with(file_name, '.parquet') AS is_snapshot,
        count(*) AS row_count,
        count(DISTINCT state_pos) AS distinct_rows,
        min(last_contact) AS first_contact,
        max(last_contact) AS last_contact
    FROM legacy_states
    GROUP BY file_name
)
