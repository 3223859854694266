WITH f AS (
  SELECT file_path, min(arrived_at) AS first_arrival,
         try_cast(nullif(regexp_extract(file_path, '(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)', 1), '') AS DATE) AS batch_date
  FROM person_lines GROUP BY file_path)
SELECT file_path, batch_date, first_arrival AT TIME ZONE 'UTC' AS first_arrival, (epoch_us(first_arrival) - epoch_us(batch_date::TIMESTAMP)) / 86400000000.0 AS lateness_days
FROM f WHERE batch_date IS NOT NULL AND (epoch_us(first_arrival) - epoch_us(batch_date::TIMESTAMP)) / 86400000000.0 > 1
