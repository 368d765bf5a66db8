"""Reference SQL (DuckDB dialect) for the attempt-log and landing-log reports that
plain SQL can state; tests compare the DataFrame operators with it."""

# Per entity and run date: distinct attempts, successes, failures and the status of
# the latest attempt (requested_at, then batch_id, then attempt), null kept.
SOURCE_AVAILABILITY = """
WITH a AS (
  SELECT entity, run_date, batch_id, attempt, any_value(status) AS status,
         any_value(requested_at) AS requested_at
  FROM api_responses GROUP BY ALL)
SELECT entity, run_date, count(*) AS attempts,
       CAST(sum(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS BIGINT) AS ok_attempts,
       CAST(sum(CASE WHEN status = 200 THEN 0 ELSE 1 END) AS BIGINT) AS failed_attempts,
       CAST(arg_max_null(status, (epoch_us(requested_at), batch_id, attempt)) AS INTEGER) AS last_status,
       coalesce(arg_max_null(status, (epoch_us(requested_at), batch_id, attempt)) = 200, false)
         AS available
FROM a GROUP BY ALL
"""

# Landings after 01:00 UTC on the day after the run date in their path.
LATE_LANDING_REPORT = """
WITH l AS (
  SELECT DISTINCT path, landed_at FROM landed_lines),
d AS (
  SELECT path, landed_at,
         regexp_extract(path, 'landing/([^/]+)/', 1) AS entity,
         CAST(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS run_date,
         epoch_us(landed_at) AS at_us,
         min(epoch_us(landed_at)) OVER (PARTITION BY path) AS first_us
  FROM l)
SELECT entity, path, run_date, timezone('UTC', landed_at) AS landed_at,
       (at_us - (CAST(epoch(run_date + 1) AS BIGINT) * 1000000 + CAST(3600000000 AS BIGINT))) / 3600000000.0 AS late_hours,
       at_us > first_us AS duplicate
FROM d
WHERE at_us > CAST(epoch(run_date + 1) AS BIGINT) * 1000000 + CAST(3600000000 AS BIGINT)
"""
