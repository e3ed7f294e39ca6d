SELECT source, strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS run_month, count(*) AS runs,
    count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'running' AND started_at < TIMESTAMPTZ '2026-03-15 00:00:00+00') AS stalled,
    coalesce(sum(records_found), 0)::BIGINT AS records_found,
    coalesce(sum(records_failed), 0)::BIGINT AS records_failed,
    avg(floor(epoch(finished_at)) - floor(epoch(started_at))) / 60 AS avg_minutes
FROM scrape_logs GROUP BY source, run_month
