SELECT changed_at::DATE AS change_day, portfolio, region, tracker_flag,
    count(*) FILTER (change_kind = 'open') AS opened,
    count(*) FILTER (change_kind = 'update') AS updated,
    count(*) FILTER (change_kind = 'close') AS closed,
    coalesce(sum(balance_cents) FILTER (change_kind = 'open'), 0)::BIGINT AS opened_cents,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_events
FROM stream_feed_intake
GROUP BY ALL
