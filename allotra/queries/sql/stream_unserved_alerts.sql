WITH served AS (
    SELECT portfolio, region, tracker_flag, list(office_code) AS offices
    FROM clean_eligibility WHERE is_active GROUP BY ALL
)
SELECT event_id, changed_at, contract_id, portfolio, region, tracker_flag, origin_code,
    if(offices IS NULL, 'no_active_office', 'office_ineligible') AS alert
FROM stream_feed_intake LEFT JOIN served USING (portfolio, region, tracker_flag)
WHERE change_kind != 'close' AND (offices IS NULL OR NOT list_contains(offices, origin_code))
