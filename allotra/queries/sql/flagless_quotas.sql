WITH totals AS (
    SELECT portfolio, region, tracker_flag, count(*) AS contracts FROM clean_contracts GROUP BY ALL
), cells AS (
    SELECT portfolio, region, tracker_flag, office_code,
        coalesce(contracts, 0) AS total_contracts,
        count(*) OVER own AS offices,
        row_number() OVER (own ORDER BY office_code) AS place
    FROM build_eligibility LEFT JOIN totals USING (portfolio, region, tracker_flag)
    WHERE is_active AND tracker_flag IN (SELECT tracker_flag FROM totals)
    WINDOW own AS (PARTITION BY portfolio, region, tracker_flag)
)
SELECT * EXCLUDE (place),
    total_contracts // offices + (place <= total_contracts % offices)::INT AS quota_total
FROM cells
