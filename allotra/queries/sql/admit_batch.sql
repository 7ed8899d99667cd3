WITH queued AS (
    SELECT contract_id, party_id, portfolio, region, tracker_flag, office_code,
        row_number() OVER (
            PARTITION BY portfolio, region, tracker_flag, office_code
            ORDER BY party_id NULLS FIRST, contract_id
        ) AS slot,
        coalesce(quota_total, 0) AS free_quota
    FROM concentration_best
    LEFT JOIN cell_quotas USING (portfolio, region, tracker_flag, office_code)
)
SELECT *,
    bool_and(slot <= free_quota) OVER (
        PARTITION BY party_id, if(party_id IS NULL, contract_id, NULL)
    ) AS admitted
FROM queued
