WITH stretches AS (
    SELECT portfolio, region, tracker_flag, office_code, merit_rank, quota_total,
        sum(quota_total) OVER (
            PARTITION BY portfolio, region, tracker_flag ORDER BY merit_rank
        ) AS last_place
    FROM quotas_by_score JOIN rescale_shares USING (portfolio, region, tracker_flag, office_code)
), queued AS (
    SELECT *, row_number() OVER (
        PARTITION BY portfolio, region, tracker_flag ORDER BY contract_id
    ) AS place
    FROM clean_contracts
)
SELECT contract_id, party_id, portfolio, region, tracker_flag, office_code AS dest_code, merit_rank
FROM queued JOIN stretches USING (portfolio, region, tracker_flag)
WHERE place > last_place - quota_total AND place <= last_place
