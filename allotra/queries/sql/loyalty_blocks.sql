SELECT contract_id, party_id, portfolio, region, tracker_flag, office_code,
    count(*) OVER cell AS block_size,
    quota_total AS free_quota,
    count(*) OVER cell <= quota_total AS admitted
FROM (SELECT *, operating_code AS office_code FROM clean_contracts)
JOIN quotas_by_score USING (portfolio, region, tracker_flag, office_code)
WINDOW cell AS (PARTITION BY portfolio, region, tracker_flag, office_code)
