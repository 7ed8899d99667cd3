SELECT contract_id, party_id, portfolio, region, tracker_flag, origin_code,
    quota_total IS NULL AS office_ineligible,
    coalesce(count(*) OVER cell > quota_total, false) AS over_quota,
    party_id IS NOT NULL AND min(origin_code) OVER party < max(origin_code) OVER party
        AS party_split
FROM (SELECT *, origin_code AS office_code FROM clean_contracts WHERE origin_code IS NOT NULL)
LEFT JOIN cell_quotas USING (portfolio, region, tracker_flag, office_code)
WINDOW cell AS (PARTITION BY portfolio, region, tracker_flag, office_code),
    party AS (PARTITION BY party_id)
QUALIFY office_ineligible OR over_quota OR party_split
