SELECT contract_id, party_id, portfolio, region, tracker_flag, office_code, office_name, quota_pct
FROM clean_contracts JOIN clean_eligibility USING (portfolio, region, tracker_flag)
WHERE is_active
