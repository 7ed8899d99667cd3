SELECT party_id, portfolio, region, tracker_flag,
    count(*) AS contracts,
    sum(count(*)) OVER (PARTITION BY party_id, tracker_flag)::BIGINT AS flag_contracts,
    sum(count(*)) OVER (PARTITION BY party_id)::BIGINT AS party_contracts,
    count(*) OVER (PARTITION BY party_id) AS party_groups
FROM clean_contracts
WHERE party_id IS NOT NULL
GROUP BY party_id, portfolio, region, tracker_flag
