WITH offices AS (
    SELECT party_id, office_code, party_groups,
        count(*) AS covered_groups,
        count(*) = party_groups AS covers_all,
        sum(contracts * round(quota_pct * 1e6)::HUGEINT) AS weight
    FROM party_demand JOIN clean_eligibility USING (portfolio, region, tracker_flag)
    WHERE is_active
    GROUP BY party_id, office_code, party_groups
)
SELECT * REPLACE (weight::DOUBLE / 1e6 AS weight),
    row_number() OVER (
        PARTITION BY party_id ORDER BY covers_all DESC, offices.weight DESC, office_code
    )::INT AS office_rank
FROM offices
