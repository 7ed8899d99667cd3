SELECT portfolio, region, count(*) AS contracts
FROM clean_contracts c
WHERE NOT EXISTS (
    SELECT 1 FROM office_eligibility o
    WHERE trim(o.portfolio, ' ') = c.portfolio AND trim(o.region, ' ') = c.region
)
GROUP BY ALL
