SELECT portfolio, region, count(*) AS contracts
FROM clean_contracts c
WHERE NOT EXISTS (
    SELECT 1 FROM clean_shares o
    WHERE o.portfolio = c.portfolio AND o.region = c.region
)
GROUP BY ALL
