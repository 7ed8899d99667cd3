WITH held AS (
    SELECT party_id, origin_code, count(*) AS own
    FROM stream_book_upsert WHERE party_id IS NOT NULL AND origin_code IS NOT NULL GROUP BY ALL
)
SELECT party_id,
    count(*) AS offices,
    sum(own)::BIGINT AS contracts,
    first(origin_code ORDER BY own DESC, origin_code) AS main_code,
    (sum(own) - max(own))::BIGINT AS stray_contracts
FROM held GROUP BY party_id HAVING count(*) > 1
