WITH written AS (
    SELECT s.*, coalesce(round(s.pct * 1e6), 0)::HUGEINT AS units
    FROM clean_shares s JOIN build_eligibility USING (portfolio, region, tracker_flag, office_code)
    WHERE is_active
), shares AS (
    SELECT *,
        if(count(pct) OVER own = 0, 1, units) AS part,
        CASE WHEN count(pct) OVER own = 0 THEN count(*) OVER own
            WHEN sum(units) OVER own > 0 THEN sum(units) OVER own
            ELSE 100000000 END AS whole
    FROM written WINDOW own AS (PARTITION BY portfolio, region, tracker_flag)
), totals AS (
    SELECT portfolio, region, tracker_flag, count(*) AS total_contracts
    FROM clean_contracts GROUP BY ALL
), floors AS (
    SELECT *,
        (part * total_contracts % whole + whole) % whole AS remainder,
        (part * total_contracts - remainder) // whole AS base
    FROM shares JOIN totals USING (portfolio, region, tracker_flag)
)
SELECT portfolio, region, tracker_flag, office_code,
    (100 * part)::DOUBLE / whole AS pct,
    score,
    total_contracts,
    greatest(base + (
        row_number() OVER (
            own ORDER BY remainder DESC, score DESC, part DESC, office_name, office_code
        ) <= total_contracts - sum(base) OVER own
    )::INT, 0)::BIGINT AS quota_total
FROM floors WINDOW own AS (PARTITION BY portfolio, region, tracker_flag)
