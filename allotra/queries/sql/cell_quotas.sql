WITH totals AS (
    SELECT portfolio, region, tracker_flag, count(*) AS contracts FROM clean_contracts GROUP BY ALL
), written AS (
    SELECT portfolio, region, tracker_flag, office_code,
        coalesce(contracts, 0) AS total_contracts,
        round(quota_pct * 1e6)::HUGEINT * if(quota_pct > 1, 1, 100) AS units
    FROM clean_eligibility LEFT JOIN totals USING (portfolio, region, tracker_flag)
    WHERE is_active
), shares AS (
    SELECT *,
        if(sum(units) OVER own <= 0, 1, units) AS part,
        if(sum(units) OVER own <= 0, count(*) OVER own, 100000000) AS whole
    FROM written WINDOW own AS (PARTITION BY portfolio, region, tracker_flag)
), floors AS (
    SELECT *,
        (part * total_contracts % whole + whole) % whole AS remainder,
        (part * total_contracts - remainder) // whole AS base
    FROM shares
), placed AS (
    SELECT *,
        total_contracts AS budget,
        sum(base) OVER own AS bases,
        count(*) OVER own AS cells,
        row_number() OVER (own ORDER BY remainder DESC, part DESC, office_code) AS place
    FROM floors WINDOW own AS (PARTITION BY portfolio, region, tracker_flag)
)
SELECT portfolio, region, tracker_flag, office_code, total_contracts,
    part::DOUBLE / whole AS target_share,
    if(part > 0, greatest(
        base + (place <= budget - bases)::INT - (place > cells + budget - bases)::INT, 0
    ), 0)::BIGINT AS quota_total
FROM placed
