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
)
SELECT portfolio, region, tracker_flag, office_code, office_name,
    (100 * part)::DOUBLE / whole AS pct,
    score,
    row_number() OVER (
        PARTITION BY portfolio, region, tracker_flag
        ORDER BY score DESC, part DESC, office_name, office_code
    )::INT AS merit_rank
FROM shares
