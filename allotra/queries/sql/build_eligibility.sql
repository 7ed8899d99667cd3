WITH entries AS (
    SELECT
        nullif(trim(portfolio, ' '), '') AS portfolio,
        nullif(trim(region, ' '), '') AS region,
        unnest([0, 1]) AS tracker_flag,
        nullif(trim(office_code, ' '), '') AS office_code,
        nullif(trim(office_name, ' '), '') AS office_name,
        coalesce(trim(is_active, ' '), '') IN ('', 'Sim', 'SIM')
            OR lower(trim(is_active, ' ')) IN ('1', 't', 'true', 'y', 'yes') AS is_active
    FROM valid_offices
)
SELECT entries.*, coalesce(pct, 0) AS quota_pct, coalesce(score, 0) AS score
FROM entries LEFT JOIN clean_shares USING (portfolio, region, tracker_flag, office_code)
WHERE office_code IS NOT NULL AND portfolio IS NOT NULL AND region IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY portfolio, region, tracker_flag, office_code
    ORDER BY is_active DESC, entries.office_name
) = 1
