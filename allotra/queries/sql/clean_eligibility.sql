WITH entries AS (
    SELECT
        nullif(trim(portfolio, ' '), '') AS portfolio,
        nullif(trim(region, ' '), '') AS region,
        unnest(if(
            (SELECT count(DISTINCT [tracker_flag]) FROM office_eligibility) = 1,
            [0, 1], [tracker_flag]
        )) AS tracker_flag,
        nullif(trim(office_code, ' '), '') AS office_code,
        nullif(trim(office_name, ' '), '') AS office_name,
        coalesce(trim(is_active, ' '), '') IN ('', 'Sim', 'SIM')
            OR lower(trim(is_active, ' ')) IN ('1', 't', 'true', 'y', 'yes') AS is_active,
        round(if(isfinite(quota_pct), quota_pct, 0)::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE
            AS quota_pct
    FROM office_eligibility
)
SELECT * FROM entries
WHERE office_code IS NOT NULL AND portfolio IS NOT NULL AND region IS NOT NULL
    AND tracker_flag IN (0, 1)
QUALIFY row_number() OVER (
    PARTITION BY portfolio, region, tracker_flag, office_code
    ORDER BY is_active DESC, quota_pct DESC, office_name
) = 1
