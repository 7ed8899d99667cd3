WITH cleaned AS (
    SELECT
        nullif(trim(contract_id, ' '), '') AS contract_id,
        nullif(trim(party_id, ' '), '') AS party_id,
        nullif(trim(portfolio, ' '), '') AS portfolio,
        nullif(trim(region, ' '), '') AS region,
        if(trim(tracker_flag, ' ') IN ('1', 'true', 'True', 'Y', 'Sim', 'SIM'), 1, 0)
            AS tracker_flag,
        coalesce(nullif(trim(origin_code, ' '), ''), nullif(trim(operating_code, ' '), ''))
            AS origin_code,
        coalesce(nullif(trim(origin_name, ' '), ''), nullif(trim(operating_name, ' '), ''))
            AS origin_name,
        nullif(trim(operating_code, ' '), '') AS operating_code,
        nullif(trim(operating_name, ' '), '') AS operating_name,
        balance_cents, days_overdue, note
    FROM contract_base
)
SELECT * FROM cleaned
WHERE contract_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY contract_id
    ORDER BY party_id, portfolio, region, tracker_flag, origin_code, origin_name,
        operating_code, operating_name, balance_cents, days_overdue, note
) = 1
