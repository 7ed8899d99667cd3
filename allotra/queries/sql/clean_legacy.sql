SELECT
    nullif(trim(party_id, ' '), '') AS party_id,
    nullif(trim(legacy_code, ' '), '') AS legacy_code,
    nullif(trim(legacy_name, ' '), '') AS legacy_name,
    nullif(trim(portfolio, ' '), '') AS portfolio,
    nullif(trim(region, ' '), '') AS region,
    CASE WHEN trim(registered_at, ' ') >= '0001' AND regexp_full_match(
        registered_at, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *'
    ) THEN try_cast(trim(registered_at, ' ') AS TIMESTAMP) END AS registered_at,
    balance_cents, days_overdue, recovered
FROM legacy_history
