SELECT party_id, legacy_code, registered_at, count(*) OVER (PARTITION BY party_id) AS history_rows
FROM clean_legacy
WHERE party_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY party_id ORDER BY registered_at DESC NULLS LAST, legacy_code NULLS LAST
) = 1
