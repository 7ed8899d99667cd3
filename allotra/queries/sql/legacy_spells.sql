WITH registrations AS (
    SELECT party_id, registered_at, min(legacy_code) AS legacy_code
    FROM clean_legacy
    WHERE party_id IS NOT NULL AND legacy_code IS NOT NULL AND registered_at IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, legacy_code IS DISTINCT FROM lag(legacy_code) OVER timeline AS is_new
    FROM registrations WINDOW timeline AS (PARTITION BY party_id ORDER BY registered_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER timeline AS spell_no
    FROM marked WINDOW timeline AS (PARTITION BY party_id ORDER BY registered_at)
)
SELECT party_id, spell_no, legacy_code,
    min(registered_at) AS valid_from,
    lead(min(registered_at)) OVER (PARTITION BY party_id ORDER BY spell_no) AS valid_to,
    count(*) AS registrations
FROM numbered
GROUP BY party_id, spell_no, legacy_code
