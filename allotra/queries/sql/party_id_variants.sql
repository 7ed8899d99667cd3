WITH uses AS (
    SELECT party_id, true AS in_book FROM clean_contracts
    UNION ALL SELECT party_id, false FROM clean_legacy
)
SELECT party_id,
    lpad(translate(party_id, '.-', ''), 11, '0') AS canonical_id,
    count(*) OVER (PARTITION BY canonical_id) AS spellings,
    count(*) FILTER (in_book) AS contracts,
    count(*) FILTER (NOT in_book) AS history_rows
FROM uses
WHERE regexp_full_match(translate(party_id, '.-', ''), '\d{1,11}')
GROUP BY party_id
QUALIFY spellings > 1
