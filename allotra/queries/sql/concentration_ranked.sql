WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY party_id) AS held
    FROM clean_contracts LEFT JOIN latest_legacy USING (party_id)
    WHERE party_id IS NOT NULL
), favourites AS (
    SELECT portfolio, region, tracker_flag,
        first(office_code ORDER BY quota_pct DESC, office_code) AS office_code
    FROM clean_eligibility WHERE is_active GROUP BY ALL
)
SELECT contract_id, party_id, portfolio, region, tracker_flag, office_code,
    if(office_code = legacy_code, 0, office_rank) AS priority,
    CASE WHEN office_code IS DISTINCT FROM legacy_code THEN 'Concentracao'
        WHEN held > 1 THEN 'Concentracao com legado'
        ELSE 'Concentracao com legado ativo' END AS sub_rule
FROM owned JOIN rank_offices USING (party_id)
WHERE covers_all AND (held > 1 OR legacy_code IS NOT NULL)
UNION ALL
SELECT contract_id, party_id, portfolio, region, tracker_flag, office_code,
    999, 'Concentracao fallback por grupo'
FROM not_concentrated_reasons LEFT JOIN favourites USING (portfolio, region, tracker_flag)
