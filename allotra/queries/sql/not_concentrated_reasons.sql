SELECT contract_id, party_id, portfolio, region, tracker_flag, 'sem_escritorio_valido' AS reason
FROM clean_contracts
WHERE party_id IS NOT NULL AND party_id NOT IN (SELECT party_id FROM rank_offices WHERE covers_all)
