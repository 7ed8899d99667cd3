SELECT * EXCLUDE (priority)
FROM concentration_ranked
WHERE priority = 0
    OR priority = 1 AND party_id IN (SELECT party_id FROM party_demand WHERE party_contracts > 1)
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY priority) = 1
