WITH deciding AS (
    SELECT * FROM stream_feed_intake
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY changed_at DESC, event_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_event_id FROM clean_contracts ANTI JOIN deciding USING (contract_id)
UNION ALL
SELECT * EXCLUDE (event_id, changed_at, received_at, change_kind), event_id
FROM deciding WHERE change_kind != 'close'
