SELECT party_id, legacy_code, registered_at FROM stream_latest_legacy
