"""Expected query output schemas: column names, order and types."""

GROUP = "portfolio string, region string, tracker_flag int"
CELL = f"{GROUP}, office_code string"
CONTRACT = f"contract_id string, party_id string, {GROUP}"
BOOK = (
    f"{CONTRACT}, origin_code string, origin_name string, operating_code string, "
    "operating_name string, balance_cents bigint, days_overdue int, note string"
)
STAMPS = "processed_at timestamp, algorithm_version string"
