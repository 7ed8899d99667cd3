"""Key columns and column sets shared across the library."""

# A product line in a region.
MARKET_KEYS = ("portfolio", "region")

# The scope of a quota: a market's tracked (flag 1) or untracked (flag 0) contracts.
GROUP_KEYS = (*MARKET_KEYS, "tracker_flag")

# One office in one group; the grain at which quota is allocated.
CELL_KEYS = (*GROUP_KEYS, "office_code")

# Columns that identify a contract in most reports.
CONTRACT_COLUMNS = ("contract_id", "party_id", *GROUP_KEYS)

# The only contract columns read by the wave run and the stepwise run, respectively.
CONTRACT_COLUMNS_WITH_ORIGIN = (*CONTRACT_COLUMNS, "origin_code")
CONTRACT_COLUMNS_WITH_OPERATOR = (*CONTRACT_COLUMNS, "operating_code")

TRACKED = 1
UNTRACKED = 0
