"""Portuguese labels written to the outputs. Downstream systems depend on these exact strings."""

# final_rule: the layer that placed a contract.
CONCENTRATION = "Concentracao"
LOYALTY = "Fidelizacao"
MERIT = "Meritocracia"

# sub_rule: how concentration chose the office.
WITH_LEGACY = "Concentracao com legado"
SINGLE_WITH_LEGACY = "Concentracao com legado ativo"
ANCHORED = "Concentracao prio escritorio rast"
GROUP_FALLBACK = "Concentracao fallback por grupo"
COMMON_OFFICE = "Concentracao intersecao"
QUOTA_FALLBACK = "Concentracao fallback com quota"

# source_rule: the step of the stepwise run that produced a placement.
SOURCE_WHOLE_PARTY = "concentracao_total"
SOURCE_FALLBACK = "sem_intersecao_com_capacidade"
SOURCE_ANCHOR = "ancora_flag1"
SOURCE_LOYALTY = "origem_atuante"
SOURCE_MERIT = "ranking_percentual"

# Reason codes for contracts that were not concentrated or not placed.
NO_COVERING_OFFICE = "sem_escritorio_valido"
QUOTA_REACHED = "quota_atingida"
NO_CAPACITY_OR_MAPPING = "Sem capacidade/mapeamento"

# algorithm_version defaults.
WAVE_VERSION = "1.0.0"
STEPWISE_VERSION = "mvp1_plus_ancora_v2"
