"""Purchasing policy: thresholds, weights and business-facing labels.

Tiers are (threshold, label) pairs in descending order of threshold.
"""

from decimal import Decimal

# Nominal USD thresholds above which a purchase requires a tender or prior approval, respectively.
DIRECT_PURCHASE_LIMIT_USD = 15_000
PREAUTHORIZATION_LIMIT_USD = 10_000

# Split purchases: length of the trailing window, and severity by window total.
SPLIT_WINDOW_DAYS = 7
CRITICAL = "CRÍTICO"
SEVERITY_TIERS = ((50_000, CRITICAL), (30_000, "ALTO"))
LOWEST_SEVERITY = "MEDIO"

# Supplier concentration: risk and label by Herfindahl-Hirschman index (0 to 10,000).
HHI_SCALE = 10_000
HIGH_RISK = "RIESGO ALTO"
HHI_RISK_TIERS = ((2_500, HIGH_RISK), (1_500, "RIESGO MEDIO"))
LOWEST_HHI_RISK = "BAJO RIESGO"
HHI_LABEL_TIERS = (
    (2_500, "Altamente Concentrado"),
    (1_500, "Moderadamente Concentrado"),
)
LOWEST_HHI_LABEL = "Competitivo"

# Favouritism: share thresholds that flag an area's top supplier; severity by months ranked first.
LEADER_SHARE_FLAGS = {"flag_favoritism_40": 0.40, "flag_favoritism_60": 0.60}
FAVORITISM_MIN_MONTHS = 2
FAVORITISM_TIERS = ((6, "FAVORITISM SISTEMÁTICO"), (3, "FAVORITISM RECURRENTE"))
LOWEST_FAVORITISM = "AISLADO"

# Supplier categories, and the unaccented spellings normalized during staging.
CANONICAL_CATEGORIES = (
    "Hardware",
    "Consultoría",
    "Limpieza",
    "Catering",
    "Mantenimiento",
    "Librería",
)
CATEGORY_SPELLINGS = {"CONSULTORIA": "Consultoría", "LIBRERIA": "Librería"}

# Savings projection feasibility: exactly 1 is labelled assured; other values use the tiers.
ASSURED_FEASIBILITY = "Éxito Asegurado"
FEASIBILITY_TIERS = (
    (Decimal("0.7"), "Alta Probabilidad"),
    (Decimal("0.3"), "Dificultad Media-Alta"),
)
LOWEST_FEASIBILITY = "Bloqueado"

# Framework-agreement candidates: fragmentation, score weights and status by rank.
FRAGMENTATION_SUPPLIER_THRESHOLD = 20
CANDIDATE_WEIGHTS = {
    "freq_score": 0.40,
    "dispersion_score": 0.30,
    "savings_score": 0.30,
}
TOP_CANDIDATE = "TOP CANDIDATO ACUERDO MARCO"
TOP_CANDIDATE_RANKS = 3
SECONDARY_CANDIDATE = "CANDIDATO SECUNDARIO"
SECONDARY_CANDIDATE_RANKS = 6
NOT_A_CANDIDATE = "NO PRIORIZADO"

# Purchase types.
UNDER_AGREEMENT = "ACUERDO MARCO"
SPOT = "SPOT"

# Supplier base and savings review.
CORE_SPEND_SHARE = 0.80
SMALL_SUPPLIER_USD = 5_000
SUPPLIER_TARGET_PERCENT = 70
SAVINGS_BASELINE_PERIODS = (202501, 202506)
SAVINGS_TARGET = 0.03
