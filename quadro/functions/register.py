"""Fixed vocabulary of the federal staff register.

These are the literal values the cleaning rules compare against. They are kept
together here so every job applies the same lists.
"""

# Employment statuses that count as an active worker, spelled exactly as the
# register writes them (note the dot in "COMIS.").
ACTIVE_STATUSES = (
    "ATIVO PERMANENTE",
    "CONTRATO TEMPORARIO",
    "NOMEADO CARGO COMIS.",
    "CEDIDO/REQUISITADO",
    "RESIDENCIA E PMM",
)

# Whole-cell recoding of Roman pay grades used by the silver table: I..VI only,
# case-sensitive and untrimmed, mapped to the digit text "1".."6".
SILVER_ROMAN_GRADES = {"I": "1", "II": "2", "III": "3", "IV": "4", "V": "5", "VI": "6"}

# System placeholders written in the pay grade column instead of a value.
GRADE_PLACEHOLDERS = ("-1", "-3")

# Text tokens that the landing files use for a missing value.
LANDING_NULL_TOKENS = ("NA", "N/A", "NULL", "null", "#N/A")

# Text tokens that mean "no CPF" when validating taxpayer ids.
CPF_MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A")

# Tokens the hospital-admissions loader treats as missing.
GENERIC_NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "#N/A")

# Accented capitals of Portuguese (and a few neighbours) and their plain
# letters, position by position; used after upper-casing to build name keys.
ACCENTED_CAPITALS = "ÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ"
PLAIN_CAPITALS = "AAAAAAEEEEIIIIOOOOOUUUUCNY"

# Prefix of landing-zone paths; bronze lineage stores the path without it.
LANDING_PREFIX = "entrada/"

# Number-literal rule shared by grade coercion and type inference.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
NUMBER_PATTERN_PADDED = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^[+-]?\d+$"
