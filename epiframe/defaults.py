"""Default parameter values shared by the jobs.

Every value here is only a default: the operators take them as arguments.
"""

# Identifier columns of the wide extract; every other column is a measure.
ID_COLUMNS = ("location_key", "date", "latitude", "longitude")

# Columns the validation step expects in a wide extract.
REQUIRED_COLUMNS = ("location_key", "date")

# Columns of the long fact table, in order.
LONG_COLUMNS = ("location_key", "date", "latitude", "longitude", "indicator", "value")

# Audit columns added by a load, in order.
AUDIT_COLUMNS = ("created_at", "updated_at", "record_id", "commit_dt", "user_id", "source")

# Text values read as missing, matched exactly and case-sensitively
# (the default missing-value markers of common CSV readers).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#NA", "<NA>", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Users allowed to load the fact table.
ALLOWED_USERS = ("user_123", "admin")
DEFAULT_USER = "user_123"
DEFAULT_SOURCE = "API"

# Indicators used by the reports.
FEMALE_CASES = "cumulative_confirmed_female"
MALE_CASES = "cumulative_confirmed_male"
FULLY_VACCINATED = "cumulative_persons_fully_vaccinated"
REPORT_INDICATORS = (MALE_CASES, FEMALE_CASES, FULLY_VACCINATED)
GENDER_INDICATORS = (FEMALE_CASES, MALE_CASES)  # sorted by name

# Governance groups and the indicators their row policies show.
GROUP_A = "gestor_a"
GROUP_B = "gestor_b"
POLICY_FEMALE = "population_female"
POLICY_MALE = "population_male"

# Largest lookup table (rows) that a join may broadcast.
BROADCAST_MAX_ROWS = 1_000_000
