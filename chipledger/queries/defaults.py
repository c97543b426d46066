"""Default query arguments. Fixed values keep runs reproducible."""

RUN_TIME = "2026-01-01 00:00:00"
SITE = "https://scores.example"
# The processor targeted by the repair queries.
REPAIRED_MODEL = "Norvaxa Kestrin Prime 7600"
