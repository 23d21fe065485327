"""Sample deployment settings, used as defaults by the named jobs and reports."""

from datetime import datetime

from callsweep.plans.retention import Policy
from callsweep.plans.scope import EXCLUDE, INCLUDE

AS_OF = datetime(2025, 1, 1)
HISTORY_START = datetime(2023, 1, 1)
ACTIVE_SCHEDULE = "daily"
PROPOSED_SCHEDULE = "proposed"
COMMON_RETENTION_DAYS = (90, 180, 365)
SERVER_ZONES = ("UTC", "America/New_York", "Australia/Sydney")

HALF_YEAR_POLICY = Policy(180, INCLUDE, ("alder.example",))
FULL_YEAR_POLICY = Policy(
    365, INCLUDE, ("birch.example", "cedar.example", "dune.example")
)
STANDARD_POLICY = Policy(90, EXCLUDE, HALF_YEAR_POLICY.names + FULL_YEAR_POLICY.names)
ALL_TENANTS_POLICY = Policy(90)
STANDARD_EXCLUSIONS = ", ".join(STANDARD_POLICY.names)
