"""Default thresholds and reference values for the city's incidents. Operators accept overrides."""

from datetime import datetime

from blotter.functions.geometry import BoundingBox

# The city limits in degrees. Sources disagree on the sign of the longitude, so it is ignored.
CITY_BOX = BoundingBox(
    latitudes=(41.6, 42.1), longitudes=(87.5, 87.9), absolute_longitude=True
)

# The first day on record, and the date of the dataset's latest export.
FIRST_DAY = datetime(2001, 1, 1)
EXPORT_DAY = datetime(2026, 4, 1)

# An input passes validation only if it is strictly below these thresholds.
MAX_NULL_RATE = 0.05
MAX_BOX_VIOLATION_PERCENT = 1.0

TARGET_TABLE = "crimes"

# Models are trained on years up to and including this one, and evaluated on later years.
LAST_TRAINING_YEAR = 2020

# The columns needed to count, date and map an incident.
CRITICAL_COLUMNS = (
    "case_number",
    "occurred_at",
    "primary_type",
    "latitude",
    "longitude",
)

# Offense types by severity. Unlisted types get the default severity.
SEVERITY_TYPES = {
    "violent": (
        "ARSON",
        "ASSAULT",
        "BATTERY",
        "CRIMINAL SEXUAL ASSAULT",
        "HOMICIDE",
        "ROBBERY",
    ),
    "property": (
        "BURGLARY",
        "CRIMINAL DAMAGE",
        "CRIMINAL TRESPASS",
        "MOTOR VEHICLE THEFT",
        "THEFT",
    ),
}
DEFAULT_SEVERITY = "other"

# The offense types expected in a complete export, in alphabetical order.
KNOWN_TYPES = (
    "ARSON",
    "ASSAULT",
    "BATTERY",
    "BURGLARY",
    "CONCEALED CARRY LICENSE VIOLATION",
    "CRIM SEXUAL ASSAULT",
    "CRIMINAL DAMAGE",
    "CRIMINAL SEXUAL ASSAULT",
    "CRIMINAL TRESPASS",
    "DECEPTIVE PRACTICE",
    "DOMESTIC VIOLENCE",
    "GAMBLING",
    "HOMICIDE",
    "HUMAN TRAFFICKING",
    "INTERFERENCE WITH PUBLIC OFFICER",
    "INTIMIDATION",
    "KIDNAPPING",
    "LIQUOR LAW VIOLATION",
    "MOTOR VEHICLE THEFT",
    "NARCOTICS",
    "NON - CRIMINAL",
    "NON-CRIMINAL",
    "NON-CRIMINAL (SUBJECT SPECIFIED)",
    "OBSCENITY",
    "OFFENSE INVOLVING CHILDREN",
    "OTHER NARCOTIC VIOLATION",
    "OTHER OFFENSE",
    "PROSTITUTION",
    "PUBLIC INDECENCY",
    "PUBLIC PEACE VIOLATION",
    "RITUALISM",
    "ROBBERY",
    "SEX OFFENSE",
    "STALKING",
    "THEFT",
    "WEAPONS VIOLATION",
)
