"""The incident schema: column names, CSV headers and declared types."""

from typing import NamedTuple


class Field(NamedTuple):
    """One column of the export. A record without a value in a ``required`` field is malformed."""

    name: str
    header: str
    type: str
    loaded: bool = True
    required: bool = False


# The export's columns, in source order.
FIELDS = (
    Field("incident_id", "ID", "bigint", required=True),
    Field("case_number", "Case Number", "string"),
    Field("occurred_at", "Date", "timestamp_ntz"),
    Field("block", "Block", "string"),
    Field("iucr", "IUCR", "string"),
    Field("primary_type", "Primary Type", "string"),
    Field("description", "Description", "string"),
    Field("location_description", "Location Description", "string"),
    Field("arrest", "Arrest", "boolean", required=True),
    Field("domestic", "Domestic", "boolean", required=True),
    Field("beat", "Beat", "bigint", loaded=False),
    Field("district", "District", "smallint"),
    Field("ward", "Ward", "smallint", loaded=False),
    Field("community_area", "Community Area", "smallint", loaded=False),
    Field("fbi_code", "FBI Code", "string"),
    Field("x_coordinate", "X Coordinate", "bigint"),
    Field("y_coordinate", "Y Coordinate", "bigint"),
    Field("incident_year", "Year", "int", required=True),
    Field("updated_on", "Updated On", "timestamp_ntz", loaded=False),
    Field("latitude", "Latitude", "float"),
    Field("longitude", "Longitude", "float"),
    Field("location_text", "Location", "string", loaded=False),
)

LOADED_FIELDS = tuple(field for field in FIELDS if field.loaded)
LOADED_COLUMNS = tuple(field.name for field in LOADED_FIELDS)
TEXT_COLUMNS = tuple(field.name for field in LOADED_FIELDS if field.type == "string")
EXTRACTED_COLUMNS = (*LOADED_COLUMNS, "month", "day_name", "hour")

# Target table headers for the loaded columns and the four derived columns.
TARGET_HEADERS = {field.name: field.header for field in LOADED_FIELDS} | {
    "month": "Month",
    "day_name": "Day",
    "hour": "Hour",
    "severity": "Severity",
}

INCIDENT_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FIELDS)
LOADED_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in LOADED_FIELDS)
EXTRACTED_SCHEMA = f"{LOADED_SCHEMA}, month int, day_name string, hour int"
TARGET_SCHEMA = f"{EXTRACTED_SCHEMA}, severity string"
