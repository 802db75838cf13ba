SELECT * FROM $loaded(incidents) AS renamed(
    "Id", "Case Number", "Date", "Block", "Iucr", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "District", "Fbi Code", "X Coordinate",
    "Y Coordinate", "Year", "Latitude", "Longitude")
