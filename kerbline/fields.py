"""Accident and road column names and types shared by all jobs."""

# Categorical columns that are cleaned. Each has a dimension table in the warehouse.
LABEL_COLUMNS = (
    "weather_condition",
    "traffic_control_device",
    "first_crash_type",
    "prim_contributory_cause",
    "most_severe_injury",
)

# Categorical columns that a delivery may omit. The batch job passes them through unchanged.
OPTIONAL_CATEGORICAL_COLUMNS = ("lighting_condition", "alignment")

CATEGORICAL_COLUMNS = LABEL_COLUMNS + OPTIONAL_CATEGORICAL_COLUMNS

# Categorical columns that describe an accident's circumstances rather than its outcome.
CIRCUMSTANCE_COLUMNS = tuple(
    name for name in CATEGORICAL_COLUMNS if name != "most_severe_injury"
)

# Columns required in every accident delivery.
REQUIRED_COLUMNS = {
    "crash_date": "string",
    "crash_hour": "int",
    "crash_day_of_week": "int",
    "weather_condition": "string",
    "traffic_control_device": "string",
    "first_crash_type": "string",
    "prim_contributory_cause": "string",
    "num_units": "int",
    "most_severe_injury": "string",
}

DATE_PART_COLUMNS = ("crash_year", "crash_month_num", "crash_day")
CALENDAR_COLUMNS = (*DATE_PART_COLUMNS, "crash_hour", "crash_day_of_week")

SEVERE_INJURIES = ("SERIOUS", "FATAL")
LIGHT_INJURIES = ("NO INJURY", "POSSIBLE", "MINOR")

# Columns with a frequency table on the dashboard. Ordered panels are sorted by value, the others by frequency.
ORDERED_PANEL_COLUMNS = ("crash_hour", "crash_day_of_week")
PANEL_COLUMNS = (
    "weather_condition",
    "lighting_condition",
    "alignment",
    "first_crash_type",
    "prim_contributory_cause",
    "most_severe_injury",
    *ORDERED_PANEL_COLUMNS,
)

# OpenStreetMap tags looked up for each road.
ROAD_TAGS = ("highway", "surface", "lit", "oneway", "maxspeed")

# Schema of a merged row: one cleaned accident joined to one cleaned road.
MERGED_COLUMN_TYPES = {
    **dict.fromkeys(CALENDAR_COLUMNS, "int"),
    **dict.fromkeys(LABEL_COLUMNS, "string"),
    "num_units": "int",
    **dict.fromkeys((*OPTIONAL_CATEGORICAL_COLUMNS, "road_name", *ROAD_TAGS), "string"),
    "maxspeed_kmh": "double",
    "lit_bin": "int",
    "oneway_bin": "int",
}

# Composite key and sort order of the merged rows: the row numbers of the accident and its road point.
MERGED_SORT_COLUMNS = ("seq", "point_id")
