"""Column layouts and fixed vocabulary of the transaction feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 positional columns of a sales file, in file order, with their types.
# Prices are 64-bit because some totals exceed 2**31.
TRANSACTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("district", T.StringType()),
    ("trans_type", T.StringType()),
    ("address", T.StringType()),
    ("area", T.DoubleType()),
    ("non_metropolis_district", T.StringType()),
    ("non_metropolis", T.StringType()),
    ("land_use", T.StringType()),
    ("trans_date", T.StringType()),
    ("trans_pen_num", T.StringType()),
    ("shifting_lvl", T.StringType()),
    ("total_floor", T.StringType()),
    ("building_state", T.StringType()),
    ("main_use", T.StringType()),
    ("main_materials", T.StringType()),
    ("construction_date", T.StringType()),
    ("shifting_total_area", T.DoubleType()),
    ("building_room", T.IntegerType()),
    ("building_hall", T.IntegerType()),
    ("building_health", T.IntegerType()),
    ("building_compartmented", T.StringType()),
    ("manage_org", T.StringType()),
    ("total_price_NTD", T.LongType()),
    ("unit_price_NTD", T.LongType()),
    ("berth_category", T.StringType()),
    ("berth_shifting_total_area", T.DoubleType()),
    ("berth_total_price_NTD", T.LongType()),
    ("note", T.StringType()),
    ("serial_num", T.StringType()),
]
TRANSACTION_COLUMNS: list[str] = [name for name, _ in TRANSACTION_FIELDS]
TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])

# Staged files carry the city as a 29th column.
STAGED_SCHEMA = T.StructType(
    [T.StructField("release", T.StringType(), True), T.StructField("file_name", T.StringType(), True)]
    + list(TRANSACTION_SCHEMA.fields)
    + [T.StructField("city", T.StringType(), True)]
)

# Chinese header names of the fields the header-bound readers look up.
HEADER_DISTRICT = "鄉鎮市區"
HEADER_TRANS_DATE = "交易年月日"
HEADER_TOTAL_FLOOR = "總樓層數"
HEADER_BUILDING_STATE = "建物型態"
HEADER_MAIN_USE = "主要用途"
HEADER_NOTE = "備註"
# Header name -> canonical column, for the header-bound readers.
HEADER_FIELDS: dict[str, str] = {
    HEADER_DISTRICT: "district",
    HEADER_TRANS_DATE: "trans_date",
    HEADER_TOTAL_FLOOR: "total_floor",
    HEADER_BUILDING_STATE: "building_state",
    HEADER_MAIN_USE: "main_use",
    HEADER_NOTE: "note",
}
# Standard 0-based positions of those headers in a well-formed file.
STANDARD_HEADER_POSITIONS: dict[str, int] = {
    HEADER_DISTRICT: 0,
    HEADER_TRANS_DATE: 7,
    HEADER_TOTAL_FLOOR: 10,
    HEADER_BUILDING_STATE: 11,
    HEADER_MAIN_USE: 12,
}

# Category texts of the tower question: residential use, residential tower.
RESIDENTIAL_USE = "住家用"
RESIDENTIAL_TOWER = "住宅大樓"
TOWER_MIN_FLOORS = 13

MANIFEST_FILE = "manifest.csv"
# Default sales files selected from a release.
DEFAULT_SALES_FILES = ["a_deals_a.csv", "b_deals_a.csv", "e_deals_a.csv", "f_deals_a.csv", "h_deals_a.csv"]

# Event and timeline document types.
EVENT_TYPE = T.StructType(
    [T.StructField("district", T.StringType(), True), T.StructField("building_state", T.StringType(), True)]
)
SLOT_TYPE = T.StructType(
    [T.StructField("date", T.DateType(), True), T.StructField("events", T.ArrayType(EVENT_TYPE, False), True)]
)
TEXT_SLOT_TYPE = T.StructType(
    [T.StructField("date", T.StringType(), True), T.StructField("events", T.ArrayType(EVENT_TYPE, False), True)]
)
TIMELINE_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType(), True), T.StructField("time_slots", T.ArrayType(SLOT_TYPE, False), True)]
)
TEXT_TIMELINE_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType(), True), T.StructField("time_slots", T.ArrayType(TEXT_SLOT_TYPE, False), True)]
)
