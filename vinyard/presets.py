"""Schemas, lookup tables, thresholds and feature lists used by the jobs.

Every job takes these as defaults; each can be overridden by argument.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared schema of the raw dealer listing feed, in feed order. Small integer
# columns are read as int so that out-of-range values are not silently lost.
FEED_FIELDS = [
    ("id", "string"), ("vin", "string"), ("heading", "string"),
    ("price", "int"), ("msrp", "int"), ("miles", "int"), ("stock_no", "string"),
    ("year", "smallint"), ("make", "string"), ("model", "string"), ("trim", "string"),
    ("vehicle_type", "string"), ("body_type", "string"), ("body_subtype", "string"),
    ("drivetrain", "string"), ("fuel_type", "string"), ("engine", "string"),
    ("engine_block", "string"), ("engine_size", "string"), ("transmission", "string"),
    ("speeds", "int"), ("doors", "int"), ("cylinders", "int"),
    ("city_mpg", "int"), ("highway_mpg", "int"),
    ("interior_color", "string"), ("exterior_color", "string"),
    ("base_exterior_color", "string"), ("base_interior_color", "string"),
    ("is_certified", "int"), ("is_transfer", "int"),
    ("scraped_at", "string"), ("status_date", "string"), ("first_scraped_at", "string"),
    ("dealer_id", "string"), ("source", "string"), ("seller_name", "string"),
    ("city", "string"), ("state", "string"), ("zip", "string"),
    ("latitude", "float"), ("longitude", "float"),
    ("seller_phone", "string"), ("seller_email", "string"), ("dealer_type", "string"),
    ("car_seller_name", "string"), ("car_city", "string"), ("car_state", "string"),
    ("car_zip", "string"), ("seller_comments", "string"),
    ("options", "string"), ("features", "string"),
    ("photo_links", "string"), ("photo_url", "string"),
    ("dom", "int"), ("dom_180", "int"), ("dom_active", "int"),
    ("currency_indicator", "string"), ("miles_indicator", "string"),
    ("carfax_1_owner", "int"), ("carfax_clean_title", "int"),
    ("high_value_features", "string"),
]

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "smallint": T.ShortType(),
    "float": T.FloatType(), "double": T.DoubleType(), "bigint": T.LongType(),
    "date": T.DateType(),
}


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


FEED_SCHEMA = struct_of(FEED_FIELDS)

# Columns of the feed's delivered CSV files, in file order. Those missing in
# FEED_FIELDS are not used.
FEED_FILE_COLUMNS = [
    "id", "vin", "heading", "more_info", "price", "msrp", "miles", "stock_no", "year", "make", "model", "trim",
    "vehicle_type", "body_type", "body_subtype", "drivetrain", "fuel_type", "engine", "engine_block", "engine_size",
    "engine_measure", "engine_aspiration", "transmission", "speeds", "doors", "cylinders", "city_mpg", "highway_mpg",
    "interior_color", "exterior_color", "base_exterior_color", "base_interior_color", "is_certified", "is_transfer",
    "taxonomy_vin", "model_code", "scraped_at", "status_date", "first_scraped_at", "dealer_id", "source", "seller_name",
    "street", "city", "state", "zip", "latitude", "longitude", "country", "seller_phone", "seller_email", "seller_type",
    "listing_type", "inventory_type", "dealer_type", "car_seller_name", "car_address", "car_street", "car_city",
    "car_state", "car_zip", "car_latitude", "car_longitude", "seller_comments", "options", "features", "photo_links",
    "photo_url", "dom", "dom_180", "dom_active", "currency_indicator", "miles_indicator", "carfax_1_owner",
    "carfax_clean_title", "loan_term", "loan_apr", "l_down_pay", "l_emi", "f_down_pay", "f_down_pay_per", "f_emi",
    "lease_term", "in_transit", "in_transit_at", "in_transit_days", "high_value_features",
]

# Raw columns removed on ingest: contact data, the dealer id and the raw list
# columns that are replaced by parsed ones.
INGEST_DROPPED = [
    "dealer_id", "seller_phone", "seller_email", "options", "features",
    "photo_links", "photo_url", "high_value_features",
]

# The 38 columns kept when listings are partitioned for modelling.
PARTITION_COLUMNS = [
    "vin", "price", "miles", "year", "make", "model", "trim", "vehicle_type",
    "body_type", "body_subtype", "drivetrain", "fuel_type", "engine_block",
    "engine_size", "transmission", "doors", "cylinders", "city_mpg", "highway_mpg",
    "base_exterior_color", "base_interior_color", "is_certified", "is_transfer",
    "scraped_at", "status_date", "first_scraped_at", "city", "state", "zip",
    "latitude", "longitude", "dealer_type", "seller_comments", "currency_indicator",
    "miles_indicator", "photo_links_count", "listed_options", "hvf_options",
]

# States and status years covered by the current-listings job.
LISTING_STATES = ["TX", "OH", "TN"]
LISTING_YEARS = list(range(2017, 2024))

# Common layout of a harmonized registration, in output order.
REGISTRATION_COLUMNS = [
    "vin", "mvr_purchase_date", "mvr_price", "mvr_make", "mvr_mileage",
    "mvr_model_year", "mvr_odometer_brand", "mvr_salvage", "mvr_state",
]

# Odometer brand codes per state; any other code, or none, is "Unknown".
TX_ODOMETER = {"A": "Actual", "N": "Not Actual", "X": "Exceeds Limits"}
OH_ODOMETER = {
    "ACTUAL": "Actual",
    "NON-ACTUAL WARNING: ODOMETER DISCREPANCY": "Not Actual",
    "EXCEEDS MECHANICAL LIMITS": "Exceeds Limits",
}
TN_ODOMETER = {"0": "Actual", "1": "Unknown", "7": "Unknown", "8": "Not Actual",
               "9": "Exceeds Limits"}

# Salvage title codes per state; any other code, or none, is "No". Tennessee
# records carry no salvage information and get "Unknown".
TX_SALVAGE = {"1": "Yes", "2": "Yes", "3": "Yes"}
OH_SALVAGE = {"SALVAGE": "Yes", "SALVAGE REPLACEMENT": "Yes", "SALVAGE DUPLICATE": "Yes"}

# Make aliases, matched on the trimmed lower-case make. The first table applies
# to listing and registration makes, the second only to registration makes.
MAKE_ALIASES_BOTH = {
    "gmc": "general motors",
    "ram": "dodge",
    "scion": "toyota",
    "genesis": "hyundai",
}
MAKE_ALIASES_REGISTRATION = {
    "scio": "toyota",
    "genes": "hyundai",
    "gene": "hyundai",
    "gen": "hyundai",
    "gens": "hyundai",
    "kia motors corp": "kia",
}

# Commercial body types removed from sales.
COMMERCIAL_BODY_TYPES = [
    "Cargo Van", "Passenger Van", "Chassis Cab", "Car Van", "Combi", "Cutaway",
    "Van", "Commercial Wagon", "Chassis Cowl",
]

# Fuel-type spellings consolidated to one name, matched exactly (two keys end
# in a space). Other values pass through.
FUEL_CONSOLIDATION = {
    "Lpg / Natural Gas": "Natural Gas",
    "Compressed Natural Gas; Unleaded": "Natural Gas",
    "Compressed Natural Gas / Unleaded": "Natural Gas",
    "Compressed Natural Gas": "Natural Gas",
    "Unleaded / Premium Unleaded": "Premium Unleaded",
    "E85 / Unleaded; Premium Unleaded": "Premium Unleaded",
    "Premium Unleaded; Unleaded": "Premium Unleaded",
    "Premium Unleaded / Unleaded": "Premium Unleaded",
    "E85; Unleaded ": "E85 / Unleaded",
    "Unleaded; Unleaded / E85": "E85 / Unleaded",
    "E85 / Unleaded; Unleaded / E85 ": "E85 / Unleaded",
    "E85 / Unleaded; Unleaded / Unleaded": "E85 / Unleaded",
    "E85 / Unleaded; Unleaded": "E85 / Unleaded",
    "Unleaded / E85": "E85 / Unleaded",
    "Unleaded / Electric": "Electric / Unleaded",
    "Unleaded / Unleaded": "Unleaded",
}

# Cleaning thresholds.
MIN_PRICE = 10
MAX_PRICE = 100000
MIN_PURCHASE_DATE = "2018-01-01"
MIN_MAKE_SIMILARITY = 35
MAX_MILEAGE_GAP = 26000
MAX_DAY_GAP = 365
MAX_AGE_MONTHS = 240
MILEAGE_TRIM = (0.05, 0.95)
DRIVETRAINS = ["FWD", "RWD", "4WD"]
MIN_GROUP_ROWS = 1000
DAYS_PER_MONTH = 30.44

# The 29 columns of the cleaned sales table, in order.
CLEAN_SALES_COLUMNS = [
    "mvr_price", "make", "model", "trim", "mvr_model_year", "mvr_mileage",
    "age_months", "vehicle_type", "body_type", "body_subtype", "drivetrain",
    "fuel_type", "engine_block", "engine_size", "transmission", "doors",
    "cylinders", "city_mpg", "highway_mpg", "base_exterior_color",
    "base_interior_color", "is_certified", "zip", "mvr_state", "hvf_standard",
    "hvf_optional", "mvr_purchase_date", "make_model_encode",
    "make_model_trim_encode",
]

# Economic series and the feature column each becomes. The gas price is
# weekly and is averaged per calendar month.
ECON_SERIES = {
    "CUUR0000SETA02": "used_car_price_index",
    "CUSR0000SETA01": "new_car_price_index",
    "GASREGW": "gas_price_index",
    "UMCSENT": "consumer_sentiment_index",
}
ECON_COLUMNS = [
    "used_car_price_index", "new_car_price_index", "gas_price_index",
    "consumer_sentiment_index",
]
ZIP_FEATURES = ["population_density", "median_income", "median_home_value"]

# Split shares: 30 % held out, 33 % of that is test.
HOLDOUT_SHARE = (3, 10)
TEST_SHARE = (33, 100)
SPLIT_SEED = 42

# Target-encoding smoothing: weight 1 / (1 + exp(-(n - k) / f)).
TARGET_ENCODING_K = 20
TARGET_ENCODING_F = 10
TARGET_ENCODED_KEYS = ["make_model_encode", "make_model_trim_encode"]

# Categorical columns filled with the make / model / trim mode.
MODE_FILL_COLUMNS = [
    "base_interior_color", "base_exterior_color", "engine_block", "transmission",
    "vehicle_type", "fuel_type", "body_type", "drivetrain",
]
# Numeric columns filled with medians, and the grouping keys tried in order.
MEDIAN_FILL_COLUMNS = ["cylinders", "engine_size", "mpg", "doors"]
MEDIAN_FILL_LEVELS = ["make_model_trim_encode", "engine_size", "cylinders", "body_type"]

PCA_COMPONENTS = 9

# Columns ranked against price when screening, and the screening threshold.
CORRELATION_CANDIDATES = [
    "mvr_model_year", "mvr_mileage", "age_months", "engine_size", "doors",
    "cylinders", "city_mpg", "highway_mpg", "is_certified", "mpg",
    "miles_per_month", "mvr_purchase_month",
]
CORRELATION_SCREEN = 0.2
CORRELATION_MATRIX_COLUMNS = [
    "mvr_price", "engine_size", "cylinders", "used_car_price_index",
    "new_car_price_index", "gas_price_index", "consumer_sentiment_index", "mpg",
    "mvr_mileage", "age_months",
]
BOX_SUMMARY_COLUMNS = ["engine_size", "mvr_mileage", "age_months"]

TARGET = "mvr_price"

# Linear baseline features (Box-Cox price is the target).
LINEAR_FEATURES = [
    "age_months", "consumer_sentiment_index", "cylinders", "engine_size",
    "gas_price_index", "make_model_encode", "hvf_all_comp_0", "hvf_all_comp_1",
    "hvf_all_comp_2", "hvf_opt_missing", "mpg", "mvr_mileage", "mvr_model_year",
    "new_car_price_index", "used_car_price_index", "median_income",
]
LINEAR_MIN_PREDICTION = 0.1

# Boosted and quantile model features.
BOOSTED_NUMERIC = [
    "age_months", "mvr_mileage", "mvr_model_year", "doors", "cylinders",
    "engine_size", "mpg", "make_model_trim_encode",
] + [f"hvf_opt_comp_{i}" for i in range(9)] + [
    "hvf_std_missing", "hvf_opt_missing", "used_car_price_index",
    "consumer_sentiment_index", "median_income", "is_certified",
]
BOOSTED_CATEGORICAL = [
    "base_exterior_color", "base_interior_color", "body_type", "drivetrain",
    "engine_block", "fuel_type", "mvr_purchase_month", "mvr_state",
    "transmission", "vehicle_type",
]

# Feature groups removed by the ablation variants.
ABLATIONS = {
    "full": [],
    "no_target_encoding": ["make_model_trim_encode"],
    "no_external": ["used_car_price_index", "consumer_sentiment_index", "median_income"],
    "no_tags": [c for c in BOOSTED_NUMERIC if c.startswith("hvf_")],
}

QUANTILE_ALPHAS = [0.3, 0.4, 0.5, 0.6, 0.7]

# Full hyper-parameter grid of the boosted model (4 x 3 x 3 x 3 = 108).
GRID_LEARNING_RATES = [0.1, 0.2, 0.3, 0.4]
GRID_ITERATIONS = [1000, 1500, 2000]
GRID_DEPTHS = [2, 6, 10]
GRID_BAGGING = [0.0, 1.0, 8.0]
GRID_FOLDS = 3
