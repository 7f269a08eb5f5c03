"""Domain constants for the warehouse: codes, years and thresholds."""

# Country codes. World is an all-partner total stored alongside the bilateral rows.
HOME = "704"
WORLD = "0"
TARIFF_WORLD_CODE = "000"

# Keys of the static dimensions, and the corresponding codes in the source feeds.
EXPORT, IMPORT = 1, 2
OFFICIAL, MIRROR = 1, 2
MFN, PREF = 1, 2
GDP, EXCHANGE_RATE = 1, 4
FLOW_CODES = {EXPORT: "X", IMPORT: "M"}
FLOW_NAMES = {EXPORT: "EXPORT", IMPORT: "IMPORT"}
PERSPECTIVE_CODES = {OFFICIAL: "VN_REPORTED", MIRROR: "PARTNER_MIRROR"}
TARIFF_TYPE_CODES = {MFN: "MFN", PREF: "PREF"}

# Tariff categories: home-country MFN, home-country preferential by origin, and export-market MFN.
HOME_GENERAL = "VN_IMPORT_MFN"
HOME_PREFERENTIAL = "VN_IMPORT_PREF"
MARKET_GENERAL = "MKT_EXPORT_MFN"

# Reference rates fetched only to validate the feed, as (reporter, partner, product): the home
# country's MFN rate on green coffee, and its rate for Japan.
ANCHOR = "ANCHOR"
TARIFF_ANCHORS = ((HOME, TARIFF_WORLD_CODE, "090111"), (HOME, "392", "090111"))

# Audit batch IDs used when loading the annual feeds.
FEED_BATCHES = {"tariff": "wits_week2", "macro": "wb_week2"}

# Product codes were revised in CUTOVER_YEAR. The home country has not yet published GAP_YEAR.
FIRST_YEAR = 2015
CUTOVER_YEAR = 2022
LAST_PUBLISHED_YEAR = 2023
GAP_YEAR = 2024
YEARS = range(FIRST_YEAR, GAP_YEAR + 1)

# Upper bounds, in percent, for grading an official-versus-mirror discrepancy LOW and MODERATE.
DISCREPANCY_THRESHOLDS = (10, 30)

# Shipping routes from the home country, and the partner sub-regions that each one covers.
ROUTES = {
    "INTRA_ASIA": ("South-East Asia", "North-East Asia", "South Asia"),
    "TRANS_PACIFIC": ("North America", "South America"),
    "ASIA_EUROPE": ("West Europe", "East Europe", "North Europe", "South Europe"),
}
UNKNOWN_ROUTE = "UNKNOWN"

# Freight and insurance as a percentage of the goods' value, by product group and route.
FREIGHT_PCT = {
    "ELECTRONICS": {"INTRA_ASIA": 2.5, "TRANS_PACIFIC": 4, "ASIA_EUROPE": 3.5},
    "TEXTILES": {"INTRA_ASIA": 4, "TRANS_PACIFIC": 8, "ASIA_EUROPE": 7},
    "AGRICULTURE": {"INTRA_ASIA": 5, "TRANS_PACIFIC": 12, "ASIA_EUROPE": 10},
    "HEAVY": {"INTRA_ASIA": 8, "TRANS_PACIFIC": 18, "ASIA_EUROPE": 15},
}
DEFAULT_FREIGHT_PCT = 6
