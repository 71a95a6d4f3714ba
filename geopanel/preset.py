"""Settings of the US county employment preset, 1983-2009.

The operators take these as parameters; this module only gathers the values
that describe the annual county extract so that jobs can name them once.
"""

from __future__ import annotations

# Period covered by the stable codes.
FIRST_YEAR = 1983
LAST_YEAR = 2009
YEARS = tuple(range(FIRST_YEAR, LAST_YEAR + 1))

# First year delivered in the newer archive layout.
LAYOUT_CUTOVER_YEAR = 1990

# Scope of the fact table: private ownership, county level by owner.
SCOPE = {"own_code": "5", "agglvl_code": "71"}

# State codes left out of the panel: Alaska, Hawaii, Puerto Rico, Virgin Islands.
EXCLUDED_STATES = ("02", "15", "72", "78")

# State codes left out of the boundary maps: Alaska, Hawaii, Puerto Rico.
MAP_EXCLUDED_STATES = ("02", "15", "72")

# County suffixes of pseudo units that are not counties (out of state, unknown).
PSEUDO_SUFFIXES = ("996", "997", "998", "999")

# Key of one delivered record; late revisions repeat it with a later loaded_at.
RECORD_KEY = ("area_fips", "own_code", "industry_code", "agglvl_code",
              "size_code", "year", "qtr")

# The seven measure columns of the raw extract, all delivered as text.
RAW_MEASURES = ("annual_avg_estabs_count", "annual_avg_emplvl",
                "total_annual_wages", "taxable_annual_wages",
                "annual_contributions", "annual_avg_wkly_wage",
                "avg_annual_pay")

# Columns of the raw extract in their stored order.
RAW_COLUMNS = ("area_fips", "own_code", "industry_code", "agglvl_code",
               "size_code", "year", "qtr", "disclosure_code", "area_title",
               "own_title", "industry_title", "agglvl_title",
               "annual_avg_estabs_count", "annual_avg_emplvl",
               "total_annual_wages", "taxable_annual_wages",
               "annual_contributions", "annual_avg_wkly_wage",
               "avg_annual_pay", "source_file", "loaded_at")

# Raw measure columns kept in the clean fact table, and their new names.
FACT_MEASURES = {
    "annual_avg_estabs_count": "estabs",
    "annual_avg_emplvl": "emp",
    "total_annual_wages": "tot_wages",
    "annual_avg_wkly_wage": "avg_wkly_wage",
    "avg_annual_pay": "avg_ann_pay",
}

# Columns of the clean fact table.
FACT_COLUMNS = ("fips", "year", "estabs", "emp", "tot_wages", "avg_wkly_wage",
                "avg_ann_pay", "state", "county")

# Additive measures summed into the panel.
PANEL_SUMS = ("estabs", "emp", "tot_wages")

# Industry aggregation levels: county by owner and 2- to 6-digit industry.
INDUSTRY_LEVELS = ("74", "75", "76", "77", "78")

# Map settings: Lambert azimuthal equal-area centred at 30N, 95W on GRS80.
MAP_CENTER_LAT = 30.0
MAP_CENTER_LON = -95.0
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
MAP_YEAR = "2000"
MAP_CLASSES = 5

# Square kilometres per square mile.
KM2_PER_SQ_MILE = 2.589988110336


def year_labels(years=YEARS) -> list[str]:
    """Years as four-digit text, the form the extract stores them in."""
    return [f"{y:04d}" for y in years]


# Remap rules of the US county preset, 1983-2009: (code, stable code, reason).
US_COUNTY_RULES = (
    ("12025", "12086", "renamed under a new code"),
    ("31115", "31071", "merged with a neighbour"),
    ("31117", "31113", "merged with a neighbour"),
    ("48033", "48415", "merged with a neighbour"),
    ("48301", "48389", "merged with a neighbour"),
    ("51560", "51005", "merged with a neighbour"),
    ("51780", "51083", "merged with a neighbour"),
    ("08014", "08031", "one unit for the Denver area"),
    ("08001", "08031", "one unit for the Denver area"),
    ("08059", "08031", "one unit for the Denver area"),
    ("08123", "08031", "one unit for the Denver area"),
    ("08013", "08031", "one unit for the Denver area"),
    ("55078", "55115", "reservation merged with a neighbour"),
    ("51510", "51059", "independent city merged with a neighbour"),
    ("51515", "51019", "independent city merged with a neighbour"),
    ("51520", "51191", "independent city merged with a neighbour"),
    ("51530", "51163", "independent city merged with a neighbour"),
    ("51540", "51003", "independent city merged with a neighbour"),
    ("51550", "51710", "independent city merged with a neighbour"),
    ("51570", "51053", "independent city merged with a neighbour"),
    ("51580", "51005", "independent city merged with a neighbour"),
    ("51590", "51143", "independent city merged with a neighbour"),
    ("51595", "51081", "independent city merged with a neighbour"),
    ("51600", "51059", "independent city merged with a neighbour"),
    ("51610", "51059", "independent city merged with a neighbour"),
    ("51620", "51175", "independent city merged with a neighbour"),
    ("51630", "51177", "independent city merged with a neighbour"),
    ("51640", "51035", "independent city merged with a neighbour"),
    ("51650", "51199", "independent city merged with a neighbour"),
    ("51660", "51165", "independent city merged with a neighbour"),
    ("51670", "51149", "independent city merged with a neighbour"),
    ("51678", "51163", "independent city merged with a neighbour"),
    ("51680", "51031", "independent city merged with a neighbour"),
    ("51683", "51153", "independent city merged with a neighbour"),
    ("51685", "51153", "independent city merged with a neighbour"),
    ("51690", "51089", "independent city merged with a neighbour"),
    ("51700", "51199", "independent city merged with a neighbour"),
    ("51720", "51195", "independent city merged with a neighbour"),
    ("51730", "51053", "independent city merged with a neighbour"),
    ("51735", "51199", "independent city merged with a neighbour"),
    ("51740", "51710", "independent city merged with a neighbour"),
    ("51750", "51121", "independent city merged with a neighbour"),
    ("51760", "51087", "independent city merged with a neighbour"),
    ("51770", "51161", "independent city merged with a neighbour"),
    ("51775", "51161", "independent city merged with a neighbour"),
    ("51790", "51015", "independent city merged with a neighbour"),
    ("51820", "51015", "independent city merged with a neighbour"),
    ("51830", "51095", "independent city merged with a neighbour"),
    ("51840", "51069", "independent city merged with a neighbour"),
    ("24510", "24005", "city split from its surrounding county"),
    ("29510", "29189", "city split from its surrounding county"),
)

# Backfill ranges of the US county preset: (code, stable code, first year, last year).
US_COUNTY_BACKFILL = (
    ("08014", "08031", 1989, 2001),
    ("31115", "31071", 1990, 2000),
    ("31117", "31113", 1990, 2000),
    ("48033", "48415", 1990, 2000),
    ("48301", "48389", 1990, 2000),
    ("51780", "51083", 2001, 2009),
    ("51560", "51005", 2002, 2009),
)

# Cell patches of the US county preset: (code, year, action, new code).
US_COUNTY_PATCHES = (
    ("55078", "1983", "delete", None),
    ("55901", "1983", "recode", "55078"),
)

# The reason given for rules that join an independent city with the county around it.
CITY_REASON = "independent city combined with surrounding county"


def us_county_tables(spark):
    """The preset's rules, backfill ranges and patches as DataFrames."""
    rules = spark.createDataFrame(list(US_COUNTY_RULES),
                                  "fips string, new_fips string, reason string")
    backfill = spark.createDataFrame(list(US_COUNTY_BACKFILL),
                                     "fips string, new_fips string, first_year int, last_year int")
    patches = spark.createDataFrame(list(US_COUNTY_PATCHES),
                                    "fips string, year string, action string, new_fips string")
    return rules, backfill, patches
