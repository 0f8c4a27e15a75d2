"""Study constants: counties, income bins, affordability tiers, price multipliers.

These are parameters of the New York City study preset; every operator takes
them as arguments so another region or vintage can pass its own.
"""

from __future__ import annotations

# State FIPS code of the study area.
STATE = "36"

# County FIPS codes of the five study counties: Bronx, Brooklyn, Manhattan, Queens, Staten Island.
STUDY_COUNTIES = ("005", "047", "061", "081", "085")

# Borough names and their county FIPS codes.
BOROUGH_COUNTY = {
    "BRONX": "005",
    "MANHATTAN": "061",
    "BROOKLYN": "047",
    "QUEENS": "081",
    "STATEN ISLAND": "085",
}

# Borough abbreviations used in permit records and their full names.
BOROUGH_ABBREVIATIONS = {
    "BX": "BRONX",
    "MN": "MANHATTAN",
    "BK": "BROOKLYN",
    "QN": "QUEENS",
    "SI": "STATEN ISLAND",
}

# Midpoints of the 16 household income bins, in dollars (the top bin counts at 200,000).
INCOME_MIDPOINTS = (
    5000.0, 12500.0, 17500.0, 22500.0, 27500.0, 32500.0, 37500.0, 42500.0,
    47500.0, 55000.0, 67500.0, 87500.0, 112500.0, 137500.0, 175000.0, 200000.0,
)

# Descriptor names of the 16 income bins, in bin order.
INCOME_BINS = tuple(f"inc_bin_{i:02d}" for i in range(1, 17))

# Affordability tiers in their order (not alphabetical).
TIERS = ("eli", "vli", "li", "modplus")

# Price multipliers to 2019 dollars, by year.
PRICE_MULTIPLIERS = {
    2000: 1.4847,
    2009: 1.1917,
    2010: 1.1724,
    2011: 1.1366,
    2012: 1.1135,
    2013: 1.0974,
    2014: 1.0799,
    2015: 1.0786,
    2016: 1.0652,
    2017: 1.0430,
    2018: 1.0176,
    2019: 1.0,
}

# Panel years: the 2000 census and the 2009-2019 surveys.
PANEL_YEARS = (2000,) + tuple(range(2009, 2020))

# Building permit job types and the class each one counts as.
JOB_CLASSES = {
    "A1": "major_alteration",
    "A2": "minor_alteration",
    "A3": "minor_alteration",
    "NB": "new_building",
    "DM": "demolition",
}

# Labels of the five ordered outcome classes, lowest first.
CLASS_LABELS = ("Lowest", "Low", "Middle", "High", "Highest")

# Sentinel the survey uses for a margin of error that cannot be computed.
MOE_SENTINEL = -222222222.0
