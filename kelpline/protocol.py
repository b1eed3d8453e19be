"""Dive survey protocol constants used by the analyses."""

# Reporting year for the snapshot models, and the first year of the programme.
REPORT_YEAR = 2025
FIRST_YEAR = 2006

# Earlier records use zero placeholders for absent species, which cannot confirm a true absence.
ABSENCE_FROM_YEAR = 2018

# A survey has up to six transects of 30 m; a diver may stop counting a dense species after 5 m.
MAX_TRANSECTS = 6
FULL_TRANSECT_M = 30.0
MIN_DISTANCE_M = 5.0

# Species codes that need special handling. Canopy kelps have one row per plant and are measured in stipes.
GIANT_KELP = "Giant Kelp"
CANOPY_KELPS = (GIANT_KELP, "Feather Boa Kelp")
UNIDENTIFIED_KELP = "No Blade Kelp"
URCHIN = "Urchin"

# Maps size-class codes to their species.
SIZE_BINS = {
    "Southern Sea Palm (<30)": "Southern Sea Palm",
    "Southern Sea Palm (>30)": "Southern Sea Palm",
}

# Southern boundary latitudes of California's reporting regions: the Golden Gate and Point Conception.
CALIFORNIA = "CA"
CA_REGION_LIMITS = {"Northern": 37.83, "Central": 34.45}
CA_LAST_REGION = "Southern"
