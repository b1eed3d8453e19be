"""Data quality test definitions for each model."""

from kelpline.operators.expectations import WARN, never, not_null, unique_key, unique

KELP_TESTS = {
    "stage_history": [
        *not_null(
            "site_name",
            "latitude",
            "longitude",
            "survey_year",
            "survey_date",
            "transect_number",
        ),
        *not_null(
            "species_common_name", "amount", "is_presence_record", "is_subsampled"
        ),
        # Warn only: some legacy zero-count placeholders have no distance, but no density calculation uses them.
        *not_null("distance_surveyed_m", severity=WARN),
    ],
    "kelp_transect_density": [
        *not_null("site_name", "survey_year", "survey_date", "transect_number"),
        *not_null(
            "plant_count", "total_stipes", "distance_surveyed_m", "is_subsampled"
        ),
    ],
    "site_history": [
        *not_null(
            "site_name",
            "latitude",
            "longitude",
            "first_survey_year",
            "last_survey_year",
            "years_surveyed",
        ),
        unique("site_name"),
    ],
    "kelp_absences": not_null(
        "site_name",
        "survey_year",
        "survey_date",
        "transect_number",
        "is_absence_record",
    ),
    "giant_kelp_mart": not_null(
        "site_name",
        "latitude",
        "longitude",
        "survey_year",
        "transects_surveyed",
        "is_absence_record",
    ),
}

# The 0.0001 tolerance accounts for rounding of the indices.
BIODIVERSITY_TESTS = [
    never("site_name_not_null", "site_name IS NULL"),
    never("latitude_not_null", "latitude IS NULL"),
    never("longitude_not_null", "longitude IS NULL"),
    unique_key("one_row_per_site", "state", "site_name"),
    never("evenness_range", "pielou_evenness NOT BETWEEN 0 AND 1.0001"),
    never(
        "shannon_ceiling", "shannon_index > ln(greatest(species_richness, 1)) + 0.0001"
    ),
    never("richness_usual", "species_richness NOT BETWEEN 4 AND 13", severity=WARN),
]
