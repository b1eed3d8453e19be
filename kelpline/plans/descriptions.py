"""Data dictionary: the grain, column descriptions and upstream tables of the sources and the ten models."""

from kelpline.sources.catalog import TableDescription
from kelpline.sources.raw import WEST_COAST
from kelpline.sources.schemas import OBSERVATION_COLUMNS

# Default column descriptions, which individual tables can override.
_COLUMN_DESCRIPTIONS = {
    "site": "Name of the dive site, as typed.",
    "site_name": "Name of the dive site, as typed; spellings that differ are different sites.",
    "state": "State of the source table: CA, OR or WA.",
    "latitude": "Latitude recorded on the sheet, in decimal degrees north.",
    "longitude": "Longitude recorded on the sheet, in decimal degrees east, so negative on this coast.",
    "year": "Survey year that is reported.",
    "survey_year": "Year of the survey as typed, which may differ from the year of its date.",
    "survey_date": "Day of the survey; null if what was typed is not a real day in year-month-day form.",
    "depth_ft": "Depth of the transect, in feet.",
    "transect": "Number of the transect within its survey, meant to be 1 to 6.",
    "transect_number": "Number of the transect within its survey, meant to be 1 to 6.",
    "classcode": "Common name of the species as typed, including any size bin.",
    "species": "The typed species name, untrimmed, with the size bins of a species merged.",
    "species_common_name": "The typed species name without outer white space.",
    "amount": "Number of plants counted; 1 for canopy kelps, which have a row per plant.",
    "amount_raw": "Number of plants counted over the distance searched.",
    "stipes": "Number of stems of a canopy kelp plant; null for other species.",
    "stipe_count": "Number of stems of a canopy kelp plant; null for other species.",
    "stipes_raw": "Number of stems counted on a canopy kelp plant; null for other species.",
    "distance": "Length of line searched for this species, in metres; 30 is the full transect.",
    "distance_surveyed_m": "Length of line searched for this species, in metres; 30 is the full transect.",
    "amount_extrapolated": "Plants per 30 m; null without a count or with no distance.",
    "stipes_extrapolated": "Stems per 30 m; null without a count or with no distance.",
    "is_presence_record": "Whether the amount is exactly 1, which for a canopy kelp is one plant.",
    "is_subsampled": "Whether less than the full 30 m was searched.",
    "is_canopy_kelp": "Whether the species is measured in stems: Giant Kelp or Feather Boa Kelp.",
    "is_no_blade_kelp": "Whether the plant could not be identified, so that it counts for no species.",
    "normalized_amount": "Sum over the site's rows of stems (canopy kelps) or plants (others) per 30 m.",
    "shannon_index": "Shannon diversity of the species' shares, in nats, to 4 decimals; 0 for under two species.",
    "species_richness": "Number of named species with a positive abundance.",
    "pielou_evenness": "Shannon index divided by its ceiling, the logarithm of the richness; 0 for under two species.",
    "hill_1d": "Number of equally common species that would give the same Shannon index.",
    "ca_region": "Northern, Central or Southern California by mean latitude; null in other states.",
    "first_survey_year": "Earliest year with a row for the site.",
    "last_survey_year": "Latest year with a row for the site.",
    "years_surveyed": "Number of different years with a row for the site.",
    "plant_count": "Number of Giant Kelp plants (holdfasts).",
    "total_stipes": "Number of stems of all those plants; null if none was counted.",
    "stipes_per_meter": "Stems per metre searched, to 4 decimals.",
    "stipes_per_30m_extrapolated": "Stems that a full 30 m transect would hold at that density, to 1 decimal.",
    "is_absence_record": "Whether the row stands for transects on which no Giant Kelp was recorded.",
    "transects_surveyed": "Number of different transect numbers behind the row; a second visit adds none.",
    "transects_subsampled": "How many of those transect numbers were searched over less than 30 m.",
    "total_stipes_site": "Number of Giant Kelp stems counted.",
    "avg_stipes_per_meter": "Mean of the transects' stems per metre, to 4 decimals.",
    "total_stipes_extrapolated": "Sum of the transects' stems per 30 m, to 1 decimal.",
    "total_plants_site": "Number of Giant Kelp plants counted.",
    "avg_plants_per_transect": "Mean number of plants on the transects that have kelp, to 1 decimal.",
    "any_transects_subsampled": "Whether any of the transects was searched over less than 30 m.",
    "earliest_survey_date": "First day on which one of the transects was surveyed.",
    "latest_survey_date": "Last day on which one of the transects was surveyed.",
}

_MEAN_POSITION_DESCRIPTIONS = {
    "latitude": "Mean latitude of the site's rows, in decimal degrees north.",
    "longitude": "Mean longitude of the site's rows, in decimal degrees east.",
}
_TRANSECT_COLUMNS = (
    "site_name latitude longitude survey_year survey_date transect_number depth_ft plant_count total_stipes "
    "distance_surveyed_m is_subsampled stipes_per_meter stipes_per_30m_extrapolated"
)


def _build_description(
    rows: str, reads: str, columns: str, **overrides: str
) -> TableDescription:
    return TableDescription(
        rows,
        {
            name: overrides.get(name, _COLUMN_DESCRIPTIONS[name])
            for name in columns.split()
        },
        reads.split(),
    )


SOURCES = {
    table.name: _build_description(
        f"One observation of algae on a transect in {state}, as typed in from the divers' sheets.",
        reads="",
        columns=" ".join(OBSERVATION_COLUMNS),
        survey_date="Day of the survey as typed, meant to be yyyy-MM-dd.",
    )
    for state, table in WEST_COAST.items()
}

MODELS = {
    "stage_history": _build_description(
        "One California observation of any year, typed and flagged.",
        reads="algae_ca",
        columns="site_name latitude longitude survey_year survey_date depth_ft transect_number species_common_name "
        "amount stipe_count distance_surveyed_m is_presence_record is_subsampled",
    ),
    "stage_west_coast": _build_description(
        "One observation of the reported year in any state, with its counts scaled to a full transect.",
        reads=" ".join(SOURCES),
        columns="site_name year classcode species amount_raw stipes_raw distance amount_extrapolated "
        "stipes_extrapolated latitude longitude state is_canopy_kelp is_no_blade_kelp",
    ),
    "normalized_abundance": _build_description(
        "One species with a positive abundance at one site in the reported year.",
        reads="stage_west_coast",
        columns="site_name year state species normalized_amount",
    ),
    "shannon_diversity": _build_description(
        "One site at which some species has an abundance in the reported year.",
        reads="normalized_abundance",
        columns="site_name year state shannon_index species_richness",
    ),
    "west_coast_sites": _build_description(
        "One site surveyed in the reported year, whatever was found there.",
        reads="stage_west_coast",
        columns="site_name state latitude longitude",
        **_MEAN_POSITION_DESCRIPTIONS,
    ),
    "site_history": _build_description(
        "One California site over all years, its position rounded to 6 decimals.",
        reads="stage_history",
        columns="site_name latitude longitude first_survey_year last_survey_year years_surveyed",
        **_MEAN_POSITION_DESCRIPTIONS,
    ),
    "kelp_transect_density": _build_description(
        "One California transect with Giant Kelp; differing positions or depths split it into several rows.",
        reads="stage_history",
        columns=_TRANSECT_COLUMNS,
        distance_surveyed_m="Greatest length of line searched for these plants, in metres.",
    ),
    "kelp_absences": _build_description(
        "One California transect since zero placeholders ended that has no Giant Kelp; its measures are zero.",
        reads="stage_history kelp_transect_density",
        columns=f"{_TRANSECT_COLUMNS} is_absence_record",
        distance_surveyed_m="Not a distance here: it repeats the depth, in feet.",
    ),
    "biodiversity_mart": _build_description(
        "One site surveyed in the reported year, with its algae diversity and region.",
        reads="west_coast_sites shannon_diversity",
        columns="site_name year state latitude longitude shannon_index species_richness pielou_evenness hill_1d "
        "ca_region",
        **_MEAN_POSITION_DESCRIPTIONS,
    ),
    "giant_kelp_mart": _build_description(
        "The transects with Giant Kelp, or those without, of one California site in one year.",
        reads="kelp_transect_density kelp_absences site_history",
        columns="site_name latitude longitude survey_year transects_surveyed transects_subsampled total_stipes_site "
        "avg_stipes_per_meter total_stipes_extrapolated total_plants_site avg_plants_per_transect "
        "any_transects_subsampled earliest_survey_date latest_survey_date is_absence_record",
        **_MEAN_POSITION_DESCRIPTIONS,
    ),
}
