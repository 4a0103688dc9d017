"""Column expressions shared by the operators and jobs."""

from careweave.functions.codes import (
    clean_code,
    is_valid_inpatient_procedure,
    is_valid_outpatient_procedure,
    is_well_formed_code,
)
from careweave.functions.dates import (
    financial_year,
    financial_year_of_date,
    deprivation_version,
)
from careweave.functions.classify import (
    admission_group,
    is_emergency_admission,
    is_finished_episode,
    is_spell_end_candidate,
    maternity_episode_type,
)

__all__ = [
    "clean_code",
    "is_valid_inpatient_procedure",
    "is_valid_outpatient_procedure",
    "is_well_formed_code",
    "financial_year",
    "financial_year_of_date",
    "deprivation_version",
    "admission_group",
    "is_emergency_admission",
    "is_finished_episode",
    "is_spell_end_candidate",
    "maternity_episode_type",
]
