"""Configuration for the daily export: report kinds, output names and history range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class ReportKind:
    """A kind of exported report: how it is requested, identified and published."""

    name: str
    title_marker: str
    report_name: str
    dataset: str
    file_format: str

    @property
    def object_name(self) -> str:
        """The fixed object name that downstream consumers use to read the published dataset."""
        return f"{self.dataset}.{self.file_format}"


# The portal's report titles and names, and the dataset names that downstream consumers expect.
CLAIMS = ReportKind(
    "claims", "Scale_data_report", "Scale_data_report", "full_data_claims", "parquet"
)
DENIALS = ReportKind("denials", "Denials", "Denials Report", "denials_report", "csv")
SUBMISSIONS = ReportKind(
    "submissions",
    "Submission",
    "Submission Date_Custom",
    "claim_submission_date",
    "csv",
)

# Ordered by routing precedence: a title that contains two markers is assigned to the earlier kind.
DEFAULT_KINDS = (CLAIMS, DENIALS, SUBMISSIONS)

# The expected columns of each report. Individual files may have extra or missing columns.
CLAIM_COLUMNS = (
    "claim_id",
    "patient_id",
    "claim_created_date",
    "date_of_service",
    "procedure_code",
    "status",
    "total_charge",
    "note",
    "payer",
)
DENIAL_DETAILS = (
    "procedure_codes",
    "claim_id",
    "patient_id",
    "denial_day",
    "date_of_service",
    "total_charge",
    "denial_level",
)
DENIAL_COLUMNS = ("denial_type", *DENIAL_DETAILS, "reason")
SUBMISSION_COLUMNS = (
    "claim_id",
    "claim_created_date",
    "submission_date",
    "batch_no",
    "electronic",
)
USUAL_COLUMNS = frozenset((*CLAIM_COLUMNS, *DENIAL_COLUMNS, *SUBMISSION_COLUMNS))

# The earliest exported date, the number of files in a complete run, and the browser's suffix for partial downloads.
HISTORY_START = date(2023, 1, 1)
EXPECTED_FILES = 8
PARTIAL_SUFFIX = ".crdownload"

# A run is one site's daily export. File names are unique within a run.
RUN_KEY = ("site_id", "run_date")
FILE_KEY = (*RUN_KEY, "file_name")
