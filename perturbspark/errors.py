"""User-facing exceptions for problems with a job's input or configuration."""


class PerturbSparkError(Exception):
    """Base class for all perturbspark exceptions."""


class MissingInputError(PerturbSparkError, FileNotFoundError):
    """Raised when a table, model or bundle is not found at the configured path."""


class InvalidInputError(PerturbSparkError, ValueError):
    """Raised when an input exists but is not valid for the job."""


class OutputExistsError(PerturbSparkError, FileExistsError):
    """Raised when writing a job's output would overwrite existing data."""


class SettingsError(PerturbSparkError, ValueError):
    """Raised when a parameter or Spark setting is missing or out of range."""


class IncompleteIngestError(PerturbSparkError):
    """Raised when the merged table is requested before all plates have been ingested."""

    def __init__(self, missing: list[int]):
        super().__init__(
            f"plates {missing} are not finished; run the ingest again to retry them"
        )
        self.missing = missing
