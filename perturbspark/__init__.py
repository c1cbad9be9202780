"""Drug-response expression analytics on Apache Spark.

Ingests raw differential-expression shards, fits a factor model, and prioritises and validates drug candidates.
Jobs are defined in `perturbspark.plans` and built from `operators`, `stats` and `functions`.
"""

from perturbspark.plans.study import Study
from perturbspark.session import build_session
from perturbspark.settings import FitSettings, StudySettings
from perturbspark.sources.inputs import Inputs

__all__ = ["FitSettings", "Inputs", "Study", "StudySettings", "build_session"]
