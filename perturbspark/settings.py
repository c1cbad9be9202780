"""Study configuration: the regulator program to inhibit, thresholds and model size."""

from __future__ import annotations

from dataclasses import dataclass

from perturbspark.errors import SettingsError

EXPECTED_PLATES = tuple(range(1, 15))


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        if getattr(settings, name) < 1:
            raise SettingsError(
                f"{name} must be at least 1, got {getattr(settings, name)}"
            )


@dataclass(frozen=True)
class StudySettings:
    """Analysis targets, thresholds and preprocessing options for a study.

    Attributes:
        plates: The plates that make up a complete atlas.
        regulators: The genes of the regulator program that candidate drugs should downregulate.
        first_match_regulators: Regulators that match only the first dependency column prefixed with
            their name. The others match every such column.
        alpha: The significance level of all tests.
        n_extreme: The number of drugs or genes selected from each of a factor's two tails.
        min_targets: The minimum number of measured targets required to score a regulator.
        dependency_threshold: The probability above which a cell line is classified as dependent on a gene.
        min_cohort: The minimum number of cell lines per cohort in a viability comparison.
        n_neighbours: The number of nearest neighbours returned for each drug.
        plates_per_write: The number of plates written and committed per scan of the shards during ingestion.
        all_gaps: Normalize every run of whitespace in a name, not only the first.
        all_greek: Spell out every Greek letter in a drug's name, not only the six common ones.
        anchor_line: The cell line that defines the consensus gene set; if empty, the first by name.
        all_genes: Compute consensus weights for all genes, not only those of the anchor line.
    """

    plates: tuple[int, ...] = EXPECTED_PLATES
    regulators: tuple[str, ...] = ("KOVR1", "WEXL1", "TULD1", "TULD2", "TULD4")
    first_match_regulators: tuple[str, ...] = ("KOVR1", "WEXL1")
    alpha: float = 0.05
    n_extreme: int = 10
    min_targets: int = 5
    dependency_threshold: float = 0.5
    min_cohort: int = 15
    n_neighbours: int = 10
    plates_per_write: int = 4
    all_gaps: bool = False
    all_greek: bool = False
    anchor_line: str = ""
    all_genes: bool = False

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "n_extreme",
            "min_targets",
            "min_cohort",
            "n_neighbours",
            "plates_per_write",
        )
        if not 0 < self.alpha <= 1:
            raise SettingsError(f"alpha must lie in (0, 1], got {self.alpha}")
        if not self.plates or not self.regulators:
            raise SettingsError("a study needs at least one plate and one regulator")


@dataclass(frozen=True)
class FitSettings:
    """Training parameters for the factor model.

    Attributes:
        n_factors: The number of latent factors. Redundant factors shrink towards zero.
        scale_lines: Scale every cell line to unit variance, so that none dominates.
        seed: The random seed for initialization, which makes the fit reproducible.
        max_iterations: The maximum number of iterations, even if the fit has not converged.
        min_iterations: The number of iterations before checking convergence, to let the priors stabilize.
        tolerance: The fit has converged once no cell line's explained variance ratio changes
            by more than this in one iteration.
        save_every: The checkpoint interval in iterations, so training can resume if the application is killed.
    """

    n_factors: int = 30
    scale_lines: bool = True
    seed: int = 2024
    max_iterations: int = 100
    min_iterations: int = 5
    tolerance: float = 1e-3
    save_every: int = 20

    def __post_init__(self) -> None:
        _require_positive(
            self, "n_factors", "max_iterations", "min_iterations", "save_every"
        )
        if self.seed < 0 or self.tolerance < 0:
            raise SettingsError("seed and tolerance must not be negative")


DEFAULT_STUDY_SETTINGS = StudySettings()
DEFAULT_FIT_SETTINGS = FitSettings()
