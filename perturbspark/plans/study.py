"""Definitions of a study's input tables and derived tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perturbspark.factors.model import FactorModel, load_model
from perturbspark.factors.scaling import aggregate_observed_cells
from perturbspark.operators import (
    cleaning,
    cohorts,
    prioritization,
    samples,
    viability,
    weights,
)
from perturbspark.operators.expression import network_edges
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.operators.literature import drug_memberships
from perturbspark.operators.reshape import small_table
from perturbspark.runtime import materialize, run_concurrently
from perturbspark.settings import DEFAULT_STUDY_SETTINGS, StudySettings
from perturbspark.sources import schemas
from perturbspark.sources.inputs import Inputs
from perturbspark.sources.parquet import read_table

InputSource = Inputs | str


class Study:
    """The tables of one study. Each is built lazily on first access, so a job only requires the inputs it uses."""

    def __init__(
        self,
        spark: SparkSession,
        data: InputSource,
        settings: StudySettings = DEFAULT_STUDY_SETTINGS,
    ):
        self.spark = spark
        self.inputs = data if isinstance(data, Inputs) else Inputs(str(data))
        self.settings = settings

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.inputs.read(self.spark, table_name, schema)

    # Expression atlas

    @cached_property
    def shards(self) -> DataFrame:
        """The raw measurements."""
        return self._read("diff_expression", schemas.SHARD)

    @cached_property
    def wide_shards(self) -> DataFrame:
        """The raw measurements with `plate` left as its 64-bit scan type, so predicate pushdown can skip row groups."""
        return self._read("diff_expression", schemas.WIDE_SHARD)

    @cached_property
    def expression(self) -> DataFrame:
        """The raw measurements without the export timestamp."""
        return self.shards.select(schemas.EXPRESSION.names)

    @cached_property
    def gene_id_map(self) -> DataFrame:
        """The ID-to-symbol mapping for genes reported by ID."""
        return self._read("gene_id_map", schemas.GENE_ID_MAP)

    @cached_property
    def gene_catalogue(self) -> DataFrame:
        """All known gene symbols with their locus group."""
        return self._read("gene_catalogue", schemas.GENE_CATALOGUE)

    @cached_property
    def coding_symbols(self) -> DataFrame:
        """The protein-coding gene symbols. Raises an error if there are none."""
        return cleaning.require_symbols(cleaning.catalogue_symbols(self.gene_catalogue))

    @cached_property
    def blocked_lines(self) -> DataFrame:
        """The normalized names of the cell lines to exclude."""
        return cleaning.get_curated_list(
            self._read("curated_lists", schemas.CURATED_LISTS), "blocked_line"
        )

    @cached_property
    def genes(self) -> DataFrame:
        """The lookup from raw to normalized gene name, limited to genes that pass the cleaning filters."""
        return cleaning.build_gene_lookup(
            self.gene_id_map, self.coding_symbols, self.settings.all_gaps
        )

    def prepare(self, shards: DataFrame) -> DataFrame:
        """Clean a batch or streaming DataFrame of raw rows using this study's lookup tables."""
        return cleaning.prepare(shards, self.genes, self.blocked_lines, self.settings)

    @cached_property
    def tidy(self) -> DataFrame:
        """The cleaned measurements by sample, cell line and gene."""
        if self.inputs.tidy:
            return read_table(self.spark, self.inputs.tidy, schemas.TIDY)
        return self.prepare(self.wide_shards)

    def tidy_of(self, genes: Sequence[str]) -> DataFrame:
        """Return the tidy rows for a small set of genes. Raw names are resolved first to allow predicate pushdown."""
        if self.inputs.tidy:
            return self.tidy.filter(F.col("gene").isin(*genes))
        lookup_rows = self.genes.filter(F.col("gene").isin(*genes)).collect()
        shards = self.wide_shards.filter(
            F.col("gene_name").isin([row.gene_name for row in lookup_rows])
        )
        gene_lookup = small_table(self.spark, lookup_rows, self.genes.schema)
        return cleaning.prepare(shards, gene_lookup, self.blocked_lines, self.settings)

    # Factor model

    @cached_property
    def cells(self) -> DataFrame:
        """The model's training data: one value per sample, cell line and gene."""
        return aggregate_observed_cells(self.tidy)

    @cached_property
    def scores(self) -> DataFrame:
        """The factor scores per sample."""
        return (
            self.model.scores
            if self.inputs.model
            else self._read("factor_scores", schemas.FACTOR_SCORES)
        )

    @cached_property
    def weights(self) -> DataFrame:
        """The factor weights per cell line and gene."""
        return (
            self.model.weights
            if self.inputs.model
            else self._read("factor_weights", schemas.FACTOR_WEIGHTS)
        )

    @cached_property
    def model(self) -> FactorModel:
        """The factor model under analysis."""
        if self.inputs.model:
            return load_model(self.spark, self.inputs.model)
        return FactorModel(self.scores, self.weights)

    @cached_property
    def drug_meta(self) -> DataFrame:
        """The drug metadata, including any mechanism columns present in the source."""
        return self.inputs.read_list(self.spark, "drug_meta")

    def annotate(self, df: DataFrame) -> DataFrame:
        """Add the drug, dose, plate and mechanisms of each row's sample."""
        return samples.fill_unknown(samples.add_sample_annotations(df, self.drug_meta))

    @cached_property
    def drug_mechanisms(self) -> DataFrame:
        """The fine-grained mechanism of action of each modelled drug."""
        return (
            self.annotate(self.scores.select("sample_key").distinct())
            .select("drug", "moa_fine")
            .distinct()
        )

    @cached_property
    def consensus(self) -> DataFrame:
        """The weights averaged over cell lines."""
        mean_weights = weights.compute_mean_weights(
            self.weights, self.settings.anchor_line or None, self.settings.all_genes
        )
        return weights.get_consensus_weights(mean_weights)

    @cached_property
    def edges(self) -> DataFrame:
        """The signed edges from regulators and pathways to their target genes."""
        return self._read("regulon_edges", schemas.REGULON_EDGES)

    def activity(self, edges: DataFrame) -> DataFrame:
        """Score the activity of each regulator in `edges` on every factor."""
        return weights.score_factor_activity(
            self.consensus, edges, min_targets=self.settings.min_targets
        )

    # Candidate drugs

    @cached_property
    def extremes(self) -> DataFrame:
        """The highest- and lowest-scoring drugs for each factor."""
        return materialize(
            samples.select_extreme_drugs(self.scores, self.settings.n_extreme)
        )

    @cached_property
    def program_pairs(self) -> DataFrame:
        """The factors in which each of the program's regulators is active."""
        edges = network_edges(self.edges, "tf").filter(
            F.col("regulator").isin(*self.settings.regulators)
        )
        return prioritization.get_active_pairs(
            self.activity(edges), self.settings.alpha
        )

    @cached_property
    def program_measurements(self) -> DataFrame:
        """The measured expression of the program's regulators, read from the `program_lfc` table if configured."""
        regulators = self.settings.regulators
        if "program_lfc" in self.inputs.tables:
            return prioritization.get_measurements_by_drug_key(
                self._read("program_lfc", schemas.PROGRAM_LFC), regulators
            )
        return prioritization.get_measurements_by_drug_key(self.tidy_of(regulators))

    @cached_property
    def evidence(self) -> prioritization.CandidateEvidence:
        """The three input tables for prioritization, each materialized once."""
        return prioritization.CandidateEvidence(
            *run_concurrently(
                self.spark,
                lambda: materialize(self.program_measurements),
                lambda: materialize(self.program_pairs),
                lambda: self.extremes,
            )
        )

    @cached_property
    def contrasts(self) -> DataFrame:
        """Each active regulator's expression contrast between its factor's highest- and lowest-scoring drugs."""
        return prioritization.compute_regulator_contrasts(self.evidence)

    @cached_property
    def nominations(self) -> DataFrame:
        """One row per nomination of a drug by a factor-regulator pair."""
        return prioritization.nominate_candidates(
            self.contrasts, self.extremes, self.settings.alpha
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """The nominated drugs with their hit counts."""
        return materialize(prioritization.count_hits(self.nominations))

    @cached_property
    def candidate_samples(self) -> DataFrame:
        """The samples of the nominated drugs, with their mechanisms."""
        annotated_df = self.annotate(self.scores.select("sample_key").distinct())
        return prioritization.get_candidate_samples(annotated_df, self.candidates)

    @cached_property
    def known_modulators(self) -> DataFrame:
        """The drugs reported in the literature to inhibit the program."""
        return cleaning.get_curated_list(
            self._read("curated_lists", schemas.CURATED_LISTS), "known_modulator"
        )

    @cached_property
    def drug_memberships(self) -> DataFrame:
        """Each drug's membership in the measured, nominated and known-modulator sets."""
        measured_df = self.evidence.measurements.select("drug")
        nominated_df = self.nominations.select("drug")
        return drug_memberships(measured_df, nominated_df, self.known_modulators)

    # Validation screens

    @cached_property
    def cell_models(self) -> DataFrame:
        """The screened cell lines with their diseases."""
        return self._read("cell_models", schemas.CELL_MODELS)

    @cached_property
    def compounds(self) -> DataFrame:
        """The screen's compound list."""
        return self.inputs.read_list(self.spark, "compounds")

    @cached_property
    def dependency_matrix(self) -> DataFrame:
        """The gene dependency probabilities per cell line, one column per gene."""
        return self.inputs.read_matrix(self.spark, "gene_dependency", "model_id")

    @cached_property
    def viability_matrix(self) -> DataFrame:
        """The change in viability per compound, one column per cell line."""
        return self.inputs.read_matrix(self.spark, "viability_matrix", "compound_id")

    def screen_cells(self, compound_lookup: DataFrame) -> DataFrame:
        """Return distinct screen values for the given compounds, from `viability_screen` if configured, else the matrix."""
        if "viability_screen" in self.inputs.tables:
            screen_df = self._read("viability_screen", schemas.SCREEN_CELLS).dropna()
            return screen_df.join(
                broadcast_if_small(compound_lookup), "compound_id"
            ).distinct()
        return viability.screen_cells(self.viability_matrix, compound_lookup)

    @cached_property
    def cohorts(self) -> DataFrame:
        """The cell lines, classified as dependent on or independent of the program."""
        settings = self.settings
        matrix = self.dependency_matrix
        gene_cols = matrix.drop("model_id").columns
        regulator_cols = cohorts.find_regulator_columns(
            gene_cols, settings.regulators, settings.first_match_regulators
        )
        return cohorts.dependency_cohorts(
            matrix, self.cell_models, regulator_cols, settings.dependency_threshold
        )

    @cached_property
    def testable_lines(self) -> DataFrame:
        """The cell lines for diseases where both cohorts meet the minimum size."""
        return materialize(
            cohorts.testable_lines(
                self.cohorts, self.cell_models, self.settings.min_cohort
            )
        )

    def responses(self, drugs: DataFrame | None = None) -> DataFrame:
        """Return screen values for the testable cell lines, optionally filtered by a single-column DataFrame of drugs."""
        compound_lookup = viability.map_compounds_to_drugs(self.compounds, drugs)
        screen_df, lines = run_concurrently(
            self.spark,
            lambda: self.screen_cells(compound_lookup),
            lambda: self.testable_lines,
        )
        return materialize(viability.responses(screen_df, lines))

    @cached_property
    def candidate_responses(self) -> DataFrame:
        """The viability responses to the nominated drugs."""
        nominations, _ = run_concurrently(
            self.spark, lambda: self.nominations, lambda: self.testable_lines
        )
        return self.responses(nominations.select("drug"))
