"""Tests that task code can be deserialized on executors without the library installed."""

import subprocess
import sys

from pyspark import cloudpickle

from perturbspark.llm import (
    embedding_dedup,
    packing,
    quality_classifier,
    shingles,
    signals,
    tokens,
    toxicity,
)


def test_task_dependencies_unpickle_without_library_installed(tmp_path):
    task_dependencies = [
        embedding_dedup.EmbeddingSettings(),
        embedding_dedup.SmallWorldGraph,
        packing.PackSettings(),
        packing.fill_windows,
        quality_classifier.QualityModel,
        shingles.CirculantMinHash,
        signals.count_shapes,
        tokens.TextEncoder,
        toxicity.ToxicityModel,
    ]
    script = "import pickle, sys; sys.modules['perturbspark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_dependencies),
        cwd=tmp_path,
        check=True,
    )
