"""End-to-end tests for the pipeline from raw documents to packed sequences. The abusive words are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.texts import make_spam, make_prose

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLEAN = range(200)
TOXIC = range(200, 240)
SPAM = range(240, 300)


def run(spark, data_dir, docs, labels):
    """Write the inputs, run the pipeline and return the output rows of each stage."""
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_stage_consumes_previous_stage_output(spark, table, cluttered, tmp_path):
    texts = {i: make_prose(i, 60 + i) for i in CLEAN} | {
        i: make_prose(i) + " grobnik quirch" for i in TOXIC
    }
    texts |= {i: make_spam(i) for i in SPAM} | {
        300: texts[7],
        301: texts[8] + " More.",
        302: None,
        303: "",
    }
    texts |= {304: make_prose(304, 20_000), None: make_prose(305)}
    rows = [
        (i, text, None, ("web", "web", "books", None)[(i or 0) % 4])
        for i, text in texts.items()
    ]
    labels = [(i, int(i not in SPAM), int(i in TOXIC)) for i in range(0, 300, 2)]
    stages = run(
        spark,
        tmp_path,
        cluttered(table(rows + rows[:1], DOCS_SCHEMA)),
        table(labels, LABELS_SCHEMA),
    )

    non_toxic, high_quality, deduplicated, mixed, _ = (
        Counter(row.doc_id for row in stage) for stage in stages
    )
    assert non_toxic == Counter([0, *texts]) - Counter(TOXIC)
    assert high_quality == non_toxic - Counter([*SPAM, 302, 303])
    assert deduplicated == Counter([*CLEAN, 304, None])
    assert mixed.keys() <= deduplicated.keys() and max(mixed.values()) == 2
    pieces = stages[-1]
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == mixed
    assert sum(len(piece.token_ids) for piece in pieces) == 4 * sum(
        p.doc_tokens for p in pieces if p.start == 0
    )


def test_empty_corpus_produces_empty_stage_outputs(spark, table, tmp_path):
    assert (
        run(spark, tmp_path, table([], DOCS_SCHEMA), table([], LABELS_SCHEMA))
        == [[]] * 5
    )
