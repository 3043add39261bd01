"""End-to-end corpus pipeline tests on known cases. The texts and the toxic term are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.builders import documents, words
from tillbook.scratch import materialize
from tillbook.session import create_small_dataframe

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    rng = random.Random(0)
    texts = {doc_id: " ".join(words(rng, 100)) for doc_id in range(200)}
    texts |= {
        doc_id: f"{texts[doc_id]} snarglewump snarglewump" for doc_id in range(100, 200)
    }
    texts |= {1: f"{texts[1]}\nThe footer.", 2: f"{texts[2]}\nThe footer!"}
    texts |= {
        200: texts[3],
        201: f"{texts[4]} one more thing",
        202: None,
        203: "",
        None: "no id",
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 180)]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[5]], labels
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def ids(rows):
    return {row.doc_id for row in rows}


def test_each_filter_removes_only_expected_documents(stages):
    assert ids(stages["toxicity"]) == {*range(100), 200, 201, 202, 203, None}
    assert ids(stages["toxicity"]) - ids(stages["line_dedup"]) == {200}
    assert ids(stages["line_dedup"]) - ids(stages["near_dedup"]) == {201}


def test_line_dedup_keeps_first_footer_and_recomputes_n_chars(stages):
    non_empty_rows = [row for row in stages["line_dedup"] if row.text]
    assert [row.doc_id for row in non_empty_rows if "footer" in row.text] == [1]
    assert all(row.n_chars == len(row.text) for row in non_empty_rows)


def test_mix_matches_source_weights_and_every_row_is_encoded(stages):
    sources = [row.source for row in stages["source_mixing"]]
    proportions = [sources.count(source) / len(sources) for source in ("a", "b", None)]
    assert proportions == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.03)
    assert len(stages["sentencepiece"]) == 2 * len(sources)
    assert all(row.decodes for row in stages["sentencepiece"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
