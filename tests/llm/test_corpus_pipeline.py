"""End-to-end pipeline tests on the sample corpus with injected synthetic documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cabtally.sources.scratch import materialize
from tests.llm.corpus import with_clashing_columns

COPY, LEAK, PERSON, JUNK, BLANK = range(10**6, 10**6 + 5)


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Return the pipeline input and each stage's output, keyed by stage name."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    labelled = sample.to_pandas().merge(
        pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    )
    clean_docs = labelled[
        (labelled.quality == 1) & ~labelled.text.str.contains("[0-9]")
    ]
    clean_texts = clean_docs[clean_docs.n_chars.between(2000, 4000)].text.tolist()
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()

    def reverse_words(text):
        return " ".join(reversed(text.split(" ")))

    injected_rows = [
        (COPY, clean_texts[0]),
        (LEAK, f"{reverse_words(clean_texts[1])} {benchmark_text}"),
        (PERSON, f"{reverse_words(clean_texts[2])} jo@example.com"),
        (PERSON, f"{reverse_words(clean_texts[2])} jo@example.com"),
        (JUNK, clean_texts[3].upper().replace(" ", "!! ")),
        (BLANK, None),
    ]
    injected_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_rows],
        sample.schema,
    )
    docs = with_clashing_columns(
        spark.createDataFrame(pa.concat_tables([sample, injected_table]))
    )
    results = {"input": docs.toPandas()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
        results[name] = docs.toPandas()
    return results


@pytest.mark.parametrize(
    "before, stage, planted",
    [
        ("input", "quality", JUNK),
        ("quality", "near_duplicates", COPY),
        ("near_duplicates", "decontamination", LEAK),
    ],
)
def test_each_filter_drops_injected_doc_and_retains_most_docs(
    stages, before, stage, planted
):
    input_ids = set(stages[before].doc_id)
    output_ids = set(stages[stage].doc_id)

    assert planted in input_ids - output_ids
    assert output_ids <= input_ids and len(output_ids) > 0.8 * len(input_ids)
    assert list(stages[stage].columns) == list(stages["input"].columns)


def test_masking_changes_only_texts_with_personal_data(stages):
    before, after = (
        stages[x].set_index("doc_id").sort_index() for x in list(stages)[3:5]
    )
    changed = before.text.fillna("") != after.text.fillna("")

    assert after.text[PERSON].endswith(" [EMAIL]")
    assert after.text[changed].str.contains(r"\[[A-Z_]+\]").all()
    assert not after.text.str.contains("@", na=False).any()
    assert after.n_chars[changed].tolist() == after.text[changed].str.len().tolist()


def test_mixing_upsamples_to_word_budget(stages):
    input_words, output_words = (
        stages[x].text.str.split().str.len().sum() for x in ("personal_data", "mixing")
    )

    assert output_words == pytest.approx(1.5 * input_words, rel=0.02)
    assert stages["mixing"].doc_id.value_counts().max() == 2


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, 0)
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
