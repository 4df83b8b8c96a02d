"""Per-stage and end-to-end tests for the corpus pipeline."""

import os

import pytest

import corpus_pipeline
from tests.llm.support import edited, random_text, random_words
from tests.support import collect_dict, collect_tuples
from waycairn.llm.corpus import read_table
from waycairn.sources.scratch import get_scratch_root, staged

CORPUS_SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string"
CLEAN, JUNK = set(range(60)), set(range(100, 130))
COPY, NEAR_COPY, LEAK, WITH_SECRET = range(200, 204)


@pytest.fixture
def corpus_dir(tables, tmp_path):
    benchmark_item = random_text(30, "item")
    texts = {doc_id: random_text(120, doc_id) for doc_id in CLEAN}
    # The uppercase low-quality text and the password are synthetic test data.
    texts |= {doc_id: "!! ".join(random_words(50, doc_id)).upper() for doc_id in JUNK}
    texts[COPY], texts[NEAR_COPY] = texts[1], " ".join(
        edited(random_words(120, 2), 1, 0)
    )
    texts[LEAK], texts[WITH_SECRET] = (
        f"{random_text(90, 'a')} {benchmark_item}",
        f"{random_text(90, 'b')} password=madeup123",
    )
    rows = [(doc_id, text, None, len(text), "clash") for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK if doc_id % 3]
    tables.of(CORPUS_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tables.of("doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tables.of("item_id long, text string", [(0, benchmark_item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_expected_documents(spark, corpus_dir):
    docs, affected_ids = read_table(spark, corpus_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, staged(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        affected_ids.append(
            {
                row[0]
                for row in set(collect_tuples(input_docs)) - set(collect_tuples(docs))
            }
        )

    assert affected_ids == [JUNK, {COPY, NEAR_COPY}, {LEAK}, {WITH_SECRET}]
    redacted = collect_dict(docs, "doc_id", "text")[WITH_SECRET]
    assert redacted.endswith(" password=[REDACTED]") and collect_dict(
        docs, "doc_id", "n_chars"
    )[WITH_SECRET] == len(redacted)


def test_run_packs_retained_documents_and_cleans_up_intermediate_data(
    spark, corpus_dir
):
    initial_entries = set(os.listdir(get_scratch_root(spark)))
    sequences = corpus_pipeline.run(spark, corpus_dir)
    assert {
        doc_id for (ids,) in collect_tuples(sequences, "doc_ids") for doc_id in ids
    } == CLEAN | {WITH_SECRET}
    assert len(set(os.listdir(get_scratch_root(spark))) - initial_entries) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tables, corpus_dir, name, stage
):
    rows = [
        (None, None),
        (None, "no id"),
        (901, None),
        (902, ""),
        (903, "twice"),
        (903, "twice"),
    ]
    rows.append((904, random_text(30_000, "long")))

    result = stage(spark, tables.of(CORPUS_SCHEMA, rows), corpus_dir)

    if name == "packing":
        assert {
            doc_id for (ids,) in collect_tuples(result, "doc_ids") for doc_id in ids
        } == {901, 902, 903, 904}
    else:
        assert collect_tuples(result, "doc_id", "text") == collect_tuples(
            tables.of(CORPUS_SCHEMA, rows), "doc_id", "text"
        )
    assert stage(spark, tables.of(CORPUS_SCHEMA, []), corpus_dir).isEmpty()
