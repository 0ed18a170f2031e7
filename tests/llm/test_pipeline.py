"""Tests for the corpus pipeline and built-in reports on a small synthetic dataset."""

import hashlib
import zlib
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from kithstar.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_folder,
    perturb_text,
    generate_text,
    table,
)
from tests.support import assert_same_rows, collect_by_key, rows

RANDOM = Random(0)
ITEM = generate_text(RANDOM, 30)
CLEAN = {
    doc_id: generate_text(RANDOM, 20_000 if doc_id == 0 else 200)
    for doc_id in range(30)
}
PII_TEXT = (
    f"{generate_text(RANDOM, 20)} made.up@example.org {generate_text(RANDOM, 20)}"
)
MASKED_TEXT = PII_TEXT.replace("made.up@example.org", "[EMAIL]")
NULL_ID_TEXT = generate_text(RANDOM, 50)
DROPPED = {
    "language_id": [(40, None), (41, ""), (42, "12 34 !!"), (43, "Совсем другой язык")],
    "near_duplicates": [
        (50, CLEAN[1].upper()),
        (51, perturb_text(RANDOM, CLEAN[2], 1)),
        (3, CLEAN[3]),
        (None, CLEAN[4]),
    ],
    "decontamination": [(60, f"{generate_text(RANDOM, 90)} {ITEM}")],
    "personal_data": [],
}
RETAINED_DOCS = [*CLEAN.items(), (70, PII_TEXT), (None, NULL_ID_TEXT)]
DOCS = [*RETAINED_DOCS, *(row for dropped in DROPPED.values() for row in dropped)]


def documents(spark, docs):
    labelled_docs = [
        (doc_id, text, None if doc_id in (5, 43) else "aa") for doc_id, text in docs
    ]
    return table(spark, labelled_docs, "doc_id text lang").withColumn(
        "n_chars", length("text").cast("long")
    )


def write_folder(spark, folder, docs) -> str:
    documents(spark, docs).write.parquet(f"{folder}/documents.parquet")
    table(spark, [(7, ITEM)], "item_id text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    table(spark, [(1, "0"), (2, "1")], "doc_id toxic").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("corpus"), DOCS)


def test_each_stage_drops_expected_rows_and_preserves_schema(
    spark, data_dir, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs_df, folder: stage_inputs.append(
            (docs_df.toArrow(), docs_df.inputFiles())
        ) or stage(session, docs_df, folder)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = rows(corpus_pipeline.run(spark, data_dir))
    remaining = list(DOCS)
    for dropped, (stage_output, files) in zip(
        DROPPED.values(), stage_inputs[1:], strict=True
    ):
        for row in dropped:
            remaining.remove(row)
        assert stage_output.schema == stage_inputs[0][0].schema
        assert files and not any(Path(urlparse(file).path).exists() for file in files)
        assert_same_rows(
            rows(stage_output.select(["doc_id", "score", "masked"])),
            [(doc_id, "extra", "extra") for doc_id, _ in remaining],
        )
    expected_docs = [
        (doc_id, MASKED_TEXT if text == PII_TEXT else text)
        for doc_id, text in RETAINED_DOCS
    ]
    assert_same_rows(
        rows(stage_inputs[-1][0].select(["doc_id", "text", "n_chars"])),
        [(*row, len(row[1])) for row in expected_docs],
    )
    encoded = (
        queries.load_multilingual_tokenizer()
        .encode([text for _, text in expected_docs])
        .to_pylist()
    )
    assert_same_rows(
        result,
        [
            (doc_id, token_ids, len(token_ids), True)
            for (doc_id, _), token_ids in zip(expected_docs, encoded, strict=True)
        ],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_folder(spark, tmp_path, []))) == []


def test_bpe_round_trip_hashes_token_ids_and_decoded_bytes(spark, data_dir):
    (token_ids,) = queries.load_multilingual_tokenizer().encode([PII_TEXT]).to_pylist()
    digests = [
        hashlib.sha256(data).hexdigest()
        for data in (np.array(token_ids, "<u4"), PII_TEXT.encode(), b"")
    ]
    actual = collect_by_key(
        queries.bpe_round_trip(spark, data_dir).filter("doc_id IN (40, 70)")
    )
    assert actual == {
        70: (len(token_ids), *digests[:2]),
        40: (0, digests[2], digests[2]),
    }


def test_benchmark_leaks_reports_matching_item_id(spark, data_dir):
    assert rows(queries.benchmark_leaks(spark, data_dir).filter("contaminated")) == [
        (60, True, 1, 1.0, "7")
    ]


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [(queries.document_languages, 1, 3), (queries.toxicity_scores, 0, 5)],
)
def test_holdout_split_uses_crc32_of_doc_id(spark, data_dir, query, fold, folds):
    expected = [
        (doc_id, doc_id is not None and zlib.crc32(b"%d" % doc_id) % folds == fold)
        for doc_id, _ in DOCS
    ]
    assert_same_rows(
        rows(query(spark, data_dir).select("doc_id", "held_out")), expected
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", [0, 1, 2, 7]),
        ("near_duplicates", [4]),
        ("decontamination", []),
        ("personal_data", []),
        ("byte_bpe", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, data_dir, name, gone):
    docs = [*EDGE_CASE_ROWS, (0, CLEAN[0])]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, docs), data_dir
    )
    expected = [row for index, row in enumerate(docs) if index not in gone]
    if name == "byte_bpe":
        assert_same_rows(
            rows(result_df.select("doc_id", "round_trips")),
            [(doc_id, True) for doc_id, _ in expected],
        )
    else:
        assert result_df.dtypes == documents(spark, docs).dtypes
        assert_same_rows(rows(result_df.select("doc_id", "text")), expected)


def test_reports_detect_near_duplicates_and_repeated_passages(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(50))
    folder = write_data_folder(
        tmp_path,
        documents=(
            "doc_id text",
            [(1, text), (2, f"{text} more"), (3, None), (4, "too few")],
        ),
    )
    components_df = queries.jaccard_components(spark, folder).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert collect_by_key(components_df) == {
        1: (46, 1),
        2: (47, 1),
        3: (0, 3),
        4: (1, 4),
    }
    expected = {1: (text, 0), 2: (" more", len(text)), 3: ("", 0), 4: ("too few", 0)}
    assert collect_by_key(queries.repeated_passages(spark, folder)) == {
        doc_id: (
            len(retained_text) + removed_bytes,
            removed_bytes,
            min(removed_bytes, 1),
            hashlib.sha256(retained_text.encode()).hexdigest(),
        )
        for doc_id, (retained_text, removed_bytes) in expected.items()
    }
