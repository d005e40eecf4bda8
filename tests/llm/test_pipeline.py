"""The corpus pipeline: what each stage does to a small corpus with odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillcast.llm import jobs

# Columns of users whose names the stages use for their own values.
CLASHING = {"n_words": -1, "kept": -2, "size": -3, "target": -4, "taken": -5, "n_removed_lines": -6, "component_id": -7, "_gone": -8}


def sentence(draw: random.Random, words: int) -> str:
    """Invented words, made up for the test."""
    return " ".join("".join(draw.choices("abdegiklmnorst", k=draw.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    draw = random.Random(21)
    notice = sentence(draw, 15)
    rows = [(i, f"{sentence(draw, 40)}\n{notice}\n{sentence(draw, 30)}", f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, rows[i][1].replace(notice, sentence(draw, 2)), "s0") for i in range(5)]
    rows += [(200, None, None), (201, "", "s1"), (202, "too short", "s1"), (203, "same words again " * 40, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    path = str(tmp_path_factory.mktemp("corpus"))
    table.withColumns({name: F.lit(v) for name, v in CLASHING.items()}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_whole_rows_and_clean_up(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given, seen = docs, {}
    for name, function in corpus_pipeline.STAGES:
        out = function(spark, docs, folder)
        if name != "token ids":
            assert out.columns == given.columns
        tables = list(corpus_pipeline._last_tables)
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = docs.collect()
        assert all(r[c] == v for r in seen[name] for c, v in CLASHING.items())
        assert all(os.path.isdir(t) for t in tables)
        if name == "line dedup":
            repeated = tables
    assert repeated and not any(os.path.isdir(t) for t in repeated)

    original = {r["doc_id"]: r["text"] for r in given.collect()}
    assert {r["doc_id"] for r in seen["quality rules"]} == {*range(60), *range(100, 105)}
    lines = {r["doc_id"]: r for r in seen["line dedup"]}
    # The notice stays in the first document only; copies lose the lines that they share with it.
    assert lines[0]["text"] == original[0]
    for i in range(1, 60):
        first, _, last = original[i].split("\n")
        assert lines[i]["text"] == f"{first}\n{last}" and lines[i]["n_chars"] == len(lines[i]["text"])
    left = {r["doc_id"] for r in seen["near duplicates"]}
    assert {*range(60)} <= left
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    for r in seen["token ids"]:
        assert r["token_ids"] == known.encode(r["text"], add_special_tokens=False).ids
    assert {r["doc_id"] for r in seen["token ids"]} <= left


def test_pipeline_of_no_documents(spark, folder, scratch):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
