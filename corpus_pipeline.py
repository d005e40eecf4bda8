"""Training-data pipeline over a ``documents`` table.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame that is written as Parquet and read again as the next
stage's ``docs``. All but the last return the columns of ``documents``.

Null and empty texts are documents without words, which the first stage rejects;
later stages leave them as they are. An empty table gives an empty result.
Columns that a stage doesn't use pass through it unchanged, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bpe, mixing, near_duplicates, quality_rules, repeated_lines
from tillcast.llm.jobs import VOCABULARY
from tillcast.llm.storage import read_table, recorded_tables, remove_tables, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

USED = ("doc_id", "text", "source")
OTHERS = "_other_columns"

# Intermediate tables of the stage that ran last.
_last_tables: list[str] = []


def stage(function: Stage) -> Stage:
    """A stage that first removes the intermediate tables of the one before.

    By then that one's output is written, so nothing reads them any more.
    """

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        remove_tables(spark, _last_tables)
        with recorded_tables() as tables:
            result = function(spark, docs, data_dir)
        _last_tables.extend(tables)
        return result

    return run_stage


def used_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but those in ``USED`` put away in one, where names can't clash."""
    others = [c for c in docs.columns if c not in USED]
    return docs.select(*[c for c in docs.columns if c in USED], *([F.struct(*others).alias(OTHERS)] if others else []))


def all_columns(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` in their order, taken out again."""
    return docs.select(*[c if c in USED else F.col(OTHERS)[c].alias(c) for c in like.columns])


@stage
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the base rules or the learned rules reject."""
    judged = quality_rules.judged_documents(used_columns(docs), read_table(spark, data_dir, "labels"))
    return all_columns(judged.where("kept"), docs)


@stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier line of the corpus, and bring ``n_chars`` in line with the text."""
    left = all_columns(repeated_lines.without_repeated_lines(used_columns(docs)), docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


@stage
def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs.select("doc_id", "text"), words=5)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


@stage
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use documents as often as the target weights of their sources ask for."""
    return all_columns(mixing.mixed_documents(used_columns(docs)), docs)


@stage
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as ``token_ids``, ready for training; a column of that name is replaced."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return bpe.with_token_ids(docs, definition)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` of ``data_dir``, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stored(function(spark, docs, data_dir), name.replace(" ", "-"))
    remove_tables(spark, _last_tables)
    return docs
