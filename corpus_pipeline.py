"""Corpus preprocessing pipeline that converts raw documents to token ids in training order.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including extra columns, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import curriculum, host_rules, queries, simhash
from tillbook.llm.ordering import with_stored_order
from tillbook.llm.tables import read_table
from tillbook.session import build_session
from tillbook.sources.shop import table_location
from tillbook.storage.folders import (
    Folder,
    Output,
    create_scratch_folder,
    scratch_scope,
)
from tillbook.storage.publish import publish

_INPUT_COLUMNS = ("doc_id", "text", "source")
_LINEAGE_FILE = "_made_from.json"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including all null or empty texts.

    The classifier is trained on the ``labels`` table in ``sf_dir``. Duplicate rows are either all
    kept or all dropped.
    """
    scored_df = queries.fit_and_score_quality(_alias_passthrough_columns(docs), sf_dir)
    return _restore_column_names(
        scored_df.filter(F.col("quality_score") >= queries.QUALITY_THRESHOLD), docs
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, empty and repetitive documents, and sources that mostly fail the rules.

    Documents with a null source are evaluated individually. Duplicate rows are either all kept or
    all dropped.
    """
    evaluated_df = host_rules.apply_host_rules(
        host_rules.with_quality_metrics(_alias_passthrough_columns(docs))
    )
    return _restore_column_names(evaluated_df.filter("kept"), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Null and empty texts form a single group. Rows with a null id are dropped.
    """
    groups_df = simhash.near_duplicate_groups(docs)
    return _restore_column_names(
        simhash.drop_near_duplicates(_alias_passthrough_columns(docs), groups_df), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match source weights, and sort into training order.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows are
    sampled and positioned together.
    """
    return _restore_column_names(
        curriculum.apply_curriculum(
            _alias_passthrough_columns(docs), queries.plan_default_curriculum(docs)
        ),
        docs,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and their digests for each row. Null and empty texts have no tokens.

    ``sequence`` is the row's position in the stored mix, which defines the training order.
    """
    return queries.tokenise(with_stored_order(docs)).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "source",
        "sequence",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_within_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, output: Output = None, *, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output.

    Each result is written to a subdirectory of ``output`` named after its stage. Without
    ``output``, results go to a scratch directory that lasts for the lifetime of the application.
    With ``resume``, a stage's existing output is reused if its input files are unchanged.
    Changes to the code or the token ranks are not detected.
    """
    output_dir = (
        create_scratch_folder(spark) if output is None else Folder(spark, output)
    )
    docs = read_table(spark, sf_dir, "documents")
    inputs = [table_location(spark, sf_dir, table) for table in ("documents", "labels")]
    for name, stage in STAGES:
        stage_dir = output_dir / name
        fingerprints = [location.fingerprint() for location in inputs]
        if (
            resume
            and (stage_dir / _LINEAGE_FILE).exists()
            and stage_dir.read_json(_LINEAGE_FILE) == fingerprints
        ):
            docs = spark.read.parquet(stage_dir.path)
        else:
            with scratch_scope():
                docs = publish(stage(spark, docs, sf_dir), stage_dir)
            stage_dir.write_json(_LINEAGE_FILE, fingerprints)
        inputs = [stage_dir]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with the documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder to store every stage's result in"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on where a stopped run left off"
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    args = parser.parse_args(argv)
    run(build_session(args.master), args.input, args.output, resume=args.resume)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*_safe_column_names(docs))


def _restore_column_names(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_safe_column_names(docs)).toDF(*docs.columns)


def _safe_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name.lower() in _INPUT_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]


if __name__ == "__main__":
    main()
