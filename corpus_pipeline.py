"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input columns, including extra columns with arbitrary names. Empty input produces empty
output; see the individual operators for how nulls and duplicate rows are handled.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from hellometer.llm.bpe import encode_texts
from hellometer.llm.decontamination import find_contamination
from hellometer.llm.quality import judge_quality
from hellometer.llm.queries import ENCODING_RANKS, read_table
from hellometer.llm.simhash import drop_near_duplicates
from hellometer.llm.substrings import remove_repeated_passages
from hellometer.llm.vocabularies import resolve_tokenizer_path
from hellometer.session import build_session, resolve_output_folder, prepare_session
from hellometer.sources.files import StorageFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    return judge_quality(_nest_document(docs)).filter("kept").select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group and one copy of duplicate rows."""
    prepare_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id, and update ``n_chars``.

    Every row is retained, even if all of its text is removed. Rows with nothing removed are unchanged.
    """
    deduped_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        deduped_doc = deduped_doc.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    document = when(col("n_removed") > 0, deduped_doc).otherwise(
        col("document").withField("text", col("text"))
    )
    # Clear the struct's copy of the text so that it is stored only once, in the top-level column.
    nested_df = _nest_document(docs).withColumn(
        "document", col("document").withField("text", lit(""))
    )
    return (
        remove_repeated_passages(nested_df)
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged_df = find_contamination(
        _nest_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the tokens decode to the original text. Null text is treated as empty.
    """
    encoded_df = encode_texts(
        _nest_document(docs),
        resolve_tokenizer_path(ENCODING_RANKS),
        ["token_ids", "decoded"],
    )
    document = (
        col("document")
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", size("token_ids").cast("long"))
        .withField(
            "round_trip", col("decoded") == coalesce("text", lit("")).cast("binary")
        )
    )
    return encoded_df.select(document.alias("document")).select("document.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Stage results are written to ``output``, or to a new scratch directory if it is not set.
    """
    *_, encoded_path = write_stages(
        spark, sf_dir, resolve_output_folder(spark, output)
    ).values()
    return spark.read.parquet(encoded_path)


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Write each stage's result as Parquet for the next stage to read, and return the paths by stage name.

    Completed stages are checkpointed in ``output`` so that a later run can resume after them. If an input file
    has changed, the pipeline restarts from the first stage. Each attempt writes to a new directory, so nothing
    is overwritten and partial output is never read.
    """
    output_folder = StorageFolder(spark, output)
    docs = read_table(spark, sf_dir)
    fingerprint = _compute_input_fingerprint(spark, sf_dir)
    checkpoint = output_folder.latest_record()
    completed_stages = (
        checkpoint["stages"] if checkpoint.get("inputs") == fingerprint else {}
    )
    for name, stage in STAGES:
        if name not in completed_stages:
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{attempt_dir}")
            completed_stages = {**completed_stages, name: attempt_dir}
            output_folder.add_record(
                {"inputs": fingerprint, "stages": completed_stages}, after=checkpoint
            )
            checkpoint = output_folder.latest_record()
        docs = spark.read.parquet(f"{output}/{completed_stages[name]}")
    return {name: f"{output}/{completed_stages[name]}" for name, _ in STAGES}


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's document count and output path."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a shared folder; give the same one again to resume",
    )
    options = parser.parse_args(argv)
    spark = build_session()
    for name, path in write_stages(spark, options.input, options.output).items():
        print(f"{name:28}{spark.read.parquet(path).count():>15,}  {path}")


def _compute_input_fingerprint(spark: SparkSession, sf_dir: str) -> int:
    """Hash the paths, sizes and modification times of the input files without reading their contents."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    files_df = spark.read.load(
        table_paths, format="binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a ``document`` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
