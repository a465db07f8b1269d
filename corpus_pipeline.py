"""Build training sequences from raw documents: language ID, near-deduplication, PII redaction, mixing and packing.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cupel.llm import stages
from cupel.llm.packing import write_buckets
from cupel.llm.queries import read_documents
from cupel.session import build_session
from cupel.sources.scratch import keep, scratch_space

STAGES = [
    ("language_id", stages.identify_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("pii", stages.replace_pii),
    ("mixing", stages.mix_domains),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared checkpoint directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs_df = read_documents(spark, sf_dir)
    with scratch_space(spark) as scratch:
        for _, stage in intermediate_stages:
            docs_df = scratch.save(stage(spark, docs_df, sf_dir)).rows
        return keep(final_stage(spark, docs_df, sf_dir)).rows


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, by length")
    args = parser.parse_args()
    write_buckets(run(build_session("cupel corpus"), args.corpus), args.output)


if __name__ == "__main__":
    main()
