"""Pipeline from raw documents to packed training sequences. Part of ``hazecast.llm``."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm import stages
from hazecast.llm.corpus import read_documents
from hazecast.llm.steps import pin_and_clean_shuffle
from hazecast.sources.scratch import temporary_pins

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_duplicates", stages.drop_near_copies),
    ("personal_data", stages.redact_personal_data),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is materialized as Parquet in the shared directory for the next to read.
    """
    documents = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_pins() as pin_output:
            documents = pin_and_clean_shuffle(
                stage(spark, documents, sf_dir), pin_output
            )
    return documents
