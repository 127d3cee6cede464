"""From raw documents to token files, in stages that each write their result.

    PYTHONPATH=. python -c "import corpus_pipeline as p; ...; p.run(spark, folder)"

Every stage takes the documents that the one before it kept.  The last returns
the index of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.llm.decontamination import without_contaminated
from clickmart.llm.mixing import mixed_documents
from clickmart.llm.near_dedup import without_near_duplicates
from clickmart.llm.quality import good_documents
from clickmart.llm.queries import quality_model, table, tokenizer_file
from clickmart.llm.storage import stored
from clickmart.llm.token_files import token_files


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, quality_model(docs, table(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its runs of five words."""
    return without_near_duplicates(docs, width=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The index of the token files that a trainer maps into memory."""
    return token_files(docs, tokenizer_file(), mixed=True, keep=False)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
