"""From raw documents to token ids: the stages that turn a crawl into language-model training data.

Each stage takes the documents that the one before it kept. Its result is written as Parquet and read
again, so a lost executor or a restart costs one stage at most, and every stage plans with real sizes.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import decontaminate, exact_dedup, language, sample_pieces, simhash
from storelens.llm.text import table
from storelens.storage import RoundTables


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    return language.keep_identified(docs, language.fit(docs))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles are linked by two bits or fewer."""
    return simhash.drop_near_duplicates(docs, width=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document into vocabulary pieces."""
    return sample_pieces.encode_samples(docs, sample_pieces.default_model())


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``; intermediate tables lie in the shared checkpoint folder."""
    tables = RoundTables(spark, "corpus-pipeline")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = tables.keep_fixed(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
