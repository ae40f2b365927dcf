"""From raw documents to token files for language-model training.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the source tables, and returns the documents it keeps; the last one returns the
digest of the token files it wrote.  Between stages the documents are written to shared
storage, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.llm import decontamination, poisson_mix, simhash, token_files, toxicity
from ferry.llm.storage import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a field trained on the labelled ones doesn't find toxic."""
    model = toxicity.train(docs.where(~toxicity.held_out()), table(spark, source_dir, "labels"))
    return docs.where(toxicity.judged(docs["text"], model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that chains of near-equal fingerprints connect."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources count for more, in random order."""
    return poisson_mix.mix(docs).select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Start, length and checksum of every document in the token files, which keep the order of the mix."""
    return token_files.tokenized(docs, by_id=False)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
    ("write token files", write_token_files),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of the folder."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
