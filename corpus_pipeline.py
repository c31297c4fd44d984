"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four only filter rows and
preserve the input schema. Null text is treated as empty, and empty input produces empty output.
See ``storegauge.llm`` for how null ids and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storegauge.llm import queries
from storegauge.llm.decontamination import drop_contaminated
from storegauge.llm.exact_dedup import drop_exact_duplicates
from storegauge.llm.packing import pack_chunks
from storegauge.llm.rows import materialize_and_cleanup
from storegauge.llm.simhash import drop_near_duplicates
from storegauge.llm.toxicity import drop_toxic
from storegauge.storage.scratch import discard, run_with_scratch_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.3 or higher under a model fit on ``labels``. Empty texts are kept."""
    model = queries.fit_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace, and keep a single copy of the longest variant."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each connected component of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap ``benchmark`` table passages."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids, token id checksum and packed position."""
    packed = pack_chunks(queries.build_training_chunks(docs), queries.SEQUENCE_LENGTH)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output for the next.

    A stage's input and scratch tables are cleaned up as soon as its output is written.
    """
    docs, previous_outputs = queries.read_table(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        docs = run_with_scratch_cleanup(
            lambda: materialize_and_cleanup(stage(spark, docs, sf_dir), name)
        )
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs
