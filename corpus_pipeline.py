"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
regardless of their names. Empty input produces empty output. The first stage drops texts with no
letters. Later stages drop rows with a null id and deduplicate by id.
"""

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import exact_dedup, language, mixing, packing, simhash
from skytally.llm.queries import HELD_OUT, default_tokenizer, read_documents
from skytally.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents and drop texts that match no profile."""
    return language.filter_by_language_score(
        docs, language.train_profiles(docs.filter(f"NOT {HELD_OUT}"))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave the sources, downsampling those that exceed their mixture weight."""
    return mixing.mix_documents(docs, mixing.schedule_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    packed = packing.pack(packing.tokenize_and_chunk(docs, default_tokenizer()))
    return packed.selectExpr(
        *("doc_id", "piece", "start", "length"),
        *("crc32(ids) AS ids_crc32", "sequence_id", "offset", "ids"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each in the shared directory."""
    df = read_documents(spark, data_dir)
    for _, stage in STAGES:
        df = materialize(stage(spark, df, data_dir))
    return df
