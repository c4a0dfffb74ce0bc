"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that its predecessor
kept. ``docs`` has the columns of ``documents``; all stages but the last return
these columns again. ``run`` stores every stage's result as Parquet, so that a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_id, packing, personal_data, shingle_join
from tessera.session import new_work_dir
from tessera.sources.tables import read_table


#: Rows hold whole texts, so fewer of them than usual travel to Python workers at a time.
TEXTS_IN_BATCH = 1000


def keep_batches_small(spark: SparkSession) -> None:
    """Bound what tasks and their Python workers hold of a table of texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_IN_BATCH)


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter or unlike every known language go."""
    keep_batches_small(spark)
    profiles = language_id.fit_profiles(docs).cache()
    language = language_id.language_of(F.col("text"), profiles)
    fits = language["score"] >= language_id.least_score(docs, profiles)
    profiles.unpersist()
    return docs.where((language["lang"] != language_id.UNDETERMINED) & fits)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id from each group of similar ones, once however often its row is repeated."""
    keep_batches_small(spark)
    groups = shingle_join.similar_documents(docs).checkpoint()
    others = groups.where("doc_id != component_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keep_batches_small(spark)
    found = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced by their kind."""
    # Other columns are set aside, whatever their names.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    aside = F.struct(F.lit(None).alias("doc_id"), *others).alias("others")
    marked = personal_data.mark_personal_data(docs.select("doc_id", "text", aside))
    clean = marked.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return clean.select(*(own[c] if c in own else F.col("others")[c].alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, in pieces with their places in training sequences."""
    keep_batches_small(spark)
    return packing.pack_documents(docs, packing.vocabulary_path())


STAGES = [
    ("language", with_known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
