"""Turn raw documents into token ids for training.

Each stage takes all that the stage before kept: low-quality texts go, one document of each
group of near-duplicates stays, documents with benchmark passages go, credentials are blotted out,
and the rest is tokenized. ``run`` stores every stage's result as Parquet and reads it
back for the next, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm import byte_bpe, credentials, decision_rules, decontamination, near_duplicates
from transitflow.llm.columns import free_name, put
from transitflow.llm.queries import tokenizer_file
from transitflow.session import checkpoint_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the word rules or the rules learned from the labelled documents."""
    rules = decision_rules.learn_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return decision_rules.judge_quality(docs, rules).filter("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every class of near-duplicates, and all rows without a text; a doc_id may be null or repeated."""
    digest = free_name(docs, "_digest")
    kept = near_duplicates.near_duplicates(docs).filter("kept and digest is not null").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    marked = docs.filter(F.col("text").isNotNull()).withColumn(digest, near_duplicates.text_digest(F.col("text")))
    found = marked.join(kept, marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked[digest] == kept["kept_digest"]), "left_semi")
    # Rows alike in both doc_id and text are copies of each other.
    return found.dropDuplicates(["doc_id", digest]).select(*docs.columns).unionByName(docs.filter(F.col("text").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    found = decontamination.find_passages(docs.select("doc_id", "text", F.struct("*").alias("row")), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(F.size("runs") == 0).select("row.*")


def blot_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; the length column follows."""
    clean = credentials.redact_credentials(docs)
    return put(clean, n_chars=F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    coded = docs.select("doc_id", "lang", "source", "text", byte_bpe.round_trip(F.col("text"), ranks).alias("t"))
    whole = F.col("t.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", F.size("t.ids").cast("long").alias("n_tokens"), "t.ids", whole.alias("restored"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("benchmark passages", drop_contaminated),
    ("credentials", blot_credentials),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
