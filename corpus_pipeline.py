"""From raw documents to token ids: the cleaning stages of a training corpus, in order.

Each stage takes the documents that the one before it kept and drops or edits
some of them; the last one encodes the rest.  A stage's result is written before
the next begins, so a failed run repeats one stage at most.

    from corpus_pipeline import run
    run(spark, folder)   # reads <folder>/documents.parquet and <folder>/benchmark.parquet
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custscope.llm.byte_pairs import encoded
from custscope.llm.contamination import contamination
from custscope.llm.language import fit, in_a_language, lowest_scores
from custscope.llm.line_runs import without_repeated_lines
from custscope.llm.near_duplicates import near_duplicates
from custscope.llm.store import written

#: Characters of words, as in the search for benchmark items.
WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labelled ones teach; without labels, those without a letter."""
    model = fit(docs)
    return in_a_language(docs, *model, lowest_scores(docs, *model))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; drop documents of which nothing is left."""
    edited = without_repeated_lines(docs).where((F.col("lines_deleted") == 0) | (F.trim("text") != ""))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return edited.withColumn("n_chars", F.when(F.col("lines_deleted") == 0, F.col("n_chars")).otherwise(length)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group: shingles of five words, similarity from 0.8.

    The documents that are left are compared twice: as they are now, and as they were
    delivered.  A copy has lost the lines that it shares with its original, so that
    what is left of the two no longer looks alike.
    """
    now = docs.select("doc_id", "text")
    delivered = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    left = written(delivered.join(now.select("doc_id").distinct(), "doc_id", "left_semi"), "delivered-texts")
    copies = _later_copies(now).union(_later_copies(left)).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def _later_copies(texts: DataFrame) -> DataFrame:
    """Ids of the documents that have a near duplicate with a smaller id."""
    return written(near_duplicates(texts, shingle=5).where("not kept").select("doc_id").distinct(), "later-copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or of which a shorter item makes up most."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hits = contamination(docs, items.where(_has_words(10))).where("n_hit > 0").select("doc_id")
    # An item of at most nine words is most of a document only if that has fewer than twenty.
    short = items.where(~_has_words(10))
    held = contamination(docs.where(~_has_words(20)), short).select("doc_id", "n_words", F.explode("item_ids").alias("item"))
    words = F.size(F.regexp_extract_all("text", F.lit(f"[{WORD}]+"), F.lit(0)))
    sizes = short.select(F.col("item_id").cast("string").alias("item"), words.alias("size"))
    mostly = held.join(sizes, "item").where(F.col("size") * 2 > F.col("n_words")).select("doc_id")
    return docs.join(hits.union(mostly).distinct(), "doc_id", "left_anti").select(docs.columns)


def _has_words(count: int) -> Column:
    """Whether ``text`` has at least so many words."""
    return F.col("text").rlike(f"^[^{WORD}]*+(?:[{WORD}]++[^{WORD}]++){{{count - 1}}}[{WORD}]")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", delete_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
