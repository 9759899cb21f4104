"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, rank string"

#: Rows that any operator must cope with; all text is made up for the tests.
ODD = [None, "", " ", "\n\n", "a", "Ünïcödé ❄ 漢字", "x" * 5000, "word " * 3000, "one.\ntwo.\none.\ntwo."]


def sentence(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def paragraph(rng: random.Random, sentences: int) -> str:
    return " ".join(sentence(rng, rng.randint(6, 14)) for _ in range(sentences))


def table(spark: SparkSession, texts: list[str | None], lang: str | None = None) -> DataFrame:
    """Documents numbered from 0, with extra columns whose names operators might use themselves."""
    rows = [(i, text, lang, None, len(text or ""), 7, "r") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
