"""A weighted word index over issues, stored so that one word is found without reading the rest."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import word_core, words_of

INDEX_COLUMNS = ["word", "issue", "occurrences", "issues", "weight"]


def issue_words(current: DataFrame) -> DataFrame:
    """(word, issue, occurrences) over the titles and texts of each issue and its comments."""
    texts = current.where(F.col("issue").isNotNull()).select("issue", F.explode(F.array("title", "text")).alias("text"))
    cores = texts.select("issue", "text", word_core(F.col("text")).alias("core"))
    words = cores.select("issue", F.explode(words_of(F.col("text"), F.col("core"))).alias("word"))
    return words.where(F.col("word") != "").groupBy("word", "issue").agg(F.count(F.lit(1)).alias("occurrences"))


def weighted(postings: DataFrame) -> DataFrame:
    """The postings with how many issues have the word, and the word's weight in the issue.

    The weight is ``occurrences * ln(N / issues)`` over N issues with words, so a word that all
    issues share weighs nothing.  ``postings`` is read three times; give a stored table.
    """
    total = postings.select("issue").distinct().count()
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("issues"))
    rows = postings.join(spread, "word")
    return rows.withColumn("weight", F.col("occurrences") * F.ln(F.lit(float(total)) / F.col("issues"))).select(*INDEX_COLUMNS)


def write_index(index: DataFrame, path: str) -> None:
    """Store an index sorted by word on shelves, with a small table of each shelf's first and last word.

    A word that very many issues share takes several shelves.
    """
    dealt = index.repartitionByRange("word", "issue").withColumn("shelf", F.spark_partition_id())
    dealt.sortWithinPartitions("shelf", "word", "issue").write.partitionBy("shelf").parquet(f"{path}/words")
    shelves = read_index(index.sparkSession, path).groupBy("shelf").agg(F.min("word").alias("first"), F.max("word").alias("last"))
    shelves.coalesce(1).write.parquet(f"{path}/shelves")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index, with the shelf of each row."""
    schema = "word STRING, issue BIGINT, occurrences BIGINT, issues BIGINT, weight DOUBLE, shelf INT"
    return spark.read.schema(schema).parquet(f"{path}/words")


def look_up(spark: SparkSession, path: str, words: Iterable[str]) -> DataFrame:
    """The index rows of some words in lower case, read from the shelves that can hold them."""
    wanted = sorted(set(words))
    listed = F.array(*[F.lit(word) for word in wanted]).cast("array<string>")
    shelves = spark.read.parquet(f"{path}/shelves").where(F.exists(listed, lambda word: word.between(F.col("first"), F.col("last"))))
    numbers = [row.shelf for row in shelves.select("shelf").collect()]
    return read_index(spark, path).where(F.col("shelf").isin(numbers) & F.col("word").isin(wanted)).select(*INDEX_COLUMNS)


def search_issues(spark: SparkSession, path: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` issues in which the words of ``query`` weigh most: (issue, score)."""
    text = spark.createDataFrame([(query,)], "text STRING").select("text", word_core(F.col("text")).alias("core"))
    words = text.select(words_of(F.col("text"), F.col("core")).alias("words")).first().words
    found = look_up(spark, path, [word for word in words if word])
    return found.groupBy("issue").agg(F.sum("weight").alias("score")).orderBy(F.desc("score"), "issue").limit(k)
