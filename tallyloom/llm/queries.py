"""Corpus operators applied to whole tables of a folder.

Every function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (
    decontamination,
    merkle,
    packing,
    periodic,
    quality,
    secrets,
    simhash,
    site_style,
    suffix_array,
    suffix_tree,
    token_store,
    toxicity,
    warc,
)
from tallyloom.streaming.sinks import run_folder

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", *more)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and the group of near copies of every document."""
    groups = simhash.near_duplicate_groups(texts(spark, tables_dir), shingle_words=3, max_distance=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets per document, without the secrets themselves."""
    found = secrets.find_secrets(texts(spark, tables_dir)).select("doc_id", "secret_spans")
    spans = F.col("secret_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = secrets.spans_text(F.filter(spans, secrets.is_base))
    return found.select(
        "doc_id",
        *[count(kind.name) for kind in secrets.BASE_KINDS],
        F.sha2(base, 256).alias("base_sha256"),
        secrets.spans_text(spans).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a network fitted on four fifths of the labels."""
    documents = texts(spark, tables_dir, "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    network = toxicity.fit_toxicity(documents, labels)
    scored = toxicity.score_toxicity(documents, network)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "is_toxic",
    )


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occurred before."""
    cut = suffix_array.remove_repeated_strings(texts(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages that an earlier document has."""
    cut = suffix_tree.remove_repeated_passages(texts(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048 tokens."""
    return packing.pack_documents(texts(spark, tables_dir), tokenizer_file())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and from which items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.benchmark_matches(texts(spark, tables_dir), benchmark)
    matches = F.col("benchmark.matches")
    items = F.array_sort(F.transform("benchmark.items", lambda item: item.cast("string")))
    longest = F.coalesce(F.array_max(F.transform(matches, lambda m: m["length"])), F.lit(0))
    return found.select(
        "doc_id",
        "benchmark.n_words",
        "benchmark.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("benchmark.n_hit") > 0).alias("contaminated"),
        longest.alias("longest_match"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in WARC files and list the records that the files hold."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder, kind = run_folder(spark, "warc"), pages.schema["page_id"].dataType
    warc.write_warc(pages, folder)
    return warc.read_warc(spark, folder, payloads=False).select(
        F.col("record_id").try_cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast(kind).alias("refers_to"),
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    text = F.col("main_text")
    return site_style.extract_main_text(pages).select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measured in every document, and the verdict of the current policy."""
    ledger = quality.quality_ledger(texts(spark, tables_dir)).select("doc_id", "measured", "failed_rules")
    measured = [f"measured.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return ledger.select(
        "doc_id", *measured, (~quality.passes("v1")).alias("base_failed"), quality.passes().alias("kept"), "failed_rules"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """How many periodic runs every document has, its longest one, and what is left without repeats."""
    found, run = periodic.find_periodic_runs(documents.select("doc_id", "text")), F.col("longest")
    runs = F.col("periodic.runs")
    # Of equally long runs the first one with the smallest period is greatest here.
    ranked = F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", F.array_max(ranked)["run"]).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        *[run[name].alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * run["length"] / run["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"),
    )


def manifest_audit(documents: DataFrame) -> DataFrame:
    """Proofs of all documents in a manifest, and whether each document's ``claimed`` digest fits.

    ``documents`` has ``doc_id``, ``source``, the digest ``leaf`` and the digest ``claimed`` of the
    copy that is audited.
    """
    manifest = merkle.build_manifest(documents, "leaf", "source", ["doc_id"])
    proved = merkle.prove(manifest.leaves, manifest.nodes, "leaf")
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    audited = proved.withColumn("folded_root", merkle.folded_root("claimed", "proof"))
    return audited.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents into binary files, and look every document up in them."""
    documents, folder = texts(spark, tables_dir), run_folder(spark, "tokens")
    token_store.write_tokens(documents, tokenizer_file(BYTE_TOKENIZER), folder)
    return token_store.read_tokens(documents, folder)
