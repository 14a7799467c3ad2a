"""Named queries for the corpus operators. Each takes a SparkSession and a folder of input tables."""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slottrace.llm.decontamination import to_completion_items, find_leaks
from slottrace.llm.embedding_duplicates import find_similar_embeddings
from slottrace.llm.jaccard_join import find_similar_documents
from slottrace.llm.licenses import Rule, scan_licenses, load_standard_rules
from slottrace.llm.main_text import extract_main_text
from slottrace.llm.mixing import plan_mix, assign_cyclic_weights
from slottrace.llm.quality import MIN_SCORE, quality_score, train_quality
from slottrace.llm.sharding import document_size, shard_documents
from slottrace.llm.toxicity import TOXICITY_THRESHOLD, toxicity_score, train_toxicity
from slottrace.sources.tables import load_table
from slottrace.workspace import repartition_if_small

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)

# Phrases mapped to license labels. The license report counts every occurrence of each phrase.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Holdout:
    """A split that holds out documents where ``crc32(doc_id) % folds == fold``."""

    label: str
    folds: int
    fold: int

    def holds(self) -> Column:
        """Return a boolean column that is true when ``doc_id`` is in the holdout set."""
        return F.crc32(F.col("doc_id").cast("string")) % self.folds == self.fold

    def training_labels(self, spark: SparkSession, folder: str) -> DataFrame:
        """Load ``doc_id`` and ``label`` for the training split."""
        labels = load_table(spark, folder, "labels").where(~self.holds())
        return labels.select("doc_id", F.col(self.label).alias("label"))


QUALITY_HOLDOUT = Holdout("quality", folds=5, fold=0)
TOXICITY_HOLDOUT = Holdout("toxic", folds=3, fold=1)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected output of the query ``name``."""
    return (resources.files(__package__) / f"{name}.sql").read_text("utf-8")


def shard_dimensions() -> list[Column]:
    """Return the columns used to cluster documents into shards: language, source and log size."""
    return [F.col("lang"), F.col("source"), F.log(document_size())]


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report its best-matching item."""
    items = to_completion_items(load_table(spark, folder, "benchmark"))
    scanned = find_leaks(_load_texts(spark, folder), items)
    scored_leaks = F.transform(
        "leaks", lambda leak: F.struct(leak["score"], leak.alias("leak"))
    )
    return scanned.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_max(scored_leaks)["leak"].alias("best"),
    ).select("doc_id", "contaminated", "n_items", "best.*")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, across 16 shards of roughly equal byte size."""
    documents = load_table(spark, folder, "documents").withColumns(
        {"size": document_size(), "text_crc32": F.crc32("text")}
    )
    return shard_documents(documents, shard_dimensions(), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base phrase positions, all detected license labels, and highest
    detection confidence."""
    pinned_rules = [
        Rule.phrase(phrase, label) for phrase, label in BASE_PHRASES.items()
    ]
    scanned = scan_licenses(
        _load_texts(spark, folder), pinned_rules + load_standard_rules()
    )
    all_detections = F.col("detections")
    base_detections = F.filter(all_detections, lambda detection: detection["pinned"])

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(all_detections).alias("labels"),
        F.coalesce(F.array_max(all_detections["confidence"]), F.lit(0.0)).alias(
            "score"
        ),
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings per label at a cosine similarity threshold of 0.93."""
    return find_similar_embeddings(
        load_table(spark, folder, "embeddings"), threshold=0.93
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_if_small(load_table(spark, folder, "pages")).select(
        "page_id", "url", "html"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    documents = _load_texts(spark, folder)
    model = train_quality(documents, QUALITY_HOLDOUT.training_labels(spark, folder))
    return _predict_labels(documents, QUALITY_HOLDOUT, quality_score(model), MIN_SCORE)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    documents = _load_texts(spark, folder)
    model = train_toxicity(documents, TOXICITY_HOLDOUT.training_labels(spark, folder))
    return _predict_labels(
        documents, TOXICITY_HOLDOUT, toxicity_score(model), TOXICITY_THRESHOLD
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights cycling
    through 5, 2, 1 and a cap of three epochs per source."""
    documents = repartition_if_small(load_table(spark, folder, "documents"))
    plan = plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), max_epochs=3
    )
    sampled_words = (F.col("size") * F.col("repetitions")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repetitions"
    )


def shingle_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return find_similar_documents(
        _load_texts(spark, folder), shingle_words=3, threshold=0.9
    )


def _load_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(load_table(spark, folder, "documents")).select(
        "doc_id", "text"
    )


def _predict_labels(
    documents: DataFrame, holdout: Holdout, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", holdout.holds().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
