"""Named queries that apply the training-data operators to whole tables.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic)
and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import warc
from linemill.llm.credentials import find_credentials
from linemill.llm.curriculum import Curriculum, plan_curriculum
from linemill.llm.near_duplicates import find_near_duplicate_clusters
from linemill.llm.packing import pack_documents
from linemill.llm.quality import fit_quality_model, quality_score
from linemill.llm.repetition import repetition_report
from linemill.llm.search import build_index, search
from linemill.llm.substrings import remove_repeated_passages
from linemill.llm.tokenizing import get_tokenizer_path
from linemill.llm.toxicity import fit_toxicity_model, toxicity_score
from linemill.scratch import create_scratch_dir
from linemill.sources.tables import table_path

# Mean weights of 5, 2 and 1: the highest-weighted sources ramp down while the lowest ramp up.
ANNEALED_MIX = Curriculum(rotation=((6, 5, 4), (2, 2, 2), (0, 1, 2)))

TOKENIZER = "word_bpe_49k.json"


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``, with strong-match counts and digest.

    ``n_linked`` counts the weak candidates confirmed by a complementary credential part.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_strong_spans(kind: str) -> Column:
        return F.size(F.filter(strong_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    strong_spans = F.filter("spans", lambda span: span["strong"])
    return find_credentials(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_strong_spans(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(strong_spans)).cast("long").alias("n_linked"),
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return repetition_report(_read_table(spark, data_dir, "documents")).drop("repeats")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions under ``ANNEALED_MIX``.

    ``steps`` and ``offsets`` locate each occurrence in the training order, in documents and words.
    """
    plan = plan_curriculum(_read_table(spark, data_dir, "documents"), ANNEALED_MIX)
    return plan.withColumn("first_position", F.get("positions", 0)).drop("positions")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words and return each document's word counts and digest."""
    cleaned = remove_repeated_passages(
        _read_table(spark, data_dir, "documents"), min_words=35
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    packing = pack_documents(
        _read_table(spark, data_dir, "documents"), get_tokenizer_path(TOKENIZER)
    )
    return packing.pieces.drop("row_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, flagging the representative as ``kept``."""
    clusters = find_near_duplicate_clusters(_read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality; ``predicted`` is 1 if ``score`` >= 0.7. A quarter is ``held_out``."""
    documents = _read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    labels = _read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(
        documents, labels.selectExpr("doc_id", "quality AS label")
    )
    return _predict_held_out(
        documents, held_out, quality_score("text", model), threshold=0.7
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity; ``predicted`` is 1 if ``score`` >= 0.5. A fifth is ``held_out``.

    Negative labels are used only to estimate the class prior.
    """
    documents = _read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    labels = _read_table(spark, data_dir, "labels").filter(~held_out)
    prior = labels.selectExpr("(count_if(toxic = 1) + 1) / (count(toxic) + 3)").first()[
        0
    ]
    model = fit_toxicity_model(
        documents.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    return _predict_held_out(
        documents, held_out, toxicity_score("text", model), threshold=0.5
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them and return a manifest of indexed records."""
    scratch_dir = create_scratch_dir(spark, "warc")
    warc.write_pages(_read_table(spark, data_dir, "pages"), f"{scratch_dir}/monolithic")
    warc.normalise_archives(
        spark, f"{scratch_dir}/monolithic", f"{scratch_dir}/indexed"
    )
    return warc.page_manifest(
        warc.read_records(warc.read_index(spark, f"{scratch_dir}/indexed"))
    )


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for the full text of each document whose id is divisible by 100."""
    documents = _read_table(spark, data_dir, "documents")
    queries = documents.filter("doc_id % 100 = 0").selectExpr(
        "doc_id AS query_id", "text"
    )
    return search(build_index(documents), queries, k=10)


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
