"""Cluster tickets into topics using k-means on weighted term vectors.

Greetings and signatures are as rare as real symptoms, so inverse document frequency (IDF) alone
would cluster tickets by author. Unlike symptoms, though, such terms are evenly distributed across
fault types. Each term is therefore weighted by both its IDF and its information about the fault
type (KL divergence from the overall fault type distribution).
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.functions.text import words
from pollhouse.functions.ticket_codes import OTHER_FAULT_TYPE, fault_type_code
from pollhouse.models.registry import SEED
from pollhouse.operators.joins import lookup_join
from pollhouse.operators.latest import top_n_per_group
from pollhouse.sources.inputs import read_input
from pollhouse.sources.scratch import checkpoint_rows, checkpoint_and_count
from pollhouse.sources.warehouse import Warehouse
from pollhouse.views import current_incidents

TOPIC_TABLE = "ticket_topics"
NUM_FEATURES = 1 << 14
NUM_KEYWORDS = 6

# Sample weight of tickets with the catch-all fault type; all other tickets have weight 1.
_CATCH_ALL_WEIGHT = 3.0
# Additive smoothing: a pseudocount per term, split across fault types in proportion to their size.
_EVEN_OCCURRENCES = 5.0
_MIN_INFORMATION = 0.01


def ticket_terms(help_desk: DataFrame) -> DataFrame:
    """Return each incident's fault type and distinct description and resolution terms."""
    text = F.concat_ws(" ", "detailed_description", "resolution")
    fault_type = fault_type_code("resolution_category_tier_2").alias("tipofalla_id")
    return current_incidents(
        help_desk, fault_type, F.array_distinct(words(text)).alias("terms")
    )


def term_weights(tickets: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each ``term`` in multiple tickets, excluding Spanish stop words."""
    type_counts = dict(tickets.groupBy("tipofalla_id").count().collect())
    num_tickets = sum(type_counts.values())
    doc_freq = F.count("*")
    information = F.lit(_MIN_INFORMATION)
    for code, type_count in type_counts.items():
        smoothed_count = (
            F.count_if(F.col("tipofalla_id") == code)
            + _EVEN_OCCURRENCES * type_count / num_tickets
        )
        probability = smoothed_count / (doc_freq + _EVEN_OCCURRENCES)
        information += probability * F.log(probability * (num_tickets / type_count))
    weight = F.sqrt(information) * F.log1p(num_tickets / doc_freq)
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("spanish"))), " "
    )
    return (
        tickets.select("tipofalla_id", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(doc_freq.alias("tickets"), weight.alias("weight"))
        .where((F.col("tickets") > 1) & ~F.array_contains(stop_words, F.col("term")))
        .drop("tickets")
    )


def _build_term_vectors(terms_df: DataFrame, num_features: int) -> DataFrame:
    """Hash each ticket's weighted terms into a sparse ``features`` vector of fixed size."""
    ticket_keys = ["incident_number", "tipofalla_id"]
    bucket = F.pmod(F.hash("term"), num_features).alias("slot")
    entries = F.sort_array(F.collect_list(F.struct("slot", "weight")))
    bucket_weights = terms_df.groupBy(*ticket_keys, bucket).agg(
        F.sum("weight").alias("weight")
    )
    fields = {
        "type": F.lit(0),
        "size": F.lit(num_features),
        "indices": entries.slot,
        "values": entries.weight,
    }
    vector_struct = F.struct(
        *(field.alias(name) for name, field in fields.items())
    ).alias("vector")
    # Parsing the serialized form is the only built-in way to build a sparse vector from columns.
    parsed = F.from_json(
        F.to_json(F.struct(vector_struct)), StructType().add("vector", VectorUDT())
    )
    return bucket_weights.groupBy(*ticket_keys).agg(parsed.vector.alias("features"))


def assign_topics(
    tickets: DataFrame, topics: int, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Assign each ticket a ``topic_id`` and ``keywords``; null if it shares no term with another.

    The vocabulary size is unbounded; ``num_features`` only affects the hash collision rate.
    """
    base_df = tickets.drop("terms")
    terms_df = tickets.select(*base_df.columns, F.explode("terms").alias("term"))
    terms_df, row_count = checkpoint_and_count(
        lookup_join(terms_df, term_weights(tickets), ["term"])
    )
    if not row_count:
        null_cols = {
            "topic_id": F.lit(None).cast("int"),
            "keywords": F.lit(None).cast("string"),
        }
        return base_df.withColumns(null_cols)
    sample_weight = F.when(
        F.col("tipofalla_id") == OTHER_FAULT_TYPE, _CATCH_ALL_WEIGHT
    ).otherwise(1.0)
    vectors = checkpoint_rows(
        _build_term_vectors(terms_df, num_features).withColumn(
            "emphasis", sample_weight
        )
    )
    estimator = KMeans(
        k=topics, seed=SEED, distanceMeasure="cosine", weightCol="emphasis"
    )
    model = estimator.setPredictionCol("topic_id").fit(vectors)
    assignments = model.transform(vectors).select("incident_number", "topic_id")

    topic_terms = terms_df.join(assignments, "incident_number").groupBy(
        "topic_id", "term"
    )
    topic_terms = topic_terms.agg(F.round(F.sum("weight"), 6).alias("weight"))
    top_terms = top_n_per_group(
        topic_terms, ["topic_id"], [F.desc("weight"), "term"], NUM_KEYWORDS
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("position", "term"))).term
    keywords = top_terms.groupBy("topic_id").agg(
        F.array_join(ranked_terms, ", ").alias("keywords")
    )
    with_keywords = lookup_join(assignments, keywords, ["topic_id"])
    return base_df.join(with_keywords, "incident_number", "left")


def find_topics(
    help_desk: DataFrame, warehouse: Warehouse, topics: int = 24
) -> DataFrame:
    """Write each incident's topic to ``ticket_topics`` and return one summary row per topic.

    A topic with a high ``catch_all_share`` is a candidate for a new fault type.
    """
    assignments = assign_topics(checkpoint_rows(ticket_terms(help_desk)), topics)
    is_catch_all = F.col("tipofalla_id") == OTHER_FAULT_TYPE
    return (
        warehouse.store(TOPIC_TABLE, assignments)
        .read()
        .groupBy("topic_id", "keywords")
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(is_catch_all).alias("catch_all_incidents"),
            F.avg(is_catch_all.cast("double")).alias("catch_all_share"),
            F.mode("tipofalla_id", deterministic=True).alias("main_fault_type"),
            F.max("incident_number").alias("example_incident"),
        )
    )


def ticket_topic_groups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the topics of all tickets, each with its share of the catch-all fault type."""
    return find_topics(read_input(spark, data_dir, "help_desk"), Warehouse(spark, root))
