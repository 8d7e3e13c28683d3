"""Children and health posts that the store holds more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    posexplode,
    when,
)

from growthmart.functions.text import normalize_text, null_if_missing
from growthmart.operators.components import with_connected_components
from growthmart.operators.joins import skew_aware_join
from growthmart.plans.facts import join_children
from growthmart.schemas import LEVELS, READING_COLUMNS
from growthmart.sources.scratch import stage


def find_children_with_shared_nik(children: DataFrame) -> DataFrame:
    """The children whose national ID also stands on another child.

    They are staged for their true size: if they are few, a join to the measurements needs no shuffle.
    """
    repeated = children.groupBy("nik").count().filter(col("count") > 1).select("nik")
    records = children.select("balita_id", "nik", "nama", "lokasi_id")
    return stage(
        skew_aware_join(
            records,
            repeated,
            ["nik"],
            "left_semi",
            spread_by=["balita_id"],
            unique=True,
        )
    )


def summarize_shared_niks(children: DataFrame, measurements: DataFrame) -> DataFrame:
    """Each national ID that stands on several children, with the weighings that are repeated among them."""
    sharers = find_children_with_shared_nik(children)
    people = sharers.groupBy("nik").agg(
        count("*").alias("children"),
        F.min("balita_id").alias("first_balita_id"),
        count_distinct("nama").alias("spellings"),
        count_distinct("lokasi_id").alias("locations"),
    )
    weighings = (
        join_children(measurements, sharers, "nik")
        .groupBy("nik", *READING_COLUMNS)
        .count()
        .groupBy("nik")
        .agg(
            F.sum("count").alias("measurements"),
            F.sum(col("count") - 1).alias("surplus"),
        )
    )
    return people.join(weighings, "nik", "left").fillna(0, ["measurements", "surplus"])


def cluster_identities(children: DataFrame) -> DataFrame:
    """Each child's cluster. Records are linked by their national ID, or by birth date, post and name together."""
    birth_post_name = [
        col("tgl_lahir"),
        lit(" "),
        col("lokasi_id"),
        lit(" "),
        normalize_text(col("nama")),
    ]
    identifiers = array(
        null_if_missing(col("nik")),
        concat(*[part.cast("string") for part in birth_post_name]),
    )
    traits = children.select(
        "balita_id", posexplode(identifiers).alias("kind", "identifier")
    ).dropna()
    clusters = with_connected_components(
        children.select("balita_id"), traits, "balita_id"
    )
    return clusters.withColumnsRenamed(
        {"group_id": "cluster_id", "group_size": "cluster_size"}
    )


def find_post_merges(locations: DataFrame, children: DataFrame) -> DataFrame:
    """Each location's ``merged_id``, the smallest among its spellings, and its children before and after."""
    names = locations.select(
        "lokasi_id", *[normalize_text(col(level)).alias(level) for level in LEVELS]
    )
    residents = children.groupBy("lokasi_id").agg(count("*").alias("children_before"))
    spellings = names.join(residents, "lokasi_id", "left").fillna(
        0, ["children_before"]
    )
    posts = spellings.groupBy(*LEVELS).agg(
        F.min("lokasi_id").alias("merged_id"), F.sum("children_before").alias("all")
    )
    after = when(col("lokasi_id") == col("merged_id"), col("all")).otherwise(0)
    merged = skew_aware_join(
        spellings,
        posts,
        LEVELS,
        spread_by=["lokasi_id"],
        null_safe=True,
        keys_like=names,
    )
    return merged.select(
        "lokasi_id", "merged_id", "children_before", after.alias("children_after")
    )


def apply_post_merges(
    locations: DataFrame, children: DataFrame, merges: DataFrame
) -> dict[str, DataFrame]:
    """``lokasi`` with one row per post, and ``balita`` pointing at those rows."""
    retired = merges.filter(col("lokasi_id") != col("merged_id")).select(
        "lokasi_id", "merged_id"
    )
    repointed = skew_aware_join(
        children, retired, ["lokasi_id"], "left", spread_by=["balita_id"]
    )
    return {
        "lokasi": locations.join(retired, "lokasi_id", "left_anti"),
        "balita": repointed.withColumn(
            "lokasi_id", coalesce("merged_id", "lokasi_id")
        ).select(children.columns),
    }
