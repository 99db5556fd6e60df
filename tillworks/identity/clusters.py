"""Cluster IDs connected by shared emails or phone numbers into a single identity across both parties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.identifiers import fold, standard_phone, standard_zip
from tillworks.identity.quality import extract_contacts
from tillworks.identity.records import with_json_fields
from tillworks.operators.components import connected_components
from tillworks.operators.skew import join_aggregate
from tillworks.sources.warehouse import materialize


def assign_clusters(records_df: DataFrame) -> DataFrame:
    """Return the cluster ID and size for each (party, id) in the output of `union_parties`.

    The cluster ID is the smallest 'party:id' key in the cluster.
    """
    contacts_df = extract_contacts(records_df).select(
        _member_key().alias("src"), "id_type", "id_value"
    )
    # Linking all nodes that share a value to the smallest one gives the same components as linking every pair.
    min_nodes_df = contacts_df.groupBy("id_value", "id_type").agg(
        F.min("src").alias("dst")
    )
    edges = (
        join_aggregate(contacts_df, min_nodes_df, ["id_value", "id_type"])
        .where("src != dst")
        .select("src", "dst")
    )
    members_df = materialize(
        records_df.select("party", "id", _member_key().alias("node"))
        .distinct()
        .join(connected_components(materialize(edges)), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_aggregate(members_df, clusters_df, ["component"]).select(
        "party", "id", "cluster_id", "cluster_size"
    )


def build_golden_records(records_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Build one record per cluster from each field's most frequent non-empty value, choosing the smallest on ties."""
    fields = {
        "email": F.trim("email"),
        "cell_phone": standard_phone("phone_number"),
        "first_name": fold("first_name"),
        "last_name": fold("last_name"),
        "zip": standard_zip("zip"),
    }
    counts_df = (
        with_json_fields(records_df)
        .select("party", "id", F.array(*fields.values()).alias("values"))
        .join(members_df, ["id", "party"])
        .select("cluster_id", F.posexplode("values").alias("field", "value"))
        .groupBy("cluster_id", "field", "value")
        .count()
    )
    mode_exprs = (
        F.expr(
            f"min(if(field = {index} AND value != '', struct(-count, value), NULL)).value AS {name}"
        )
        for index, name in enumerate(fields)
    )
    return counts_df.groupBy("cluster_id").agg(
        F.expr("sum(if(field = 0, count, 0)) AS record_count"), *mode_exprs
    )


def _member_key() -> Column:
    return F.concat_ws(":", "party", "id")
