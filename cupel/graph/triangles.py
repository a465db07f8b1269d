"""Directed 3-cycle detection by intersecting degree-ordered adjacency lists (Schank and Wagner, 2005)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_position,
    collect_list,
    concat,
    count,
    explode,
    least,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from cupel.operators.skew import find_hot_keys
from cupel.sources.scratch import keep, scratch_space


def find_three_cycles(edges: DataFrame) -> DataFrame:
    """Return each cycle a -> b -> c -> a once, starting at its smallest address, with its minimum edge `amount`.

    `edges` must have one row per (source, target) and no self-loops. Addresses are ranked by degree, and each adjacency
    list holds only higher-ranked neighbours, so a hub's list is nearly empty and none exceeds about twice the square
    root of the edge count. A cycle is detected at the edge between its two lower-ranked addresses by intersecting their
    lists, so two-edge paths are never enumerated. The lists hold only numeric IDs; addresses and amounts are joined
    back for the cycles that are found.
    """
    with scratch_space(edges.sparkSession) as scratch:
        saved_edges = scratch.save(edges).rows
        endpoints = saved_edges.select(
            posexplode(array("source", "target")).alias("side", "address")
        )
        sends_and_receives = F.min("side") < F.max("side")
        node_stats = endpoints.groupBy("address").agg(
            count("*").alias("degree"), sends_and_receives.alias("relays")
        )
        degrees = scratch.save(
            node_stats.withColumn("number", monotonically_increasing_id()),
            top=F.max("degree"),
        )
        hubs = find_hot_keys(
            degrees.rows,
            "address",
            size=F.max("degree"),
            at_most=degrees.measures["top"] or 0,
        )

        ranked, candidate_nodes = saved_edges, degrees.rows.filter("relays").drop(
            "relays"
        )
        for column in ("source", "target"):
            ranked = hubs.join(
                ranked,
                candidate_nodes.toDF(column, f"{column}_degree", f"{column}_number"),
                column,
            )
        is_ascending = struct("source_degree", "source_number") < struct(
            "target_degree", "target_number"
        )
        indexed = ranked.select(
            "source_number",
            "target_number",
            "source",
            "target",
            "amount",
            is_ascending.alias("rises"),
        )
        oriented = keep(indexed).rows

    successors = (
        oriented.filter("rises")
        .groupBy("source")
        .agg(collect_list("target_number"))
        .toDF("target", "onward")
    )
    predecessors = (
        oriented.filter("NOT rises")
        .groupBy("target")
        .agg(collect_list("source_number"))
        .toDF("source", "back")
    )
    with_adjacency = hubs.join(
        hubs.join(oriented, successors, "target"), predecessors, "source"
    )
    cycles = with_adjacency.withColumn(
        "third_number", explode(array_intersect("onward", "back"))
    )
    second_edges = oriented.drop("source", "rises").toDF(
        "target_number", "third_number", "third", "second_amount"
    )
    last_edges = oriented.drop("source", "target", "rises").toDF(
        "third_number", "source_number", "last_amount"
    )
    triangles = cycles.join(second_edges, ["target_number", "third_number"]).join(
        last_edges, ["third_number", "source_number"]
    )

    addresses = array("source", "target", "third")
    cycle = F.slice(
        concat(addresses, addresses),
        array_position(addresses, array_min(addresses)).cast("int"),
        3,
    )
    return triangles.select(
        *(
            cycle[position].alias(f"address_{letter}")
            for position, letter in enumerate("abc")
        ),
        least("amount", "second_amount", "last_amount").alias("circled_amount"),
    )
