"""Link sales that concern the same property.

Serial numbers and ``(city, trimmed address)`` keys form a bipartite graph;
its connected components are the properties.  Components are found by
min-label propagation (serial -> address -> serial) plus pointer jumping
(a serial also takes its label's label), as DataFrame joins and
aggregations.  Every round is written to the session's shared checkpoint
folder, so lineage stays short and a lost executor costs at most one
round.  Each round shuffles the shared-address edges and the labels; with
pointer jumping the number of rounds grows with the logarithm of the
longest chain of shared addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.session import materialize



def property_edges(data_with_city: DataFrame) -> DataFrame:
    """Distinct ``(serial_num, city, address)`` links."""
    addr = F.trim(F.col("address"))
    return (
        data_with_city.where(F.col("serial_num").isNotNull() & (F.coalesce(addr, F.lit("")) != ""))
        .select("serial_num", "city", addr.alias("address"))
        .distinct()
    )


def connected_serials(edges: DataFrame) -> DataFrame:
    """``(serial_num, group_id)``: the smallest serial number of the
    component each serial belongs to.

    Only addresses shared by two or more serials can link anything, so the
    propagation runs on their edges alone; every other serial is its own
    group.  The first round is folded into the set-up: each shared address
    proposes its smallest serial.
    """
    edges = materialize(edges, "property-edges")
    per_address = edges.groupBy("city", "address").agg(
        F.count(F.lit(1)).alias("n_serials"), F.min("serial_num").alias("label")
    )
    shared = materialize(
        edges.join(per_address.where(F.col("n_serials") >= 2).select("city", "address", "label"), ["city", "address"]),
        "shared-edges",
    )
    links = shared.select("serial_num", "city", "address")
    labels = materialize(shared.groupBy("serial_num").agg(F.min("label").alias("label")), "labels")
    # Labels only ever decrease, so the loop ends; it runs until a round
    # changes nothing, however long a chain of shared addresses is.
    while True:
        by_address = links.join(labels, "serial_num").groupBy("city", "address").agg(F.min("label").alias("label"))
        proposed = (
            links.join(by_address, ["city", "address"]).groupBy("serial_num").agg(F.min("label").alias("proposed"))
        )
        stepped = labels.join(proposed, "serial_num").select(
            "serial_num", F.col("label").alias("before"), F.least("label", "proposed").alias("label")
        )
        # Pointer jumping: a serial also takes its label's label (both lie in
        # its component), which halves long chains every round.
        of_label = stepped.select(F.col("serial_num").alias("label"), F.col("label").alias("jump"))
        updated = materialize(
            stepped.join(of_label, "label", "left").select(
                "serial_num",
                F.least("label", F.coalesce("jump", "label")).alias("label"),
                (F.least("label", F.coalesce("jump", "label")) < F.col("before")).alias("changed"),
            ),
            "labels",
        )
        n_changed = updated.where("changed").count()
        labels = updated.drop("changed")
        if n_changed == 0:
            break
    serials = edges.select("serial_num").distinct()
    return serials.join(labels, "serial_num", "left").select(
        "serial_num", F.coalesce(F.col("label"), F.col("serial_num")).alias("group_id")
    )


def link_same_property(data_with_city: DataFrame) -> DataFrame:
    """One row per serial number: ``group_id`` and ``group_size``."""
    groups = connected_serials(property_edges(data_with_city))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("serial_num", "group_id", "group_size")
