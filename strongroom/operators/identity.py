"""Customer identity resolution: records that are probably one person, as connected components.

Links come from equal normalized emails, equal normalized names, and signup forms whose email
matches one customer and whose name matches another. Each group of equal values is linked as a
star to its smallest member, never as all pairs, so a value shared by many records adds one edge
per record. Components are found by alternating star steps; each is a join and a partial
aggregate, written to the shared checkpoint folder so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.text import normalized
from strongroom.session import staged

def identity_links(customers: DataFrame, signups: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between customer ids."""
    nodes = customers.select("customer_id", normalized("email").alias("ne"), normalized("full_name").alias("nn"))
    nodes = nodes.checkpoint()
    by_email = nodes.where(F.col("ne").isNotNull()).groupBy("ne").agg(F.min("customer_id").alias("e_min"))
    by_name = nodes.where(F.col("nn").isNotNull()).groupBy("nn").agg(F.min("customer_id").alias("n_min"))
    email_edges = nodes.join(by_email, "ne").select(F.col("customer_id").alias("src"), F.col("e_min").alias("dst"))
    name_edges = nodes.join(by_name, "nn").select(F.col("customer_id").alias("src"), F.col("n_min").alias("dst"))
    forms = signups.select(normalized("email").alias("ne"), normalized("full_name").alias("nn")) \
        .where(F.col("ne").isNotNull() & F.col("nn").isNotNull()).distinct()
    form_edges = forms.join(by_email, "ne").join(by_name, "nn").select(
        F.col("e_min").alias("src"), F.col("n_min").alias("dst"))
    edges = email_edges.unionByName(name_edges).unionByName(form_edges).where(F.col("src") != F.col("dst"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "customer_id") -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Both keep the components and pull long chains
    together in a few tens of rounds.
    """
    links = staged(_downward(edges.select("src", "dst")), "component-links")
    state = None
    while state != (state := _content(links)):
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
        large = _downward(both.join(low, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        large = staged(large, "component-links")
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(low, "src").select(
            F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("dst")).alias("src"), F.col("low").alias("dst"))
        links = staged(_downward(small), "component-links")
    roots = links.select(F.col("src").alias(node), F.col("dst").alias("component"))
    return nodes.select(node).distinct().join(roots, node, "left").select(
        node, F.coalesce("component", node).alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end, without loops."""
    return edges.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _content(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                           F.bit_xor(F.xxhash64("dst", "src"))).first())


def customer_identity_clusters(customers: DataFrame, signups: DataFrame) -> DataFrame:
    """One row per customer: cluster_id (smallest customer id of its cluster) and cluster_size."""
    comps = connected_components(customers, identity_links(customers, signups))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size")


def merged_customers(customers: DataFrame, clusters: DataFrame, accounts: DataFrame) -> DataFrame:
    """One surviving customer per cluster, under its smallest id, with the number of records
    merged into it and of accounts it then owns.

    Each other column is that of the cluster's record with the smallest id that has a value there.
    """
    owned = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"))
    records = customers.join(clusters.select("customer_id", "cluster_id"), "customer_id").join(owned, "customer_id", "left")
    kept = [F.min_by(name, F.when(F.col(name).isNotNull(), F.col("customer_id"))).alias(name)
            for name in ("full_name", "email", "risk_tier", "created_at")]
    return records.groupBy("cluster_id").agg(
        *kept, F.count(F.lit(1)).alias("n_records"), F.coalesce(F.sum("accounts"), F.lit(0)).alias("n_accounts")
    ).withColumnRenamed("cluster_id", "customer_id")


def reowned_accounts(accounts: DataFrame, clusters: DataFrame) -> DataFrame:
    """All accounts, those of merged customers under the surviving one; unknown owners stay."""
    owners = clusters.select("customer_id", "cluster_id")
    return accounts.join(owners, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("cluster_id", "customer_id")).select(accounts.columns)
