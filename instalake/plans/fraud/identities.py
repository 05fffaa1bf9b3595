"""Identity graph of people linked by shared phones, and their proximity to the blacklist."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    substr,
)

from instalake.operators.decisions import with_blacklist_hits
from instalake.operators.graphs import (
    connected_components,
    find_nearest_sources,
    build_star_edges,
    with_component,
)
from instalake.operators.joins import lookup_join
from instalake.operators.skew import RowSample
from instalake.sources.datasets import read_tables
from instalake.workspace import materialize

# Node ID prefixes that prevent collisions between phone and person nodes.
_PHONE, _PERSON = "p", "i"


def build_phone_person_edges(
    applications: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return distinct (`ctn`, `iin`) pairs with a `blacklisted` flag for the phone. Either key may be null."""
    flagged = with_blacklist_hits(
        applications.select("ctn", "iin").distinct(), blacklist, RowSample(applications)
    )
    return materialize(flagged.drop("hits"))


def find_rings(edges: DataFrame) -> DataFrame:
    """Assign each person to a ring: a connected component of people sharing phones, identified by its lowest `iin`."""
    person_edges = edges.where(isnotnull("iin"))
    components = connected_components(
        build_star_edges(person_edges.where(isnotnull("ctn")), ["ctn"], "iin")
    )
    members = materialize(with_component(person_edges, "iin", components))
    people = members.select("iin", "component").distinct()
    phones = members.select("ctn", "blacklisted", "component").distinct()
    rings = people.unionByName(phones, allowMissingColumns=True).groupBy("component")
    rings = rings.agg(
        F.min("iin").alias("ring_id"),
        count("iin").alias("ring_size"),
        count("ctn").alias("ring_phones"),
        count_if("blacklisted").alias("listed_phones"),
    )
    return lookup_join(people, rings, ["component"], sample=RowSample(members)).drop(
        "component"
    )


def distances_to_blacklist(edges: DataFrame) -> DataFrame:
    """Find each phone's nearest blacklisted phone and the number of people on the shortest path to it.

    Phones with no path to a blacklisted phone are omitted.
    """

    def to_node_id(prefix: str, col_name: str) -> Column:
        return concat(lit(prefix), col_name)

    def strip_prefix(col_name: str) -> Column:
        return substr(col_name, lit(2))

    valid_edges = edges.dropna()
    multi_phone_people = valid_edges.groupBy("iin").count().where(col("count") > 1)
    connecting_edges = lookup_join(valid_edges, multi_phone_people, ["iin"], "semi")
    graph = connecting_edges.select(
        to_node_id(_PHONE, "ctn").alias("src"), to_node_id(_PERSON, "iin").alias("dst")
    )
    blacklisted_nodes = (
        edges.where("blacklisted")
        .select(to_node_id(_PHONE, "ctn").alias("node"))
        .distinct()
    )
    return (
        find_nearest_sources(graph, blacklisted_nodes)
        .where(col("node").startswith(_PHONE))
        .select(
            strip_prefix("node").alias("ctn"),
            (col("hops") / 2).cast("int").alias("hops"),
            strip_prefix("source").alias("nearest_listed"),
        )
    )


def propagate_risk(
    edges: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each person's risk score after `steps` steps of a random walk with restart at blacklisted phones.

    All scores start at 0. Each step sets a node's score to `damping` times the mean of its neighbours' scores, plus
    `1 - damping` for a blacklisted phone. The graph is bipartite, so one iteration covers two steps: a person's new
    score is the `own_risk` from their blacklisted phones plus the damped average of each phone's mean user score. An
    unshared phone only feeds back its owner's score, so only shared phones take part in the iteration.
    """
    iterations, decay = steps // 2, damping**2
    if not iterations:
        raise ValueError("risk needs two steps to reach a person")
    valid_edges = edges.dropna()
    sample = RowSample(valid_edges)
    shared_flags = valid_edges.groupBy("ctn").agg((count("*") > 1).alias("shared"))
    valid_edges = materialize(
        lookup_join(valid_edges, shared_flags, ["ctn"], sample=sample)
    )
    people = valid_edges.groupBy("iin").agg(
        count("*").alias("phones"),
        (damping * (1 - damping) * avg(col("blacklisted").cast("int"))).alias(
            "own_risk"
        ),
        avg((~col("shared")).cast("int")).alias("private_share"),
    )
    closed_form_risk = col("own_risk") * sum(
        decay**iteration for iteration in range(iterations)
    )
    isolated_scores = people.where(col("private_share") == 1).select(
        "iin", "phones", closed_form_risk.alias("risk")
    )

    shared_edges = materialize(
        lookup_join(valid_edges.where("shared"), people, ["iin"], "inner", sample)
    )
    sample = RowSample(shared_edges)
    connected_scores = shared_edges.select(
        "iin", "phones", col("own_risk").alias("risk")
    ).distinct()
    for _ in range(iterations - 1):
        connected_scores = materialize(
            _propagate_risk_step(shared_edges, connected_scores, decay, sample)
        )
    return isolated_scores.unionByName(connected_scores)


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's ring, with its size and number of blacklisted phones."""
    return find_rings(_load_phone_person_edges(spark, data_dir))


def blacklist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant phone's distance to the nearest blacklisted phone, where one is reachable."""
    return distances_to_blacklist(_load_phone_person_edges(spark, data_dir))


def blacklist_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blacklist risk propagated to each person through shared phones."""
    return propagate_risk(_load_phone_person_edges(spark, data_dir))


def _load_phone_person_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_phone_person_edges(
        *read_tables(spark, data_dir, "applications", "blacklist")
    )


def _propagate_risk_step(
    shared_edges: DataFrame, scores: DataFrame, decay: float, sample: RowSample
) -> DataFrame:
    scored = lookup_join(shared_edges, scores.drop("phones"), ["iin"], "inner", sample)
    phone_scores = scored.groupBy("ctn").agg(avg("risk").alias("phone_risk"))
    private_phone_risk = F.max(col("private_share") * col("risk"))
    shared_phone_risk = F.sum("phone_risk") / col("phones")
    risk = F.max("own_risk") + decay * (private_phone_risk + shared_phone_risk)
    return (
        lookup_join(scored, phone_scores, ["ctn"], "inner", sample)
        .groupBy("iin", "phones")
        .agg(risk.alias("risk"))
    )
