"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets are collapsed into one *node*, and nodes that share an LSH key form a *bucket*.
Enumerating all pairs in a bucket would be quadratic in the size of a near-duplicate cluster, so the join runs in two
passes:

1. Each node is compared with the *leader* (first node) of each of its buckets. This connects most of every cluster.
2. Buckets that still contain several groups are searched exhaustively, but only across groups. A cluster's large
   buckets are merged first, since they overlap heavily. Each group is split into *cells* of bounded size, and a node
   from a lower-weight group is compared with a cell only if some *summary* in that cell is close to its own.

Texts generated from one template fill a bucket with groups that never merge. In these hot buckets, prefix filtering
(Xiao, Wang, Lin and Yu, 2008) first uses each set's rarest shingles to prune comparisons that cannot match.

No similar pair within a bucket is missed, and every edge is verified against the full shingle sets.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgauge.llm import minhash
from millgauge.llm.components import find_connected_components
from millgauge.llm.frames import (
    ROW_KEY,
    explode_salts,
    select_keyed_texts,
    assign_salt,
    drop_rows_by_key,
)
from millgauge.operators.groups import join_lookup, measured
from millgauge.session import get_max_block_rows, stored, get_compute_partition_count

_LARGE_BUCKET_SIZE = 16
_CROWDED_BUCKET = 32
_NODES_PER_LANE = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A document's shingle set contains the distinct n-grams of
    ``shingle_words`` words in its full text; a shorter text is a single shingle. Documents are linked if the Jaccard
    similarity of their sets is at least ``similarity``. ``component_id`` is the smallest id in the connected component,
    and that document is ``kept``. The index is tuned for similarities of 0.8 and above; see ``minhash`` for its recall
    guarantee.

    A text that is null or has no words is never linked. Each row is evaluated on its own text, regardless of its id.
    Duplicate rows get the same result, and a null id is kept only if its group has no non-null id. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and similarity above 0 and at most 1."
        )
    texts = select_keyed_texts(docs, id_column, text_column)
    signatures = texts.select(
        *ROW_KEY, minhash.make_signature_udf(shingle_words)("text").alias("set")
    )
    signatures = stored(signatures.select(*ROW_KEY, "set.*"))
    nodes = _deduplicate_shingle_sets(signatures)
    members = _find_bucket_members(nodes)
    sets = _compute_candidate_shingles(
        texts,
        stored(nodes.join(members.select("node").distinct(), "node")),
        shingle_words,
    )

    node_cells = _assign_cells(
        sets, find_connected_components(_link_to_leaders(members, sets, similarity))
    )
    group_roots = find_connected_components(
        _link_across_groups(members, node_cells, sets, similarity)
    )
    node_groups = join_lookup(
        node_cells, measured(group_roots.withColumnRenamed("node", "group")), ["group"]
    )
    node_groups = node_groups.select(
        "node", "doc_id", F.coalesce("root", "group").alias("group")
    )
    node_components = join_lookup(
        node_groups,
        node_groups.groupBy("group").agg(F.min("doc_id").alias("smallest")),
        ["group"],
    )
    set_components = nodes.join(
        node_components.select("node", "smallest"), "node", "left"
    )
    set_components = set_components.select(
        "set_hash", F.coalesce("smallest", "doc_id").alias("smallest")
    )

    component_id = F.coalesce("smallest", "doc_id")
    result_columns = [
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    ]
    return join_lookup(signatures, set_components, ["set_hash"]).select(
        *ROW_KEY, "n_shingles", *result_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` keeps (one document per group), unchanged."""
    groups = find_near_duplicate_groups(
        docs, shingle_words, similarity, id_column, text_column
    )
    return drop_rows_by_key(docs, groups.filter("NOT kept"), id_column, text_column)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty shingle set, keeping the key of its row with the smallest id."""
    first_row_key = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
    ).alias("first")
    agg_exprs = [F.first(name).alias(name) for name in ("n_shingles", "signature")]
    sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(first_row_key, *agg_exprs)
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return stored(
        sets.select(
            node_id,
            "first.doc_id",
            "first.text_hash",
            "set_hash",
            "n_shingles",
            "signature",
        )
    )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``key``, ``node`` and ``leader`` (the bucket's smallest node id) for buckets with at least two nodes."""
    # Repartition first: each node explodes into many keys, so partitions sized for nodes would become far too large.
    keys = minhash.explode_lsh_keys(
        nodes.repartition(get_compute_partition_count(nodes.sparkSession), "node"),
        "node",
    )
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return stored(
        join_lookup(keys, buckets.filter("size > 1").drop("size"), ["key"], "inner")
    )


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` and a fixed-size ``summary`` (for ``_may_be_similar``) for the nodes that share a bucket."""
    candidate_texts = join_lookup(
        texts, measured(candidates.select(*ROW_KEY, "node")), ROW_KEY, "inner"
    )
    candidate_texts = (
        candidate_texts.select("node", "text")
        .dropDuplicates(["node"])
        .join(candidates, "node")
    )
    shingled = candidate_texts.withColumn(
        "set", minhash.make_shingle_udf(shingle_words)("text")
    )
    summary = F.struct("n_shingles", "signature", "set.parities").alias("summary")
    return stored(shingled.select("node", "doc_id", summary, "set.shingles"))


def _link_to_leaders(
    members: DataFrame, sets: DataFrame, similarity: float
) -> DataFrame:
    def filter_pairs(
        pairs: DataFrame,
        column_name: str,
        predicate: Callable[[Column, Column, float], Column],
    ) -> DataFrame:
        features = sets.select("node", column_name)
        joined = join_lookup(
            pairs.join(features, "node"),
            features.toDF("leader", "other"),
            ["leader"],
            "inner",
        )
        return joined.filter(
            predicate(F.col(column_name), F.col("other"), similarity)
        ).select("node", "leader")

    def deduplicate_with_first_leader(pairs: DataFrame) -> DataFrame:
        leaders_by_node = pairs.groupBy("node").agg(
            F.collect_set("leader").alias("leaders")
        )
        return leaders_by_node.select(
            "node",
            F.array_min("leaders").alias("first"),
            F.explode("leaders").alias("leader"),
        )

    candidate_pairs = deduplicate_with_first_leader(
        filter_pairs(
            deduplicate_with_first_leader(members.filter("node != leader")),
            "summary",
            _may_be_similar,
        )
    )
    # Each node needs only the edge to its first leader. Its other edges just connect leaders, so one node per leader
    # pair is enough.
    grouped_pairs = candidate_pairs.groupBy(
        "first", "leader", F.when(F.col("leader") == F.col("first"), F.col("node"))
    )
    return filter_pairs(
        grouped_pairs.agg(F.min("node").alias("node")), "shingles", _is_similar
    )


def _assign_cells(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's ``group``, the group's ``weight``, and a ``cell``. A cell holds about one block of shingles."""
    node_groups = sets.join(measured(roots), "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )
    weights = node_groups.groupBy("group").agg(
        F.sum(F.col("summary.n_shingles") + minhash.SYMBOLS).alias("weight")
    )
    cell = assign_salt(
        F.ceil(F.col("weight") / get_max_block_rows(sets.sparkSession)), "node"
    ).alias("cell")
    return stored(
        join_lookup(node_groups, weights, ["group"]).select(
            "node", "doc_id", "summary", "group", "weight", cell
        )
    )


def _link_across_groups(
    members: DataFrame, node_cells: DataFrame, sets: DataFrame, similarity: float
) -> DataFrame:
    """Return the pairs of groups in which a node of one group is similar to a node of the other."""
    comparisons = measured(
        stored(_plan_cell_comparisons(members, node_cells, sets, similarity))
    )
    cell_members = node_cells.select("node", F.col("group").alias("host"), "cell")
    target_nodes = measured(
        cell_members.join(
            comparisons.select("host", "cell"), ["host", "cell"], "left_semi"
        )
    )
    cell_shingles = (
        target_nodes.join(sets, "node")
        .groupBy("host", "cell")
        .agg(F.collect_list("shingles").alias("others"))
    )
    joined = join_lookup(
        comparisons.join(sets, "node"), cell_shingles, ["host", "cell"], "inner"
    )
    has_match = F.exists(
        "others", lambda other: _is_similar(F.col("shingles"), other, similarity)
    )
    return joined.filter(has_match).select("group", "host")


def _plan_cell_comparisons(
    members: DataFrame, node_cells: DataFrame, sets: DataFrame, similarity: float
) -> DataFrame:
    """Pair each ``node`` and its ``group`` with every candidate ``cell`` of a higher-weight ``host`` group."""
    ranked_nodes = node_cells.select(
        "node", "summary", "cell", F.struct("weight", "group").alias("rank")
    )
    entries = _thinned(
        stored(_find_unresolved_buckets(members, ranked_nodes)), sets, similarity
    )
    is_open = F.col("is_open")
    bucket_stats = entries.groupBy("key").agg(
        F.max("rank").alias("heaviest"),
        F.ceil(F.count_if(is_open) / _NODES_PER_LANE).alias("open_lanes"),
        F.ceil(F.count_if(~is_open) / _NODES_PER_LANE).alias("other_lanes"),
    )
    unresolved = join_lookup(entries.drop("rank"), bucket_stats, ["key"], "inner").join(
        ranked_nodes, "node"
    )

    n_open_salts = F.col("open_lanes")
    n_other_salts = F.col("other_lanes")
    salt = F.when(is_open, assign_salt(n_open_salts, "rank", "cell"))
    salt = salt.otherwise(n_open_salts + assign_salt(n_other_salts, "rank", "cell"))
    cells = unresolved.withColumns({"lane": salt, "host": F.col("rank")})
    cells = cells.groupBy("key", "lane", "host", "cell").agg(
        F.collect_list("summary").alias("others")
    )
    n_probe_salts = F.when(is_open, n_open_salts + n_other_salts).otherwise(
        n_open_salts
    )
    probes = unresolved.filter(
        (F.col("rank") != F.col("heaviest")) & (n_probe_salts > 0)
    )
    probes = probes.select(
        "key", explode_salts(n_probe_salts).alias("lane"), "node", "rank", "summary"
    )
    has_candidate = F.exists(
        "others", lambda other: _may_be_similar(F.col("summary"), other, similarity)
    )
    comparisons = probes.join(cells, ["key", "lane"]).filter(
        (F.col("rank") < F.col("host")) & has_candidate
    )
    return comparisons.select(
        "node", "rank.group", F.col("host.group").alias("host"), "cell"
    ).distinct()


def _find_unresolved_buckets(members: DataFrame, ranked_nodes: DataFrame) -> DataFrame:
    """Return ``key``, ``node`` and ``rank`` for the buckets that span several groups.

    Large buckets that have the same highest-weight group are merged under one key.
    """
    entries = members.join(measured(ranked_nodes.select("node", "rank")), "node")
    buckets = entries.groupBy("key").agg(
        F.min("rank").alias("lightest"),
        F.max("rank").alias("heaviest"),
        F.count("*").alias("size"),
    )
    merged_key = F.when(
        F.col("size") >= _LARGE_BUCKET_SIZE, F.xxhash64("heaviest")
    ).otherwise(F.col("key"))
    unresolved = join_lookup(
        entries, buckets.filter("lightest != heaviest"), ["key"], "inner"
    )
    return unresolved.select(merged_key.alias("key"), "node", "rank").distinct()


def _thinned(entries: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Apply prefix filtering to drop the ``entries`` of hot buckets that cannot match another group.

    With shingles ordered rarest first, the first shingle shared by two similar sets is followed by all their other
    shared shingles. It must therefore fall within a short prefix of both sets, and within an even shorter prefix of
    the smaller set, whose node is flagged ``is_open``. Every similar pair thus has at least one ``is_open`` node.
    """
    group_counts_by_key = entries.groupBy("key", "rank").count().groupBy("key")
    hot_keys = group_counts_by_key.agg(
        (F.sum("count") - F.max("count")).alias("visitors")
    ).filter(f"visitors > {_CROWDED_BUCKET}")
    if (hot_keys := measured(hot_keys)).isEmpty():
        return entries.withColumn("is_open", F.lit(True))
    hot_entries, other_entries = (
        join_lookup(entries, hot_keys, ["key"], how)
        for how in ("left_semi", "left_anti")
    )
    node_shingles = sets.join(
        measured(hot_entries.select("node", "rank.group").distinct()), "node"
    )
    node_shingles = node_shingles.select(
        "node", "group", "summary.n_shingles", F.explode("shingles").alias("shingle")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked_shingles = join_lookup(
        node_shingles, measured(node_shingles.groupBy("shingle").count()), ["shingle"]
    ).withColumn("rest", frequency_rank)
    suffix_size = F.col("rest")
    set_size = F.col("n_shingles")
    prefixes = ranked_shingles.filter(
        _meets_jaccard_threshold(suffix_size, suffix_size + set_size, similarity)
        & (F.col("count") > 1)
    )
    prefixes = stored(
        prefixes.select(
            "shingle",
            "node",
            "group",
            _meets_jaccard_threshold(suffix_size, 2 * set_size, similarity).alias(
                "opens"
            ),
        )
    )
    shingle_flags = prefixes.groupBy("shingle").agg(
        (F.bool_or("opens") & (F.min("group") < F.max("group"))).alias("shared")
    )
    shared_prefixes_by_node = join_lookup(
        prefixes, measured(shingle_flags.filter("shared")), ["shingle"], "left_semi"
    ).groupBy("node")
    filtered_entries = hot_entries.join(
        measured(shared_prefixes_by_node.agg(F.bool_or("opens").alias("is_open"))),
        "node",
    )
    return filtered_entries.unionByName(
        other_entries.withColumn("is_open", F.lit(True))
    )


def _may_be_similar(summary: Column, other: Column, similarity: float) -> Column:
    """Check that the signatures are close and that the parity bound on the overlap does not rule out a match."""
    distance = minhash.signature_distance(summary["signature"], other["signature"])
    total_size = summary["n_shingles"] + other["n_shingles"]
    max_overlap = F.shiftright(
        total_size
        - minhash.difference_lower_bound(summary["parities"], other["parities"]),
        1,
    )
    return (
        distance <= minhash.compute_distance_threshold(similarity)
    ) & _meets_jaccard_threshold(max_overlap, total_size, similarity)


def _is_similar(shingles: Column, other: Column, similarity: float) -> Column:
    return _meets_jaccard_threshold(
        F.size(F.array_intersect(shingles, other)),
        F.size(shingles) + F.size(other),
        similarity,
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, similarity: float
) -> Column:
    """Check in integer arithmetic that two sets whose sizes sum to ``total_size`` reach the Jaccard ``similarity``."""
    numerator, denominator = (
        Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
    )
    return (denominator + numerator) * overlap.cast(
        "long"
    ) >= numerator * total_size.cast("long")
