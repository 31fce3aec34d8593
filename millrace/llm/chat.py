"""Convert reply trees into formatted conversations with a loss mask."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.chat_template import ChatTemplate
from millrace.llm.expressions import or_empty
from millrace.operators.joins import salted_join
from millrace.plans.lineage import IterationCheckpointer, materialize

# Trees up to this size go to one task each. If any is larger, filter texts before the shuffle.
SMALL_TREE = 100_000
# Decimal sums are order-independent, which keeps the ranking deterministic across runs.
_SCORE_TYPE = "decimal(28, 9)"
_TOTALS = {"total": "decimal(37, 9)", "n_scored": "long", "length": "long"}


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top-ranked root-to-leaf paths of each reply tree.

    `messages` has conv_id, message_id, parent_id, role, text and score. Returns conv_id, branch
    (the rank, from 1 to `branches`), score, formatted and loss_spans: start and exclusive end, in
    code points, of each text whose role is in `loss_roles`. Trees can be any size, but each
    selected path must fit in one task because it is concatenated into a single string.

    Paths are ranked by mean score, then length, then smallest leaf id; null and NaN scores are
    ignored. A null role or text is treated as empty. A message with a null or missing parent is a
    root. Messages with a null id or a cycle in their ancestry are excluded. Rows with duplicate
    ids are merged using the minimum parent, minimum (role, text) and maximum score. Rows with a
    null conv_id form one conversation. Other columns are ignored; empty input gives empty output.
    """
    valid_messages = messages.filter("message_id IS NOT NULL")
    parent = F.when(F.col("parent_id").isNotNull(), _node_key(F.col("parent_id")))
    score = F.col("score").try_cast(_SCORE_TYPE)
    node = _node_key(F.col("message_id"))
    edges = materialize(
        valid_messages.groupBy(node.alias("node")).agg(
            F.min(parent).alias("parent"), F.max(score).alias("score")
        )
    )
    max_tree_size = _max_tree_size(edges)
    path_nodes = _select_best_paths(edges, max_tree_size, branches)
    texts = valid_messages.select("conv_id", "message_id", _turn_struct())
    if max_tree_size > SMALL_TREE:
        selected_nodes = path_nodes.select(node.alias("chosen")).distinct()
        texts = texts.join(selected_nodes, node == F.col("chosen"), "left_semi")
    return _format_paths(_join_texts_to_paths(texts, path_nodes), template, loss_roles)


def format_log(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format a flat log (conv_id, turn, role, text) in the same way as `format_conversations`.

    Each row, including duplicates, is treated as a reply to the previous row. Null turns sort
    last. Ties are broken by role, then by text.
    """
    # Edges depend only on conversation sizes, so numbering the texts can wait until the join.
    sizes = turns.groupBy("conv_id").count()
    turn_number = F.col("number")
    edges = materialize(
        sizes.withColumn("number", F.explode(F.sequence(F.lit(1), "count"))).select(
            _node_key(turn_number).alias("node"),
            F.when(turn_number > 1, _node_key(turn_number - 1)).alias("parent"),
            F.lit(None).cast(_SCORE_TYPE).alias("score"),
        )
    )
    path_nodes = _select_best_paths(edges, _max_tree_size(edges), branches=1)
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.isnull("said"), F.asc_nulls_last("turn"), "said"
    )
    numbered = _join_texts_to_paths(
        turns.select("conv_id", "turn", _turn_struct()), path_nodes
    ).withColumn(
        "message_id", F.coalesce("message_id", F.row_number().over(turn_window))
    )
    return _format_paths(numbered, template, loss_roles)


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and report sizes and checksums of their turns and loss spans.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline.
    `loss_sha256` hashes the unescaped text of all loss spans.
    """

    def extract_span_text(span: Column) -> Column:
        # UTF-32 is fixed-width, so a span can be sliced without scanning from the start. Decode the
        # preceding character too, or a leading U+FEFF would be mistaken for a byte order mark.
        start = span["start"] - 1
        size = span["end"] - span["start"] + 1
        text = F.decode(F.substr("wide", 4 * start + 1, 4 * size), "UTF-32")
        return template.unescape(F.substr(text, F.lit(2)))

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    # Use explode so the optimizer cannot inline the encoding and recompute it for every span.
    utf32_bytes = F.explode(F.array(F.encode("formatted", "UTF-32"))).alias("wide")
    parsed = formatted.select("*", utf32_bytes).select(
        "conv_id",
        template.parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", extract_span_text), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _join_texts_to_paths(texts: DataFrame, path_nodes: DataFrame) -> DataFrame:
    """Co-locate `texts` with their paths in one shuffle; path selection uses only the edges."""
    return texts.unionByName(path_nodes, allowMissingColumns=True).repartition(
        "conv_id"
    )


def _format_paths(
    combined: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    messages = combined.groupBy("conv_id", "message_id").agg(
        F.min("said").alias("said"), F.collect_list("step").alias("steps")
    )
    turns = messages.select(
        "conv_id",
        F.inline("steps"),
        template.header(F.col("said.role")).alias("header"),
        template.escape(F.col("said.text")).alias("body"),
        F.col("said.role").isin(*loss_roles).alias("in_loss"),
    )
    path_cols = ["conv_id", "branch", "score"]
    segment = F.concat("header", "body", F.lit(template.closing))
    running_length = F.sum(F.length(segment)).over(
        Window.partitionBy(*path_cols).orderBy(F.desc("distance"))
    )
    with_offsets = turns.withColumn("end", running_length - len(template.closing))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    segments = F.sort_array(F.collect_list(F.struct("end", segment.alias("piece"))))
    return with_offsets.groupBy(path_cols).agg(
        F.array_join(segments["piece"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("in_loss"), span))).alias(
            "loss_spans"
        ),
    )


def _node_key(message_id: Column) -> Column:
    return F.struct("conv_id", message_id.alias("message_id"))


def _turn_struct() -> Column:
    return F.struct(or_empty("role"), or_empty("text")).alias("said")


def _max_tree_size(nodes: DataFrame) -> int:
    return nodes.groupBy("node.conv_id").count().agg(F.max("count")).first()[0] or 0


def _select_best_paths(
    edges: DataFrame, max_tree_size: int, branches: int
) -> DataFrame:
    """Return conv_id, message_id and `step` (branch, score, distance from leaf) for the top paths.

    Total path size is quadratic for a long thread with a side reply to every message. To avoid
    this, when a tree has more leaves than `branches`, paths are first ranked by their totals and
    only the best are expanded.
    """
    parents = edges.filter("parent IS NOT NULL").selectExpr("parent AS node").distinct()
    leaves = materialize(edges.select("node").join(parents, "node", "left_anti"))
    if _max_tree_size(leaves) > branches:
        leaf_totals = _compute_path_totals(edges, max_tree_size).join(
            leaves.toDF("origin"), "origin"
        )
        leaves = _rank_paths(leaf_totals, max_tree_size, branches).selectExpr(
            "origin AS node"
        )
    paths = _expand_ancestors(edges, leaves, max_tree_size)
    path_nodes = materialize(salted_join(paths, edges.drop("parent"), "node", "origin"))
    totals = path_nodes.groupBy("origin").agg(
        F.sum("score"), F.count("score"), F.count("*")
    )
    top_paths = _rank_paths(totals.toDF("origin", *_TOTALS), max_tree_size, branches)
    step = F.struct("branch", "score", "distance").alias("step")
    return path_nodes.drop("score").join(top_paths, "origin").select("node.*", step)


def _rank_paths(totals: DataFrame, max_tree_size: int, branches: int) -> DataFrame:
    """Return origin, score and branch of each tree's top paths. Tasks shuffle only their top k."""
    score = F.try_divide(F.col("total").cast(_TOTALS["total"]), "n_scored").cast(
        "double"
    )
    rank_window = Window.partitionBy("origin.conv_id").orderBy(
        F.desc_nulls_last("score"), F.desc("length"), "origin"
    )
    return (
        totals.filter(F.col("length") <= max_tree_size)
        .withColumn("score", score)
        .select("origin", "score", F.row_number().over(rank_window).alias("branch"))
        .filter(F.col("branch") <= branches)
    )


def _compute_path_totals(edges: DataFrame, max_tree_size: int) -> DataFrame:
    """Return each message as `origin`, with the `_TOTALS` of its path from the root.

    Uses pointer jumping: a path ending at `node` is extended by that node's path, doubling its hops.
    """
    paths = edges.select(
        "node",
        "parent",
        F.zeroifnull("score"),
        F.isnotnull("score").cast("long"),
        F.lit(1),
    ).toDF("origin", "node", *_TOTALS)
    sums = [
        (F.col(name) + F.zeroifnull(f"rest.{name}")).cast(dtype)
        for name, dtype in _TOTALS.items()
    ]
    checkpointer = IterationCheckpointer(edges.sparkSession)
    hops = 1
    while (
        hops <= max_tree_size
        and not (unfinished := paths.filter("node IS NOT NULL")).isEmpty()
    ):
        suffixes = paths.select("origin", F.struct("node", *_TOTALS)).toDF(
            "node", "rest"
        )
        extended = salted_join(unfinished, suffixes, "node", "origin", "left")
        finished = paths.filter("node IS NULL")
        paths = checkpointer.advance(
            finished.union(extended.select("origin", "rest.node", *sums))
        )
        hops *= 2
    return paths.drop("node")


def _expand_ancestors(
    edges: DataFrame, leaves: DataFrame, max_tree_size: int
) -> DataFrame:
    """Return each leaf as `origin`, with every `node` on its path to the root and its `distance`.

    Uses pointer jumping: `jumps` maps each message to its ancestor `hops` levels up. Each join
    advances both the paths and the jumps by that distance, so depth d takes log2(d) joins. A path
    longer than `max_tree_size` must contain a cycle.
    """
    jumps = edges.filter("parent IS NOT NULL").selectExpr(
        "node AS origin", "parent AS node"
    )
    paths = frontier = materialize(
        leaves.selectExpr("node AS origin", "node", "0L AS distance")
    )
    hops = 1
    is_path_row = F.col("distance").isNotNull()
    while hops <= max_tree_size and not jumps.isEmpty():
        combined = frontier.unionByName(jumps, allowMissingColumns=True)
        joined = materialize(
            salted_join(combined, jumps.toDF("node", "above"), "node", "origin")
        )
        advanced = joined.selectExpr(
            "origin", "above AS node", f"distance + {hops} AS distance"
        )
        paths = paths.union(advanced.filter(is_path_row))
        # A row with no ancestor at this distance has none farther up, so it leaves the frontier.
        frontier = advanced.union(joined.select(advanced.columns)).filter(is_path_row)
        jumps = advanced.filter(~is_path_row).drop("distance")
        hops *= 2
    return paths
