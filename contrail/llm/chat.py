"""Turning reply trees into training conversations, in built-in functions only.

Paths are found by self-joins that double their reach, so n replies take about log n passes.
Messages that follow each other without a fork form a thread, which a path takes whole or not at
all, so branches are ranked and listed on the much smaller tree of threads.

The passes move and store only ids and scores. Texts meet the chosen paths in one shuffle by
conversation, and are formatted where they land. A tree may be as large as the table, because a
bushy one is pruned first, but a chosen path becomes one text and so has to fit into one row.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nanvl,
    nullif,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from contrail.llm import chat_template
from contrail.llm.common import null_to_empty, store
from contrail.operators.marks import filter_by_bitmap

# A tree is bushy if it has more rows than this beside those on its chosen paths.
_MAX_SPARE_ROWS = 10_000

_NODE_KEY = ["conv_id", "node"]
_PARENT_KEY = ["conv_id", "up"]
_THREAD_KEY = ["conv_id", "top"]
_BRANCH_KEY = ["conv_id", "branch"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Rows of `conv_id`, `turn`, `role` and `text` as messages, each a reply to the one before.

    Every row becomes a message, repeated ones too. Rows with the same turn follow each other by
    role and text, and rows without a turn come last.
    """
    rows = turns.withColumns({name: null_to_empty(name) for name in ("role", "text")})
    order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = rows.withColumn("message_id", row_number().over(order))
    parent_id = nullif(col("message_id") - 1, lit(0)).alias("parent_id")
    score = lit(0.0).alias("score")
    return numbered.select("conv_id", "message_id", parent_id, "role", "text", score)


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best `branches` root-to-leaf paths of each conversation, each as one formatted text.

    Messages have `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. The result has
    `conv_id`, `branch` (its rank, from 1), `leaf_id`, `score`, `formatted` (see `chat_template`)
    and `loss_spans`, the `start` and `length` in code points of each assistant text in `formatted`.

    Paths rank by their mean score, then by length, then by the least leaf id. A null or NaN score
    is 0, and a null role or text is empty. A message whose parent is null or unknown is a root.
    Rows that share an id are one message, the least by parent, score, role and text. Messages
    without ids, and those in or below a cycle, lie on no path. Texts of any length are formatted
    whole, and other columns are ignored, whatever they are called.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    rows = messages.where(isnotnull("conv_id") & isnotnull("message_id")).select(
        "conv_id",
        col("message_id").alias("node"),
        struct(col("parent_id").alias("up"), score.alias("score")).alias("link"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    distinct = rows.groupBy(_NODE_KEY).agg(
        F.min("link").alias("link"), count("*").alias("rows")
    )
    nodes = store(distinct.select(*_NODE_KEY, "link.*", "rows"))

    places, threads = _build_threads(nodes)
    paths, jumps = _compute_root_paths(threads)
    leaves = paths.join(threads.where("is_leaf").select(*_NODE_KEY, "last"), _NODE_KEY)
    scored = leaves.withColumn("score", col("total") / col("depth"))
    best_first = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("depth"), "last"
    )
    ranked = scored.withColumn("branch", row_number().over(best_first))
    chosen = store(ranked.where(col("branch") <= branches).drop("up", "top", "total"))

    taken = _expand_path_nodes(chosen, jumps).toDF(*_BRANCH_KEY, "top", "stretch")
    order = struct("stretch", "depth").alias("place")
    members = taken.join(places, _THREAD_KEY).select(*_BRANCH_KEY, "node", order)
    summaries = chosen.select(*_BRANCH_KEY, col("last").alias("leaf_id"), "score")
    uses = collect_list(struct("branch", "leaf_id", "score", "place")).alias("uses")
    used = store(members.join(summaries, _BRANCH_KEY).groupBy(_NODE_KEY).agg(uses))
    return _format_branches(
        _join_message_texts(used, rows, _find_high_fanout_conversations(nodes, used))
    )


def _build_threads(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each message's `depth` below the `top` of its thread, and the tree of the threads.

    A thread is the `node` of its top message and hangs below the thread `up`. It has the `depth`
    and `total` score of its own messages, of which `last` is the lowest.
    """
    replies = (
        nodes.where(isnotnull("up"))
        .groupBy(_PARENT_KEY)
        .agg(count("*").alias("replies"))
    )
    known = nodes.select("conv_id", col("node").alias("up"))
    answered = store(replies.join(known, _PARENT_KEY, "left_semi"))
    steps = nodes.join(answered, _PARENT_KEY, "left").select(
        *_NODE_KEY,
        when(col("replies") == 1, col("up")).alias("up"),
        lit(1).alias("depth"),
        col("score").alias("total"),
    )
    places, _ = _compute_root_paths(steps)

    # The last message of a thread has no reply, or several, each of which is the top of another.
    counted = places.join(answered.toDF(*_NODE_KEY, "replies"), _NODE_KEY, "left")
    ends = store(counted.where(~col("replies").eqNullSafe(1)).drop("up"))
    above = ends.select("conv_id", col("node").alias("up"), col("top").alias("above"))
    links = nodes.join(above, _PARENT_KEY).select(
        "conv_id", col("node").alias("top"), "above"
    )
    threads = ends.join(links, _THREAD_KEY, "left").select(
        "conv_id",
        col("top").alias("node"),
        col("above").alias("up"),
        "depth",
        "total",
        col("node").alias("last"),
        isnull("replies").alias("is_leaf"),
    )
    return places, store(threads)


def _compute_root_paths(steps: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The `top`, `depth` and `total` of each node's path, and the jumps of 1, 2, 4, ... nodes.

    A climbing node has summed itself and its ancestors below `up`. Joining it with the row of `up`
    doubles that stretch, until `up` is null.
    """
    state = steps.select(*_NODE_KEY, "up", col("node").alias("top"), "depth", "total")
    arrived, jumps = [], []
    while True:
        state = store(state)
        climbing = state.where(isnotnull("up"))
        arrived.append(state.where(isnull("up")))
        paths = reduce(DataFrame.union, arrived)
        rows, still_climbing = state.agg(count("*"), count("up")).first()
        # If no node arrives in a pass, the rest go round in cycles.
        if still_climbing in (0, rows):
            return paths, jumps
        jumps.append(climbing.select(*_NODE_KEY, "up"))
        above = paths.union(climbing).toDF(
            *_PARENT_KEY, "next", "top", "more_depth", "more_total"
        )
        state = climbing.drop("top").join(above, _PARENT_KEY)
        state = state.select(
            *_NODE_KEY,
            col("next").alias("up"),
            "top",
            (col("depth") + col("more_depth")).alias("depth"),
            (col("total") + col("more_total")).alias("total"),
        )


def _expand_path_nodes(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Every `node` on the path of each branch, with a `number` that rises to 0 at the leaf.

    Each jump doubles those found.
    """
    members = leaves.select(*_BRANCH_KEY, "node", lit(0).alias("number"))
    for level, jump in enumerate(jumps):
        ancestors = members.join(jump, _NODE_KEY).select(
            *_BRANCH_KEY, "up", col("number") - 2**level
        )
        members = members.union(store(ancestors.toDF(*members.columns)))
    return members


def _find_high_fanout_conversations(nodes: DataFrame, used: DataFrame) -> DataFrame:
    counted = nodes.select("conv_id", "rows").union(used.select("conv_id", lit(-1)))
    spare = counted.groupBy("conv_id").agg(F.sum("rows").alias("rows"))
    return spare.where(col("rows") > _MAX_SPARE_ROWS).select("conv_id")


def _join_message_texts(
    used: DataFrame, rows: DataFrame, bushy: DataFrame
) -> DataFrame:
    """Each of the `uses` of a message with its role and text, partitioned by conversation.

    A join would deal the texts by message, and formatting would have to move them again. A union
    keeps a partitioning that all its parts have, so texts that come by conversation stay put.
    """
    content = F.min("content").alias("content")
    texts = rows.select(*_NODE_KEY, struct("link", "role", "text").alias("content"))
    if not bushy.isEmpty():
        tree = xxhash64("conv_id")
        crowded, texts = (
            filter_by_bitmap(texts, tree, bushy.select(tree), hit)
            for hit in (True, False)
        )
        used = used.join(
            crowded.groupBy(_NODE_KEY).agg(content).hint("merge"), _NODE_KEY, "left"
        )
    both = texts.unionByName(used.repartition("conv_id"), allowMissingColumns=True)
    met = (
        both.repartition("conv_id")
        .groupBy(_NODE_KEY)
        .agg(content, F.min("uses").alias("uses"))
    )
    return met.select("conv_id", inline("uses"), "content.role", "content.text")


def _format_branches(turns: DataFrame) -> DataFrame:
    role = col("role")
    parts = {
        "opener": chat_template.opening_delimiter(role),
        "body": chat_template.escape(col("text")),
        "closer": chat_template.closing_delimiter(role),
    }
    rendered = turns.withColumns(parts).select(
        *_BRANCH_KEY,
        "leaf_id",
        "score",
        "place",
        concat(*parts).alias("turn"),
        (role == chat_template.ASSISTANT).alias("learned"),
        length("opener").alias("lead"),
        length("body").alias("length"),
    )
    so_far = (
        Window.partitionBy(_BRANCH_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    before = (
        F.sum(length("turn")).over(so_far)
        - length("turn")
        + len(chat_template.BOS_TOKEN)
    )
    placed = rendered.withColumn("start", (before + col("lead")).cast("int"))
    in_order = sort_array(collect_list(struct("place", "turn")))["turn"]
    spans = sort_array(collect_list(when(col("learned"), struct("start", "length"))))
    return placed.groupBy(*_BRANCH_KEY, "leaf_id", "score").agg(
        concat(lit(chat_template.BOS_TOKEN), array_join(in_order, "")).alias(
            "formatted"
        ),
        spans.alias("loss_spans"),
    )
