"""Operators for posts and their comment threads. Rows with the same ID are duplicates and are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, asc, col, desc, expr, inline, size

from tickertone.functions.dates import epoch_to_day, epoch_to_timestamp
from tickertone.operators.ranking import top_n_per_group
from tickertone.operators.rows import drop_heavy_duplicates

COMMENTS_PER_POST = 100
COMMENT_SEPARATOR = " ||| "
THREAD_HEADS_SCHEMA = {
    "post_id": "bigint",
    "head": "array<struct<list_pos: bigint, comment_id: bigint, body: string>>",
}


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by ``post_id`` and add the creation timestamp ``ts`` and ``date``, both in UTC."""
    created_utc = col("created_utc")
    time_cols = {
        "ts": epoch_to_timestamp(created_utc),
        "date": epoch_to_day(created_utc),
    }
    return posts.dropDuplicates(["post_id"]).withColumns(time_cols)


def latest_posts_per_channel(posts: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` of each channel's deduplicated posts with their ``rank``, breaking ties by higher ID."""
    return top_n_per_group(
        posts, ["channel"], [desc("created_utc"), desc("post_id")], limit
    )


def filter_top_level_comments(comments: DataFrame) -> DataFrame:
    """Keep direct replies to posts, excluding the empty "load more" placeholders."""
    return comments.filter("parent_id IS NULL AND body IS NOT NULL").select(
        "post_id", "list_pos", "comment_id", "body"
    )


def first_comments(
    top_level_comments: DataFrame, limit: int = COMMENTS_PER_POST
) -> DataFrame:
    """Return each post's first ``limit`` distinct comments from :func:`filter_top_level_comments`, in listing order.

    Comment bodies are shuffled only once. Before the shuffle, each task trims its part of a large thread to ``limit``.
    """
    order_by = [asc("list_pos"), asc("comment_id")]
    return top_n_per_group(
        drop_heavy_duplicates(top_level_comments, "comment_id"),
        ["post_id"],
        order_by,
        limit,
        with_copies=True,
    )


def thread_heads(
    top_level_comments: DataFrame, limit: int = COMMENTS_PER_POST
) -> DataFrame:
    """Return one row per post that has comments, with its first ``limit`` comments in the sorted array ``head``."""
    sorted_comments = expr(
        "sort_array(collect_list(struct(list_pos, comment_id, body))) AS head"
    )
    return (
        first_comments(top_level_comments, limit)
        .groupBy("post_id")
        .agg(sorted_comments)
    )


def updated_thread_heads(stored_heads: DataFrame, new_comments: DataFrame) -> DataFrame:
    """Return the :func:`thread_heads` rows that new top-level comments insert or update.

    A comment that falls outside a head can never enter it later, so the stored heads are sufficient state.
    """
    merged_heads = thread_heads(
        stored_heads.select("post_id", inline("head")).unionByName(new_comments)
    )
    joined_df = merged_heads.join(
        stored_heads.selectExpr("post_id", "head.comment_id AS old_ids"),
        "post_id",
        "left",
    )
    return joined_df.filter("NOT head.comment_id <=> old_ids").drop("old_ids")


def thread_texts(heads: DataFrame) -> DataFrame:
    """Concatenate the unmodified comment bodies of each :func:`thread_heads` row and count them as ``comments_used``."""
    text = array_join("head.body", COMMENT_SEPARATOR)
    return heads.select(
        "post_id", size("head").alias("comments_used"), text.alias("comments")
    )


def attach_comments(
    posts: DataFrame, comments: DataFrame, limit: int = COMMENTS_PER_POST
) -> DataFrame:
    """Add ``comments_used`` and the ``comments`` text to deduplicated posts, defaulting to 0 and an empty string."""
    threads = thread_texts(thread_heads(filter_top_level_comments(comments), limit))
    return posts.join(threads, "post_id", "left").fillna(
        {"comments_used": 0, "comments": ""}
    )


def with_thread_size(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Add ``top_level``, the total number of top-level comments on each post."""
    comment_ids = (
        filter_top_level_comments(comments).select("post_id", "comment_id").distinct()
    )
    thread_sizes = comment_ids.groupBy("post_id").agg(expr("count(*) AS top_level"))
    return posts.join(thread_sizes, "post_id", "left").fillna({"top_level": 0})
