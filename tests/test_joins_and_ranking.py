import random

import pytest
from pyspark.sql.functions import col, date_sub, desc

from tests.support import day, make_df, make_post_row, collect_sorted_rows
from tickertone.operators import lookup
from tickertone.operators.asof import asof_join
from tickertone.operators.keywords import search_posts
from tickertone.operators.ranking import top_n_per_group, with_global_row_number
from tickertone.operators.rows import keep_first, keep_last, drop_heavy_duplicates
from tickertone.operators.sentiment import keep_first_channel, pool_channels
from tickertone.operators.threads import first_comments
from tickertone.schemas import DAILY_SENTIMENT, FORUM_POSTS
from tickertone.session import configured


@pytest.mark.parametrize("keyed", [False, True])
@pytest.mark.parametrize("days_back", [0, 1])
def test_asof_join_matches_brute_force_search(spark, keyed, days_back):
    rng = random.Random(1)
    left_rows = [
        (row_id, rng.choice(["A", "A", "B", "C", None]), day(rng.randrange(60)))
        for row_id in range(300)
    ]
    left_rows += [(300, "A", None), left_rows[0]]
    right_rows = [
        (key, day(i), rng.choice([None, i]))
        for key in (["A", "B", None] if keyed else ["all"])
        for i in rng.sample(range(10, 70), 12)
    ]
    right_df = make_df(
        spark, "key string, known date, value int", [*right_rows, ("A", None, -1)]
    )
    joined_df = asof_join(
        make_df(spark, "place int, key string, date date", left_rows),
        right_df if keyed else right_df.drop("key"),
        date_sub("date", days_back),
        "known",
        by=["key"] if keyed else [],
    )

    def find_match(key, date):
        candidates = [
            row[1:] for row in right_rows if not keyed or (key and row[0] == key)
        ]
        return max(
            (row for row in candidates if date and (date - row[0]).days >= days_back),
            default=(None, None),
        )

    assert collect_sorted_rows(joined_df) == sorted(
        (row_id, key, date, *find_match(key, date)) for row_id, key, date in left_rows
    )


def test_asof_join_rejects_timestamp_columns(spark):
    right_df = make_df(spark, "known date", [])
    with pytest.raises(TypeError):
        asof_join(
            make_df(spark, "moment timestamp_ntz", []), right_df, col("moment"), "known"
        )


def test_first_channel_and_pooled_sentiment_return_one_row_per_day(spark):
    rows = [
        (day(0), "alpha", 0, 3, 3, 1.0, 3),
        (day(0), "Zeta", 1, 0, 1, 0.0, 1),
        (day(5), "alpha", 1, 1, 2, 0.5, 2),
    ]
    daily_df = make_df(spark, DAILY_SENTIMENT, rows)
    assert collect_sorted_rows(keep_first_channel(daily_df)) == rows[1:]
    assert collect_sorted_rows(pool_channels(daily_df)) == [
        (day(0), 2, 1, 3, 4, 0.75, 4),
        (day(5), 1, 1, 1, 2, 0.5, 2),
    ]


def test_deduplication_takes_all_columns_from_the_same_row(spark):
    df = make_df(
        spark,
        "key int, a int, b int, value string",
        [(1, 1, 2, None), (1, 2, 1, "x"), (1, 2, 3, "y")],
    )
    assert collect_sorted_rows(keep_first(df.repartition(3), ["key"], ["a", "b"])) == [
        (1, 1, 2, None)
    ]
    assert collect_sorted_rows(keep_last(df.repartition(3), ["key"], ["a", "-b"])) == [
        (1, 2, 1, "x")
    ]


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_handles_skewed_groups(spark, limit):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "IF(id < 2, 'small', 'large') AS name"
    )
    top_rows = collect_sorted_rows(
        top_n_per_group(df, ["name"], [desc("id")], limit), "name", "rank", "id"
    )
    assert top_rows == [
        *(("large", rank, 20_000 - rank) for rank in range(1, limit + 1)),
        ("small", 1, 1),
        ("small", 2, 0),
    ]


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 11)) AS name", "id"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, row_count = with_global_row_number(df, ["name", "id"])
    assert row_count == 5000
    assert [row_no for _, _, row_no in collect_sorted_rows(numbered_df)] == list(
        range(1, 5001)
    )


def test_search_posts_applies_limit_after_filtering(spark):
    posts = [
        make_post_row(1, 0, title="acme, but too old"),
        make_post_row(2, 5, title="acme"),
        make_post_row(3, 6, body="$ACME"),
        make_post_row(3, 6, body="$ACME"),
        make_post_row(4, 5, title="acme"),
        make_post_row(5, 9, title="acmeish", body="ac me"),
        make_post_row(6, 9, channel="Stocks", title="acme"),
    ]
    channels_df = make_df(spark, "channel string", [("stocks",)])
    keywords_df = make_df(spark, "keyword string", [("Acme",), (None,)])
    matched_df = search_posts(
        make_df(spark, FORUM_POSTS, posts), channels_df, keywords_df, day(1), limit=2
    )
    assert collect_sorted_rows(matched_df, "post_id") == [(3,), (4,)]


def test_heavily_duplicated_comment_is_deduplicated_before_shuffle_by_post(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "LARGEST_BROADCAST_BYTES", 0)
    duplicate_ids_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 7, id % 1000) AS comment_id"
    )
    comments_df = duplicate_ids_df.selectExpr(
        "*",
        "1L AS post_id",
        "comment_id div 2 AS list_pos",
        "string(comment_id) AS body",
    )
    assert (
        drop_heavy_duplicates(comments_df, "comment_id")
        .filter("comment_id = 7")
        .count()
        == 1
    )
    assert collect_sorted_rows(first_comments(comments_df), "rank", "body") == [
        (i + 1, str(i)) for i in range(100)
    ]


@pytest.mark.parametrize("by", [(), ("key",)])
def test_forward_asof_join_matches_earliest_row_on_or_after_date(spark, by):
    left_df = make_df(
        spark, "key int, date date", [(1, None), *((1, day(i)) for i in range(5))]
    )
    right_df = make_df(
        spark, "key int, offered date", [(1, day(1)), (1, day(3))]
    ).select(*by, "offered")
    joined_rows = collect_sorted_rows(
        asof_join(left_df, right_df, col("date"), "offered", by, forward=True),
        "date",
        "offered",
    )
    assert [matched_date for _, matched_date in joined_rows] == [
        None,
        day(1),
        day(1),
        day(3),
        day(3),
        None,
    ]
