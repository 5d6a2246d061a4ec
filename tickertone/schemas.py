"""Schemas of the input tables and all job outputs, as ordered ``{column: SQL type}`` mappings."""

from collections.abc import Mapping

Schema = Mapping[str, str]

BAR_VALUE_FIELDS = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
    "dividends": "double",
    "stock_splits": "double",
}
INDICATOR_FIELDS = {
    "sma_14": "double",
    "ema_14": "double",
    "rsi_14": "double",
    "macd": "double",
    "macd_signal": "double",
    "macd_diff": "double",
    "bb_upper": "double",
    "bb_lower": "double",
    "momentum_10": "double",
    "obv": "bigint",
}
SENTIMENT_MEASURES = {
    "count_negative": "bigint",
    "count_positive": "bigint",
    "count_total": "bigint",
    "positive_ratio": "double",
    "activity_count": "bigint",
}
TONE_FIELDS = {
    "tokens": "int",
    "top_label": "string",
    "top_score": "double",
    "sentiment": "string",
}
BAR_KEY = {"ticker": "string", "date": "date"}

# Daily features of the forecasting model, in input order.
PRICE_FEATURES = ("open", "high", "low", "close", "volume", *INDICATOR_FIELDS)
FEATURES = (*PRICE_FEATURES, *SENTIMENT_MEASURES)

# Input tables. Timestamps have no time zone and are in UTC.
PRICE_BARS = {
    "bar_id": "bigint",
    "ticker": "string",
    "bar_time": "timestamp_ntz",
    "utc_offset": "int",
    **BAR_VALUE_FIELDS,
    "loaded_at": "timestamp_ntz",
}
QUOTE_FILES = {"file_id": "bigint", "file_name": "string", "content": "string"}
FORUM_POSTS = {
    "post_id": "bigint",
    "channel": "string",
    "title": "string",
    "body": "string",
    "score": "bigint",
    "num_comments": "bigint",
    "created_utc": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
}
FORUM_COMMENTS = {
    "comment_id": "bigint",
    "post_id": "bigint",
    "parent_id": "bigint",
    "list_pos": "bigint",
    "created_utc": "bigint",
    "body": "string",
    "fetched_at": "timestamp_ntz",
}
TONE_LEXICON = {
    "token": "string",
    "w_neutral": "double",
    "w_positive": "double",
    "w_negative": "double",
}
SCALER_RANGES = {
    "feature": "string",
    "feature_pos": "int",
    "min_value": "double",
    "max_value": "double",
}
NET_WEIGHTS = {"tensor": "string", "shape": "array<int>", "weights": "array<float>"}
INPUT_TABLES = {
    "price_bars": PRICE_BARS,
    "unadjusted_bars": PRICE_BARS,
    "quote_files": QUOTE_FILES,
    "watchlist": {"ticker": "string", "keyword": "string"},
    "forum_posts": FORUM_POSTS,
    "forum_comments": FORUM_COMMENTS,
    "tone_labels": {"comment_id": "bigint", "label": "string"},
    "tracked_channels": {"channel": "string"},
    "stop_words": {"word": "string"},
    "tone_lexicon": TONE_LEXICON,
    "scaler_ranges": SCALER_RANGES,
    "net_weights": NET_WEIGHTS,
}

# Intermediate tables passed between jobs.
COLLECTED_BARS = {
    "bar_id": "bigint",
    "bar_stamp": "string",
    **BAR_VALUE_FIELDS,
    "ticker": "string",
}
POSTS = {
    "post_id": "bigint",
    "channel": "string",
    "title": "string",
    "body": "string",
    "score": "bigint",
    "num_comments": "bigint",
    "ts": "timestamp_ntz",
    "url": "string",
}
COLLECTED_POSTS = {**POSTS, "comments": "string"}
CLEANED_POSTS = {
    **COLLECTED_POSTS,
    "cleaned_title": "string",
    "cleaned_body": "string",
    "cleaned_comments": "string",
}
RAW_BARS = {**BAR_KEY, "bar_id": "bigint", **BAR_VALUE_FIELDS}
BARS = {"date": "date", **BAR_VALUE_FIELDS, "ticker": "string"}
INDICATORS = {**BARS, **INDICATOR_FIELDS}
DAILY_SENTIMENT = {"date": "date", "channel": "string", **SENTIMENT_MEASURES}
PANEL = {**INDICATORS, "channel": "string", **SENTIMENT_MEASURES}
BARS_WITH_SENTIMENT = {
    **BAR_KEY,
    "close": "double",
    "sentiment_date": "date",
    "age_days": "int",
    "channel": "string",
    **SENTIMENT_MEASURES,
}
FORECASTS = {"ticker": "string", "last_date": "date", "next_day_close": "double"}

# CSV headers used by downloads, spreadsheets and legacy readers, where they differ from the column name.
CSV_HEADERS = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
    "ticker": "Ticker",
    "sma_14": "SMA_14",
    "ema_14": "EMA_14",
    "rsi_14": "RSI_14",
    "macd": "MACD",
    "macd_signal": "MACD_signal",
    "macd_diff": "MACD_diff",
    "bb_upper": "BB_Upper",
    "bb_lower": "BB_Lower",
    "momentum_10": "Momentum_10",
    "obv": "OBV",
    "channel": "subreddit",
    "ts": "timestamp",
    "next_day_close": "Next_Day_Close",
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
