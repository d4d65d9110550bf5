"""Table definitions for the video site, its social network, its shop and a flight dataset."""

from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from clipyard.functions.text import IGNORE_ASCII_CASE
from clipyard.schema.spec import Default, Field, OnDelete, Table

BIGINT = LongType()
FLAG = BooleanType()
TEXT = StringType()
TIME = TimestampNTZType()

_ID = Field("id", BIGINT)
_USER_ID = Field("user_id", BIGINT, required=True, references="users")
_CHANNEL_ID = Field("channel_id", BIGINT, required=True, references="channels")
_VIDEO_ID = Field("video_id", BIGINT, required=True, references="videos")
_CATEGORY_ID = Field("category_id", BIGINT, required=True, references="categories")
_CREATED_AT = Field("created_at", TIME, default=Default.NOW)
_UPDATED_AT = Field("updated_at", TIME)
_IS_DELETED = Field("is_deleted", FLAG, default=False)
_IS_DISLIKE = Field("is_dislike", FLAG, default=False)

USERS = Table(
    "users",
    (
        _ID,
        Field("firstname", TEXT, max_length=200),
        Field("lastname", TEXT, max_length=200),
        Field("username", TEXT, max_length=200, required=True),
        Field("email", TEXT, max_length=200, required=True, unique=True),
        Field("password_hash", TEXT, max_length=200, required=True),
        Field("birthday_at", TEXT),
        Field("month_of_birth", TEXT),
        _CREATED_AT,
        _UPDATED_AT,
        _IS_DELETED,
    ),
)

USER_DATA = Table(
    "user_data",
    (
        _USER_ID,
        Field("gender", TEXT, max_length=1),
        Field("birthday", DateType()),
        Field("country", TEXT, max_length=200),
        Field("hometown", TEXT, max_length=200),
        Field("bio", TEXT, max_length=1000),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    primary_key=("user_id",),
    row_id="user_id",
)

CHANNELS = Table(
    "channels",
    (
        _ID,
        _USER_ID,
        Field("channel_name", TEXT, max_length=200, required=True, unique=True),
        Field("description", TEXT, max_length=1000),
        Field("primary_language", TEXT, max_length=50),
        _CREATED_AT,
        _UPDATED_AT,
        _IS_DELETED,
    ),
)

VIDEOS = Table(
    "videos",
    (
        _ID,
        _CHANNEL_ID,
        Field("video_name", TEXT, max_length=200, required=True),
        Field("description", TEXT, max_length=1000),
        Field("uniq_id", TEXT, max_length=20, required=True),
        Field("viewcount", BIGINT, minimum=0, required=True),
        Field(
            "video_length", IntegerType(), minimum=0, maximum=16_777_215, required=True
        ),
        Field("likes_count", BIGINT, default=0),
        Field("metadata", TEXT, holds_json=True),
        Field("category_ids", ArrayType(BIGINT), references="categories"),
        _CREATED_AT,
        _UPDATED_AT,
        _IS_DELETED,
    ),
)

# Raw videos store their categories as an array, which is normalized into a link table on load.
LOADED_VIDEOS = VIDEOS.without("category_ids")

VIDEO_CATEGORY_LINKS = Table(
    "video_categories_relations",
    (_VIDEO_ID, _CATEGORY_ID),
    primary_key=("video_id", "category_id"),
    row_id=None,
)

CATEGORIES = Table(
    "categories",
    (
        _ID,
        Field("category_name", TEXT, max_length=200),
        _CREATED_AT,
        _UPDATED_AT,
        _IS_DELETED,
    ),
)

# Requests to add a reaction. Duplicate deliveries of a request share the same call_id.
LIKE_CALLS = Table(
    "like_calls",
    (
        Field("call_id", BIGINT),
        Field("called_at", TIME),
        _USER_ID,
        _VIDEO_ID,
        _IS_DISLIKE,
    ),
    primary_key=("user_id", "video_id"),
    row_id="call_id",
)

VIDEO_COMMENTS = Table(
    "video_comments",
    (
        _ID,
        _USER_ID,
        _VIDEO_ID,
        Field("comment_text", TEXT, max_length=1000),
        Field("parent_comment", BIGINT),
        _CREATED_AT,
        _UPDATED_AT,
        _IS_DELETED,
    ),
)

COMMENT_LIKES = Table(
    "comment_likes",
    (
        _USER_ID,
        Field("comment_id", BIGINT, required=True, references="video_comments"),
        _IS_DISLIKE,
    ),
    primary_key=("user_id", "comment_id"),
    row_id=None,
)

# Requests to add a reaction to a comment that have not yet been applied to comment_likes.
COMMENT_LIKE_CALLS = Table(
    "comment_like_calls",
    (Field("call_id", BIGINT), Field("called_at", TIME), *COMMENT_LIKES.fields),
    primary_key=COMMENT_LIKES.primary_key,
    row_id="call_id",
)

CHANNEL_SUBSCRIPTIONS = Table(
    "channel_subscriptions",
    (
        _USER_ID,
        _CHANNEL_ID,
        _CREATED_AT,
        Field("is_unsubbed", FLAG, default=False),
        Field("unsubbed_at", TIME),
    ),
    primary_key=("user_id", "channel_id"),
    row_id=None,
)

FRIEND_REQUESTS = Table(
    "friend_requests",
    (
        Field("initiator_user_id", BIGINT, references="users"),
        Field("target_user_id", BIGINT, references="users"),
        Field("status", TEXT),
    ),
    primary_key=("initiator_user_id", "target_user_id"),
    row_id=None,
)

MESSAGES = Table(
    "messages",
    (
        _ID,
        Field("from_user_id", BIGINT, references="users"),
        Field("to_user_id", BIGINT, references="users"),
        Field("body", TEXT),
        _CREATED_AT,
    ),
)

# Product insert requests for the shop: seq is the arrival order, statement_id groups the rows of
# one insert statement, and id is null if it has yet to be assigned.
PRODUCTS = Table(
    "products",
    (
        Field("seq", BIGINT),
        Field("statement_id", BIGINT),
        Field("received_at", TIME),
        _ID,
        Field("name", TEXT, max_length=255),
        Field("description", TEXT, max_length=1023),
        Field("price", TEXT),
        replace(_CATEGORY_ID, on_delete=OnDelete.RESTRICT),
        Field("stock_value", BIGINT),
        Field("value_for_multiplication", BIGINT),
    ),
    row_id="seq",
)

# Requests to update category ids. Each statement's rows form one old-to-new key mapping.
CATEGORY_ID_CHANGES = Table(
    "category_id_changes",
    (
        Field("seq", BIGINT),
        Field("statement_id", BIGINT),
        Field("old_id", BIGINT, references="categories"),
        Field("new_id", BIGINT, required=True),
    ),
    primary_key=("seq",),
    row_id="seq",
)

CUSTOMERS = Table(
    "customer",
    (
        Field("c_custkey", BIGINT),
        Field("c_name", TEXT),
        Field("c_nationkey", IntegerType()),
        Field("c_acctbal", DoubleType()),
        Field("c_mktsegment", TEXT),
    ),
    primary_key=("c_custkey",),
    row_id="c_custkey",
)

ORDERS = Table(
    "orders",
    (
        Field("o_orderkey", BIGINT),
        Field("o_custkey", BIGINT),
        Field("o_orderstatus", TEXT),
        Field("o_totalprice", DoubleType()),
        Field("o_orderdate", TIME),
        Field("o_orderpriority", TEXT),
    ),
    primary_key=("o_orderkey",),
    row_id="o_orderkey",
)

# Flights reference cities by label. Labels are not necessarily unique.
CITIES = Table(
    "cities",
    (
        Field("seq", BIGINT),
        Field("label", TEXT, max_length=100),
        Field("name", TEXT, max_length=100),
        _IS_DELETED,
    ),
    primary_key=("seq",),
    row_id="seq",
)

_FROM_LABEL = Field(
    "from_label",
    TEXT,
    max_length=100,
    references="cities",
    parent_column="label",
    collation=IGNORE_ASCII_CASE,
    on_delete=OnDelete.RESTRICT,
)

FLIGHTS = Table("flights", (_ID, _FROM_LABEL, replace(_FROM_LABEL, name="to_label")))

# The source tables stored in a data directory.
RAW_TABLES = (
    USERS,
    USER_DATA,
    CHANNELS,
    VIDEOS,
    CATEGORIES,
    LIKE_CALLS,
    VIDEO_COMMENTS,
    COMMENT_LIKES,
    COMMENT_LIKE_CALLS,
    CHANNEL_SUBSCRIPTIONS,
    FRIEND_REQUESTS,
    MESSAGES,
    PRODUCTS,
    CATEGORY_ID_CHANGES,
    CUSTOMERS,
    ORDERS,
    CITIES,
    FLIGHTS,
)
