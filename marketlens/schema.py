"""Column names, types and cleaning constants of the game catalogue.

Every operator takes column names as arguments; this module holds the
defaults for the game marketplace tables so the jobs read as one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw catalogue export, in file order.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("game_id", T.LongType()),
    ("name", T.StringType()),
    ("release_date", T.StringType()),
    ("price", T.DoubleType()),
    ("dlc_count", T.IntegerType()),
    ("about_the_game", T.StringType()),
    ("full_audio_languages", T.StringType()),
    ("reviews", T.StringType()),
    ("header_image", T.StringType()),
    ("website", T.StringType()),
    ("support_url", T.StringType()),
    ("support_email", T.StringType()),
    ("windows", T.BooleanType()),
    ("mac", T.BooleanType()),
    ("linux", T.BooleanType()),
    ("metacritic_score", T.IntegerType()),
    ("metacritic_url", T.StringType()),
    ("achievements", T.IntegerType()),
    ("recommendations", T.IntegerType()),
    ("notes", T.StringType()),
    ("score_rank", T.IntegerType()),
    ("positive", T.IntegerType()),
    ("negative", T.IntegerType()),
    ("playtime", T.IntegerType()),
    ("developers", T.StringType()),
    ("publishers", T.StringType()),
    ("categories", T.StringType()),
    ("genres", T.StringType()),
    ("tags", T.StringType()),
    ("screenshots", T.StringType()),
    ("movies", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# Rows missing any of these are removed by cleaning.
REQUIRED_COLUMNS = [
    "name",
    "full_audio_languages",
    "header_image",
    "metacritic_score",
    "negative",
    "recommendations",
]

# Free-text and media columns that no report uses.
DROPPED_COLUMNS = [
    "about_the_game",
    "reviews",
    "website",
    "support_url",
    "support_email",
    "metacritic_url",
    "score_rank",
    "tags",
    "screenshots",
    "notes",
]

# Values written into missing categorical cells, in report order.
FILL_VALUES = {
    "movies": "No movies",
    "developers": "Unknown",
    "publishers": "Unknown",
    "categories": "Unknown",
    "genres": "Unknown",
}

# Columns appended by the feature step, in output order.
DERIVED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("game_age", T.DoubleType()),
    ("price_category", T.StringType()),
    ("pn_ratio", T.DoubleType()),
    ("popularity_tier", T.StringType()),
]

CLEAN_COLUMNS = [n for n, _ in RAW_COLUMNS if n not in DROPPED_COLUMNS]

# The transformed table: cleaned columns with release_date as a date,
# then the derived columns.
TRANSFORMED_SCHEMA = T.StructType(
    [
        T.StructField(n, T.DateType() if n == "release_date" else t, True)
        for n, t in RAW_COLUMNS
        if n not in DROPPED_COLUMNS
    ]
    + [T.StructField(n, t, True) for n, t in DERIVED_COLUMNS]
)

# Fields a catalogue change carries, in feed order.
CHANGE_FIELDS = [
    "name",
    "release_date",
    "price",
    "positive",
    "negative",
    "recommendations",
    "achievements",
    "dlc_count",
]

# Count columns of a change that may not be negative.
CHANGE_COUNT_FIELDS = ["positive", "negative", "recommendations", "achievements", "dlc_count"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("game_id", T.LongType(), True),
        T.StructField("change_type", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("release_date", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("positive", T.IntegerType(), True),
        T.StructField("negative", T.IntegerType(), True),
        T.StructField("recommendations", T.IntegerType(), True),
        T.StructField("achievements", T.IntegerType(), True),
        T.StructField("dlc_count", T.IntegerType(), True),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType(), True),
        T.StructField("game_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("is_recommended", T.BooleanType(), True),
        T.StructField("hours", T.DoubleType(), True),
        T.StructField("posted_at", T.TimestampType(), True),
        T.StructField("helpful", T.IntegerType(), True),
        T.StructField("funny", T.IntegerType(), True),
        T.StructField("language", T.StringType(), True),
        T.StructField("review_text", T.StringType(), True),
    ]
)

# Platform flags and the label each contributes, in label order.
PLATFORMS = [("windows", "Windows"), ("mac", "Mac"), ("linux", "Linux")]

# Popularity tier names, from least to most popular.
TIERS = ["Niche", "Average", "Rising", "Popular", "Elite"]
