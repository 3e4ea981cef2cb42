"""DuckDB SQL stating what each job returns, over the tables registered as views.

These are independent statements of the jobs' results, written as plain SQL
for a second engine; tests run both and compare. Shared steps (the cleaned,
standard, refresh and merged catalogues) are CTEs composed into each
statement. Age uses ``current_date`` as the jobs' default ``as_of`` does.
"""

from __future__ import annotations

from marketlens.schema import CLEAN_COLUMNS, RAW_COLUMNS

# Cleaned catalogue: required columns present, unused columns dropped, fills applied.
CLEANED = """
cleaned AS (
  SELECT game_id, name, release_date, price, dlc_count, full_audio_languages, header_image,
         windows, mac, linux, metacritic_score, achievements, recommendations, positive, negative, playtime,
         coalesce(developers, 'Unknown') AS developers, coalesce(publishers, 'Unknown') AS publishers,
         coalesce(categories, 'Unknown') AS categories, coalesce(genres, 'Unknown') AS genres,
         coalesce(movies, 'No movies') AS movies
  FROM {raw}
  WHERE name IS NOT NULL AND full_audio_languages IS NOT NULL AND header_image IS NOT NULL
    AND metacritic_score IS NOT NULL AND negative IS NOT NULL AND recommendations IS NOT NULL
)"""

# Standard outlier step: rows at the highest price and rows without a price go.
KEPT = """
kept AS (SELECT * FROM cleaned WHERE price <> (SELECT max(price) FROM cleaned))"""

_STANDARD_DATE = (
    "CASE WHEN regexp_full_match(release_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') "
    "THEN CAST(try_strptime(release_date, '%b %d, %Y') AS DATE) END"
)
_REFRESH_DATE = (
    "coalesce("
    "CASE WHEN regexp_full_match(release_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') "
    "THEN CAST(try_strptime(release_date, '%b %d, %Y') AS DATE) END, "
    "CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END, "
    "CASE WHEN regexp_full_match(release_date, '[A-Za-z]{3} [0-9]{4}') "
    "THEN CAST(try_strptime(release_date, '%b %Y') AS DATE) END)"
)
_RATIO = "CASE WHEN negative = 0 THEN CAST(positive AS DOUBLE) ELSE CAST(positive AS DOUBLE) / negative END"
_PASS = ", ".join(c for c in CLEAN_COLUMNS if c not in ("game_id", "name", "release_date"))

# The transformed catalogue under the standard rules.
STANDARD = f"""
std_base AS (
  SELECT game_id, name, {_STANDARD_DATE} AS release_date, {_PASS}, {_RATIO} AS pn_ratio FROM kept
),
s AS (
  SELECT game_id, name, release_date, {_PASS},
         datediff('day', release_date, current_date) / 365.0 AS game_age,
         CASE WHEN price < 10 THEN 'Low' WHEN price >= 10 AND price <= 50 THEN 'Medium' ELSE 'High' END
           AS price_category,
         pn_ratio,
         CASE WHEN pn_ratio >= 10 AND achievements > 100 THEN 'Elite'
              WHEN pn_ratio >= 5 AND achievements > 50 THEN 'Popular'
              WHEN pn_ratio >= 2 AND achievements > 20 THEN 'Rising'
              WHEN pn_ratio >= 1 THEN 'Average'
              ELSE 'Niche' END AS popularity_tier
  FROM std_base
)"""

# The refresh export's rows: null prices stay, three date forms, rounded age,
# right-closed bands and ratio-only tiers.
REFRESH = f"""
refresh_kept AS (SELECT * FROM cleaned WHERE price IS NULL OR price <> (SELECT max(price) FROM cleaned)),
refresh_base AS (
  SELECT game_id, name, {_REFRESH_DATE} AS release_date, {_PASS}, {_RATIO} AS pn_ratio FROM refresh_kept
),
r AS (
  SELECT game_id, name, release_date, {_PASS},
         round(datediff('day', release_date, current_date) / 365.0, 2) AS game_age,
         CASE WHEN price <= 10 THEN 'Low' WHEN price <= 50 THEN 'Medium' WHEN price > 50 THEN 'High' END
           AS price_category,
         pn_ratio,
         CASE WHEN pn_ratio < 1 THEN 'Niche' WHEN pn_ratio < 2 THEN 'Average' WHEN pn_ratio < 5 THEN 'Rising'
              WHEN pn_ratio < 10 THEN 'Popular' WHEN pn_ratio >= 10 THEN 'Elite' END AS popularity_tier
  FROM refresh_base
)"""

_RAW_NAMES = [n for n, _ in RAW_COLUMNS]
_CHANGED = ["name", "release_date", "price", "positive", "negative", "recommendations", "achievements", "dlc_count"]

# The snapshot with the change feed applied (changes up to {until}).
MERGED = """
feed1 AS (SELECT * FROM catalogue_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
feed_ok AS (
  SELECT *, lower(trim(change_type, ' ')) AS kind FROM feed1
  WHERE lower(trim(change_type, ' ')) IN ('upsert', 'delete')
    AND NOT coalesce(price < 0 OR positive < 0 OR negative < 0 OR recommendations < 0
                     OR achievements < 0 OR dlc_count < 0, false)
    AND NOT coalesce(delivered_at < changed_at, false)
    AND changed_at <= {until}
),
winner AS (
  SELECT * FROM feed_ok QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY changed_at DESC, seq DESC) = 1
),
base AS (SELECT DISTINCT * FROM games_raw),
merged AS (
  SELECT {updated} FROM base LEFT JOIN winner w USING (game_id) WHERE w.kind IS NULL OR w.kind = 'upsert'
  UNION ALL
  SELECT {inserted} FROM winner w WHERE w.kind = 'upsert' AND w.game_id NOT IN (SELECT game_id FROM base)
)""".format(
    until="{until}",
    updated=", ".join(
        f"CASE WHEN w.kind IS NOT NULL THEN w.{c} ELSE base.{c} END AS {c}" if c in _CHANGED else f"base.{c}"
        for c in _RAW_NAMES
    ),
    inserted=", ".join(
        f"w.{c}" if c in _CHANGED or c == "game_id" else f"CAST(NULL AS {t}) AS {c}"
        for c, t in [
            (n, {"LongType": "BIGINT", "StringType": "VARCHAR", "DoubleType": "DOUBLE", "IntegerType": "INTEGER",
                 "BooleanType": "BOOLEAN"}[type(dt).__name__])
            for n, dt in RAW_COLUMNS
        ]
    ),
)

FEED_UNTIL_ALL = "TIMESTAMPTZ '9999-12-31 00:00:00+00'"
FEED_UNTIL_DEFAULT = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

REVIEWS_UNIQUE = """
rv AS (SELECT * FROM user_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_id) = 1)"""


def with_ctes(body: str, *ctes: str, raw: str = "games_raw") -> str:
    """A statement: the CTEs (reading the raw catalogue from ``raw``), then ``body``."""
    return "WITH " + ",".join(c.replace("{raw}", raw) for c in ctes) + "\n" + body


def standard(body: str) -> str:
    """A statement over ``s``, the transformed catalogue under the standard rules."""
    return with_ctes(body, CLEANED, KEPT, STANDARD)


def _null_profile(table: str, columns: list[str], ctes: tuple[str, ...] = ()) -> str:
    parts = [
        f"SELECT {i + 1} AS position, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
        f"AS null_count FROM {table}"
        for i, c in enumerate(columns)
    ]
    body = "\nUNION ALL\n".join(parts)
    return with_ctes(body, *ctes) if ctes else body


AVG_PRICE_BY_TIER = standard("SELECT popularity_tier, avg(price) AS avg_price FROM s GROUP BY 1")
GAMES_BY_TIER = standard("SELECT popularity_tier, CAST(count(name) AS BIGINT) AS num_games FROM s GROUP BY 1")
RELEASES_BY_MONTH = standard(
    "SELECT CAST(month(release_date) AS INTEGER) AS release_month, CAST(count(name) AS BIGINT) AS games_per_month "
    "FROM s GROUP BY 1 ORDER BY 1 NULLS FIRST"
)
TOP_AGES_BY_ACHIEVEMENTS = standard(
    "SELECT CAST(row_number() OVER (ORDER BY avg_achievements DESC NULLS LAST, game_age ASC NULLS FIRST) AS INTEGER) "
    "AS rank, game_age, avg_achievements FROM (SELECT game_age, avg(achievements) AS avg_achievements FROM s GROUP BY 1) "
    "ORDER BY rank LIMIT 10"
)
FREE_VS_PAID_RATINGS = standard(
    "SELECT CASE WHEN price = 0 THEN 'Free' ELSE 'Paid' END AS is_free, avg(positive) AS avg_positive_ratings "
    "FROM s GROUP BY 1"
)
_GENRE_MEANS = (
    "SELECT g.genre, (SELECT avg(price) FROM s WHERE list_contains(string_split(s.genres, ','), g.genre)) "
    "AS avg_price FROM genre_list g"
)
AVG_PRICE_BY_GENRE = standard(_GENRE_MEANS)
TOP_GENRES_BY_PRICE = standard(
    "SELECT CAST(row_number() OVER (ORDER BY avg_price DESC NULLS LAST, genre ASC) AS INTEGER) AS rank, genre, "
    f"avg_price FROM ({_GENRE_MEANS}) ORDER BY rank LIMIT 10"
)
TOP_RECOMMENDED = standard(
    "SELECT CAST(row_number() OVER (ORDER BY recommendations DESC NULLS LAST, name ASC) AS INTEGER) AS rank, "
    "name AS Name, recommendations AS Recommendations FROM s ORDER BY rank LIMIT 10"
)
MONTHLY_PRICE_CHANGE = standard(
    "SELECT ReleaseMonth, AvgPrice, AvgPrice - lag(AvgPrice) OVER (ORDER BY ReleaseMonth ASC NULLS FIRST) "
    "AS MonthOverMonthGrowth FROM (SELECT strftime(release_date, '%Y-%m') AS ReleaseMonth, avg(price) AS AvgPrice "
    "FROM s WHERE price > 0 GROUP BY 1) ORDER BY ReleaseMonth NULLS FIRST"
)
_TOKENS = "SELECT unnest(string_split(categories, ',')) AS token FROM s"
TOP_CATEGORIES = standard(
    "SELECT CAST(row_number() OVER (ORDER BY GameCount DESC, token ASC) AS INTEGER) AS rank, "
    "trim(token, ' ') AS Category, GameCount FROM "
    f"(SELECT token, CAST(count(*) AS BIGINT) AS GameCount FROM ({_TOKENS}) GROUP BY token) ORDER BY rank LIMIT 10"
)
TOP_CATEGORIES_MERGED = standard(
    "SELECT CAST(row_number() OVER (ORDER BY GameCount DESC, Category ASC) AS INTEGER) AS rank, Category, GameCount "
    f"FROM (SELECT trim(token, ' ') AS Category, CAST(count(*) AS BIGINT) AS GameCount FROM ({_TOKENS}) GROUP BY 1) "
    "ORDER BY rank LIMIT 10"
)
_PLATFORM = (
    "CASE WHEN concat_ws(', ', CASE WHEN windows THEN 'Windows' END, CASE WHEN mac THEN 'Mac' END, "
    "CASE WHEN linux THEN 'Linux' END) = '' THEN 'Other' ELSE concat_ws(', ', CASE WHEN windows THEN 'Windows' END, "
    "CASE WHEN mac THEN 'Mac' END, CASE WHEN linux THEN 'Linux' END) END"
)
PLATFORM_COUNTS = standard(
    f"SELECT {_PLATFORM} AS Platforms, CAST(count(*) AS BIGINT) AS GameCount FROM s GROUP BY 1 "
    "ORDER BY GameCount DESC, Platforms ASC"
)
TOP_ENGAGEMENT = standard(
    "SELECT CAST(row_number() OVER (ORDER BY EngagementRate DESC, Name ASC) AS INTEGER) AS rank, Name, EngagementRate "
    "FROM (SELECT name AS Name, CAST(positive AS DOUBLE) / (CAST(positive AS BIGINT) + negative) * 100 AS EngagementRate "
    "FROM s WHERE CAST(positive AS BIGINT) + negative > 0) ORDER BY rank LIMIT 10"
)
RECOMMENDATIONS_BY_DLC = standard(
    "SELECT dlc_count, avg(recommendations) AS AvgRecommendations FROM s GROUP BY 1 ORDER BY 1 NULLS FIRST LIMIT 10"
)
CATEGORY_TOKENS = standard(
    "SELECT game_id, CAST(i AS INTEGER) AS position, toks[i] AS token, trim(toks[i], ' ') AS category "
    "FROM (SELECT game_id, toks, unnest(range(1, len(toks) + 1)) AS i "
    "FROM (SELECT game_id, string_split(categories, ',') AS toks FROM s))"
)
GAMES_WITH_GENRE = standard(
    "SELECT game_id, name, price, genres FROM s WHERE list_contains(string_split(genres, ','), 'Indie')"
)
UNLISTED_GENRE_TOKENS = standard(
    "SELECT genre_token, CAST(count(*) AS BIGINT) AS games FROM (SELECT DISTINCT rid, trim(tok, ' ') AS genre_token "
    "FROM (SELECT rid, unnest(string_split(genres, ',')) AS tok FROM (SELECT row_number() OVER () AS rid, genres FROM s))) "
    "WHERE genre_token NOT IN (SELECT genre FROM genre_list) GROUP BY 1"
)
MARKET_SUMMARY = standard(
    "SELECT CAST(count(*) AS BIGINT) AS games, CAST(sum(recommendations) AS BIGINT) AS total_recommendations, "
    "avg(price) AS mean_price, count(*) FILTER (WHERE price < 10) / count(*) AS share_under_10 FROM s"
)
FREE_VS_PAID_UPLIFT = standard(
    "SELECT measure, free_mean, paid_mean, CASE WHEN paid_mean IS NOT NULL AND paid_mean <> 0 "
    "THEN free_mean / paid_mean - 1 END AS uplift FROM ("
    "SELECT 'positive' AS measure, avg(positive) FILTER (WHERE price = 0) AS free_mean, "
    "avg(positive) FILTER (WHERE price > 0) AS paid_mean FROM s UNION ALL "
    "SELECT 'playtime', avg(playtime) FILTER (WHERE price = 0), avg(playtime) FILTER (WHERE price > 0) FROM s)"
)
PLATFORM_SHARE = standard(
    "SELECT Platforms, GameCount, GameCount / sum(GameCount) OVER () AS share, "
    "CASE WHEN Platforms = 'Other' THEN 'none' WHEN Platforms LIKE '%,%' THEN 'cross-platform' ELSE 'exclusive' END "
    f"AS kind FROM (SELECT {_PLATFORM} AS Platforms, CAST(count(*) AS BIGINT) AS GameCount FROM s GROUP BY 1) "
    "ORDER BY GameCount DESC, Platforms ASC"
)
GAMES_BY_PRICE_CATEGORY = standard(
    "SELECT price_category, games, games / sum(games) OVER () AS share FROM "
    "(SELECT price_category, CAST(count(*) AS BIGINT) AS games FROM s GROUP BY 1)"
)
RELEASE_SEASONALITY = standard(
    "SELECT release_month, releases, avg_price, avg_price / (sum(psum) OVER () / sum(pn) OVER ()) - 1 "
    "AS relative_price FROM (SELECT CAST(month(release_date) AS INTEGER) AS release_month, "
    "CAST(count(*) AS BIGINT) AS releases, avg(price) AS avg_price, sum(price) AS psum, count(price) AS pn "
    "FROM s WHERE release_date IS NOT NULL GROUP BY 1) ORDER BY 1"
)
REGRESSION_R2 = standard(
    "SELECT CAST(count(*) AS BIGINT) AS rows, CASE WHEN sum((price - m) * (price - m)) > 0 THEN "
    "1 - sum((price - p) * (price - p)) / sum((price - m) * (price - m)) END AS r2 FROM "
    "(SELECT price, 2 + 0.01 * coalesce(achievements, 0) + 0.5 * coalesce(dlc_count, 0) AS p, "
    "avg(price) OVER () AS m FROM s)"
)

TRANSFORMED_TABLE = standard("SELECT * FROM s")
REFRESH_EXPORT = with_ctes("SELECT * FROM r ORDER BY price DESC NULLS LAST, game_id, name", CLEANED, REFRESH)

NULL_PROFILE = _null_profile("games_raw", _RAW_NAMES)
NULL_PROFILE_AFTER_CLEANING = _null_profile("cleaned", CLEAN_COLUMNS, (CLEANED,))
IMPUTED_VALUE_COUNTS = (
    "WITH passed AS (SELECT * FROM games_raw WHERE name IS NOT NULL AND full_audio_languages IS NOT NULL "
    "AND header_image IS NOT NULL AND metacritic_score IS NOT NULL AND negative IS NOT NULL "
    "AND recommendations IS NOT NULL)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, '{v}' AS fill_value, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
        "AS imputed FROM passed"
        for c, v in [
            ("movies", "No movies"),
            ("developers", "Unknown"),
            ("publishers", "Unknown"),
            ("categories", "Unknown"),
            ("genres", "Unknown"),
        ]
    )
)
PRICE_SUMMARY = with_ctes(
    "SELECT 'before' AS stage, avg(price) AS mean, stddev_samp(price) AS stddev, min(price) AS min, "
    "max(price) AS max FROM cleaned UNION ALL SELECT 'after', avg(price), stddev_samp(price), min(price), "
    "max(price) FROM kept",
    CLEANED,
    KEPT,
)
TOP_PRICED_GAMES = with_ctes(
    "SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, name ASC) AS INTEGER) AS rank, name, price "
    "FROM cleaned ORDER BY rank LIMIT 10",
    CLEANED,
)
_ALL_CLEAN = ", ".join(CLEAN_COLUMNS)
DUPLICATE_ROWS = with_ctes(
    f"SELECT {_ALL_CLEAN}, CAST(count(*) AS BIGINT) AS count FROM kept GROUP BY ALL HAVING count(*) > 1",
    CLEANED,
    KEPT,
)
DUPLICATE_ROW_COUNT = with_ctes(
    f"SELECT CAST(count(*) AS BIGINT) AS duplicate_groups FROM (SELECT {_ALL_CLEAN} FROM kept GROUP BY ALL "
    "HAVING count(*) > 1)",
    CLEANED,
    KEPT,
)
DUPLICATE_NAME_COUNT = with_ctes(
    "SELECT CAST(count(*) AS BIGINT) AS duplicate_names FROM (SELECT name FROM kept GROUP BY 1 HAVING count(*) > 1)",
    CLEANED,
    KEPT,
)
RELEASE_DATE_PARSE = (
    f"SELECT game_id, release_date AS release_date_text, {_STANDARD_DATE} AS standard_date, "
    f"{_REFRESH_DATE} AS refresh_date FROM games_raw"
)
CATALOGUE_QUARANTINE = with_ctes(
    "SELECT game_id, name, price, reason FROM (SELECT game_id, name, price, CASE "
    "WHEN name IS NULL OR full_audio_languages IS NULL OR header_image IS NULL OR metacritic_score IS NULL "
    "OR negative IS NULL OR recommendations IS NULL THEN 'missing_required' "
    "WHEN price IS NULL THEN 'missing_price' "
    "WHEN price = (SELECT max(price) FROM cleaned) THEN 'price_outlier' END AS reason FROM games_raw) "
    "WHERE reason IS NOT NULL",
    CLEANED,
)
PROFILE_DISAGREEMENTS = with_ctes(
    "SELECT a.game_id, a.release_date AS standard_release_date, b.release_date AS refresh_release_date, "
    "a.price_category AS standard_price_category, b.price_category AS refresh_price_category, "
    "a.popularity_tier AS standard_tier, b.popularity_tier AS refresh_tier "
    "FROM (SELECT DISTINCT * FROM s) a JOIN (SELECT DISTINCT * FROM r) b USING (game_id) "
    "WHERE a.release_date IS DISTINCT FROM b.release_date OR a.price_category IS DISTINCT FROM b.price_category "
    "OR a.popularity_tier IS DISTINCT FROM b.popularity_tier",
    CLEANED,
    KEPT,
    STANDARD,
    REFRESH,
)

_MERGED_ALL = MERGED.replace("{until}", FEED_UNTIL_ALL)
CATALOGUE_FEED_UPSERT = with_ctes("SELECT * FROM merged", _MERGED_ALL)
CATALOGUE_AS_OF = with_ctes("SELECT * FROM merged", MERGED.replace("{until}", FEED_UNTIL_DEFAULT))
MARKET_SUMMARY_CURRENT = with_ctes(
    "SELECT CAST(count(*) AS BIGINT) AS games, CAST(sum(recommendations) AS BIGINT) AS total_recommendations, "
    "avg(price) AS mean_price, count(*) FILTER (WHERE price < 10) / count(*) AS share_under_10 FROM s",
    _MERGED_ALL,
    CLEANED,
    KEPT,
    STANDARD,
    raw="merged",
)
DAILY_REFRESH_INCREMENTAL = with_ctes(
    "SELECT * FROM r ORDER BY price DESC NULLS LAST, game_id, name", _MERGED_ALL, CLEANED, REFRESH, raw="merged"
)
FEED_REDELIVERY_DEDUP = "SELECT * FROM catalogue_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1"
FEED_CHANGE_VALIDATION = (
    "SELECT seq, game_id, reason FROM (SELECT seq, game_id, CASE "
    "WHEN NOT coalesce(lower(trim(change_type, ' ')) IN ('upsert', 'delete'), false) THEN 'bad_change_type' "
    "WHEN coalesce(price < 0 OR positive < 0 OR negative < 0 OR recommendations < 0 OR achievements < 0 "
    "OR dlc_count < 0, false) THEN 'negative_value' "
    "WHEN delivered_at < changed_at THEN 'delivered_before_change' END AS reason "
    f"FROM ({FEED_REDELIVERY_DEDUP})) WHERE reason IS NOT NULL"
)
FEED_LATE_CHANGES = (
    "SELECT CAST(timezone('UTC', delivered_at) AS DATE) AS delivery_date, CAST(count(*) AS BIGINT) AS deliveries, "
    "CAST(count(*) FILTER (WHERE epoch_us(delivered_at) - epoch_us(changed_at) > CAST(86400000000 AS BIGINT)) AS BIGINT) "
    "AS late, max((epoch_us(delivered_at) - epoch_us(changed_at)) / 3600000000.0) AS max_lag_hours "
    f"FROM ({FEED_REDELIVERY_DEDUP}) GROUP BY 1 ORDER BY 1"
)
FEED_PRICE_CHANGES = (
    "SELECT game_id, seq, changed_at, price, lag(price) OVER w AS previous_price, price - lag(price) OVER w "
    f"AS price_change FROM ({FEED_REDELIVERY_DEDUP}) WHERE lower(trim(change_type, ' ')) = 'upsert' "
    "AND price IS NOT NULL WINDOW w AS (PARTITION BY game_id ORDER BY changed_at, seq)"
)

REVIEW_DEDUP = with_ctes("SELECT * FROM rv", REVIEWS_UNIQUE)
REVIEW_COUNTS_RECONCILE = with_ctes(
    "SELECT game_id, c.game_id IS NOT NULL AS in_catalogue, c.rec AS catalogue_recommendations, "
    "CAST(coalesce(v.n, 0) AS BIGINT) AS reviews, CAST(coalesce(v.pos, 0) AS BIGINT) AS recommended, "
    "c.rec - coalesce(v.pos, 0) AS difference "
    "FROM (SELECT game_id, CAST(max(recommendations) AS BIGINT) AS rec FROM games_raw GROUP BY 1) c "
    "FULL JOIN (SELECT game_id, count(*) AS n, count(*) FILTER (WHERE is_recommended) AS pos FROM rv GROUP BY 1) v "
    "USING (game_id)",
    REVIEWS_UNIQUE,
)
REVIEW_ENGAGEMENT_BY_PRICE_MODEL = with_ctes(
    "SELECT CASE WHEN g.price = 0 THEN 'Free' ELSE 'Paid' END AS is_free, CAST(count(*) AS BIGINT) AS reviews, "
    "count(*) FILTER (WHERE is_recommended) / count(*) AS recommended_share, "
    "avg(CASE WHEN hours >= 0 THEN hours END) AS avg_hours "
    "FROM rv JOIN (SELECT game_id, min(price) AS price FROM games_raw GROUP BY 1) g USING (game_id) GROUP BY 1",
    REVIEWS_UNIQUE,
)
REVIEW_SHARE_BY_GENRE = with_ctes(
    "SELECT l.genre, CAST(count(t.game_id) AS BIGINT) AS reviews, "
    "CASE WHEN count(t.game_id) > 0 THEN count(t.game_id) FILTER (WHERE t.is_recommended) / count(t.game_id) END "
    "AS recommended_share FROM genre_list l LEFT JOIN ("
    "SELECT rv.game_id, rv.is_recommended, g.genres FROM rv JOIN "
    "(SELECT game_id, coalesce(min(genres), 'Unknown') AS genres FROM games_raw GROUP BY 1) g USING (game_id)) t "
    "ON list_contains(string_split(t.genres, ','), l.genre) GROUP BY 1",
    REVIEWS_UNIQUE,
)
REVIEW_MONTHLY_SENTIMENT = with_ctes(
    "SELECT month, reviews, share AS recommended_share, share - lag(share) OVER (ORDER BY month) AS share_change "
    "FROM (SELECT strftime(timezone('UTC', posted_at), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS reviews, "
    "count(*) FILTER (WHERE is_recommended) / count(*) AS share FROM rv GROUP BY 1) ORDER BY month",
    REVIEWS_UNIQUE,
)
TOP_REVIEWED_GAMES_MONTHLY = with_ctes(
    "SELECT month, CAST(rank AS INTEGER) AS rank, game_id, reviews FROM (SELECT month, game_id, reviews, "
    "row_number() OVER (PARTITION BY month ORDER BY reviews DESC, game_id ASC) AS rank FROM "
    "(SELECT strftime(timezone('UTC', posted_at), '%Y-%m') AS month, game_id, CAST(count(*) AS BIGINT) AS reviews "
    "FROM rv GROUP BY 1, 2)) WHERE rank <= 10",
    REVIEWS_UNIQUE,
)
REVIEW_ORPHANS = with_ctes(
    "SELECT game_id, CAST(count(*) AS BIGINT) AS reviews, min(posted_at) AS first_posted, "
    "max(posted_at) AS last_posted FROM rv WHERE game_id NOT IN (SELECT game_id FROM games_raw) GROUP BY 1",
    REVIEWS_UNIQUE,
)
REVIEW_DAILY_COUNTS = with_ctes(
    "SELECT game_id, CAST(timezone('UTC', posted_at) AS DATE) AS review_date, CAST(count(*) AS BIGINT) AS reviews, "
    "CAST(count(*) FILTER (WHERE is_recommended) AS BIGINT) AS recommended FROM rv GROUP BY 1, 2",
    REVIEWS_UNIQUE,
)
RAW_CATALOGUE = "SELECT * FROM games_raw"
DEVELOPER_MARKET_SHARE = with_ctes(
    "SELECT d.developer, d.games, d.avg_price, d.games / (SELECT count(*) FROM s) AS share_of_games, "
    "CAST(coalesce(r.reviews, 0) AS BIGINT) AS reviews FROM "
    "(SELECT developer, CAST(count(*) AS BIGINT) AS games, avg(price) AS avg_price FROM "
    "(SELECT DISTINCT rid, game_id, price, trim(tok, ' ') AS developer FROM "
    "(SELECT rid, game_id, price, unnest(string_split(developers, ',')) AS tok FROM "
    "(SELECT row_number() OVER () AS rid, * FROM s))) GROUP BY 1) d "
    "LEFT JOIN (SELECT developer, sum(n) AS reviews FROM "
    "(SELECT DISTINCT game_id, trim(unnest(string_split(developers, ',')), ' ') AS developer FROM s) gd "
    "JOIN (SELECT game_id, count(*) AS n FROM rv GROUP BY 1) c USING (game_id) GROUP BY 1) r USING (developer)",
    CLEANED,
    KEPT,
    STANDARD,
    REVIEWS_UNIQUE,
)
GENRE_RELEASE_TREND = standard(
    "SELECT genre, CAST(year(release_date) AS INTEGER) AS release_year, CAST(count(*) AS BIGINT) AS releases, "
    "avg(price) AS avg_price FROM (SELECT DISTINCT rid, genre, release_date, price FROM "
    "(SELECT rid, release_date, price, unnest(string_split(genres, ',')) AS genre FROM "
    "(SELECT row_number() OVER () AS rid, * FROM s WHERE release_date IS NOT NULL))) "
    "WHERE genre IN (SELECT genre FROM genre_list) GROUP BY 1, 2 ORDER BY 1, 2"
)
PRICE_BAND_BY_PLATFORM = standard(
    f"SELECT {_PLATFORM} AS Platforms, CAST(count(*) FILTER (WHERE price_category = 'Low') AS BIGINT) AS Low, "
    "CAST(count(*) FILTER (WHERE price_category = 'Medium') AS BIGINT) AS Medium, "
    "CAST(count(*) FILTER (WHERE price_category = 'High') AS BIGINT) AS High, "
    "CAST(count(*) AS BIGINT) AS games FROM s GROUP BY 1"
)
REVIEW_LANGUAGE_MIX = with_ctes(
    "SELECT month, language, reviews, rec / reviews AS recommended_share, "
    "reviews / sum(reviews) OVER (PARTITION BY month) AS share_of_month FROM "
    "(SELECT strftime(timezone('UTC', posted_at), '%Y-%m') AS month, language, CAST(count(*) AS BIGINT) AS reviews, "
    "count(*) FILTER (WHERE is_recommended) AS rec FROM rv GROUP BY 1, 2)",
    REVIEWS_UNIQUE,
)


PLAYER_RETENTION = """
WITH months AS (
  SELECT DISTINCT user_id, date_trunc('month', posted_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS month FROM user_reviews
),
firsts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS players FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_later,
       any_value(players) AS players, count(*) AS active, count(*) / any_value(players) AS retained_share
FROM months JOIN firsts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month"""
AUDIENCE_OVERLAP = """
WITH fans AS (SELECT DISTINCT user_id, game_id FROM user_reviews WHERE is_recommended),
sizes AS (SELECT game_id, count(*) AS n FROM fans GROUP BY game_id),
shared AS (
  SELECT a.game_id, b.game_id AS other_game_id, count(*) AS shared_fans
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.game_id <> b.game_id GROUP BY 1, 2
),
pairs AS (
  SELECT shared.*, shared_fans / (x.n + y.n - shared_fans) AS overlap
  FROM shared JOIN sizes x ON x.game_id = shared.game_id JOIN sizes y ON y.game_id = other_game_id
)
SELECT game_id, CAST(row_number() OVER (PARTITION BY game_id ORDER BY overlap DESC, other_game_id) AS INTEGER) AS rank,
       other_game_id, shared_fans, overlap
FROM pairs QUALIFY rank <= 10"""
PRICE_CHANGE_RESPONSE = with_ctes(
    """
SELECT c.seq, c.game_id, c.changed_at, c.previous_price, c.price,
       count(*) FILTER (rv.posted_at < c.changed_at) AS reviews_before,
       count(*) FILTER (rv.posted_at >= c.changed_at) AS reviews_after,
       avg(CAST(rv.is_recommended AS INTEGER)) FILTER (rv.posted_at < c.changed_at) AS recommended_share_before,
       avg(CAST(rv.is_recommended AS INTEGER)) FILTER (rv.posted_at >= c.changed_at) AS recommended_share_after
FROM c LEFT JOIN rv ON rv.game_id = c.game_id AND rv.posted_at >= c.changed_at - INTERVAL 720 HOUR
                   AND rv.posted_at < c.changed_at + INTERVAL 720 HOUR
GROUP BY ALL""",
    REVIEWS_UNIQUE,
    f" c AS (SELECT * FROM ({FEED_PRICE_CHANGES}) WHERE price_change <> 0)",
)
RELEASE_COMPETITION = with_ctes(
    """
SELECT d.game_id, d.release_date, d.genre,
       (SELECT count(*) FROM d e WHERE e.genre = d.genre AND e.game_id <> d.game_id
          AND e.release_date BETWEEN d.release_date - 14 AND d.release_date + 14) AS rivals,
       count(rv.review_id) AS first_reviews, avg(CAST(rv.is_recommended AS INTEGER)) AS recommended_share
FROM d LEFT JOIN rv ON rv.game_id = d.game_id AND (rv.posted_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE >= d.release_date
                   AND (rv.posted_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE < d.release_date + 30
GROUP BY ALL""",
    CLEANED,
    KEPT,
    STANDARD,
    REVIEWS_UNIQUE,
    """ d AS (
  SELECT DISTINCT game_id, release_date, genre FROM (SELECT *, unnest(string_split(genres, ',')) AS genre FROM s)
  WHERE release_date IS NOT NULL AND genre IN (SELECT genre FROM genre_list)
)""",
)


def _stacked(parts: list[tuple[str, str, str, str, str | None]]) -> str:
    """Stack reports (name, SQL body over s, label, value, order or None) as report rows."""
    selects = []
    for name, body, label, value, order in parts:
        rank = f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER)" if order else "CAST(NULL AS INTEGER)"
        selects.append(
            f"SELECT '{name}' AS report, {rank} AS rank, CAST({label} AS VARCHAR) AS label, "
            f"CAST({value} AS DOUBLE) AS value FROM ({body})"
        )
    return "\nUNION ALL\n".join(selects)


def _body(sql: str) -> str:
    """The final SELECT of a statement built by ``standard``."""
    return sql[len(standard("")) :]


MARKET_REPORT_DATAFRAME = standard(
    _stacked(
        [
            ("avg_price_by_tier", _body(AVG_PRICE_BY_TIER), "popularity_tier", "avg_price", None),
            ("games_by_tier", _body(GAMES_BY_TIER), "popularity_tier", "num_games", None),
            (
                "releases_by_month",
                "SELECT CAST(month(release_date) AS INTEGER) AS release_month, count(name) AS games_per_month "
                "FROM s GROUP BY 1",
                "release_month",
                "games_per_month",
                "release_month ASC NULLS FIRST",
            ),
            ("top_ages_by_achievements", _body(TOP_AGES_BY_ACHIEVEMENTS), "game_age", "avg_achievements", "rank"),
            ("free_vs_paid_ratings", _body(FREE_VS_PAID_RATINGS), "is_free", "avg_positive_ratings", None),
            ("top_genres_by_price", _body(TOP_GENRES_BY_PRICE), "genre", "avg_price", "rank"),
        ]
    )
)
MARKET_REPORT_SQL = standard(
    _stacked(
        [
            ("top_recommended", _body(TOP_RECOMMENDED), "Name", "Recommendations", "rank"),
            (
                "monthly_price_change",
                _body(MONTHLY_PRICE_CHANGE),
                "ReleaseMonth",
                "MonthOverMonthGrowth",
                "ReleaseMonth ASC NULLS FIRST",
            ),
            ("top_categories", _body(TOP_CATEGORIES), "Category", "GameCount", "rank"),
            ("platform_counts", _body(PLATFORM_COUNTS), "Platforms", "GameCount", "GameCount DESC, Platforms ASC"),
            ("top_engagement", _body(TOP_ENGAGEMENT), "Name", "EngagementRate", "rank"),
            (
                "recommendations_by_dlc",
                _body(RECOMMENDATIONS_BY_DLC),
                "dlc_count",
                "AvgRecommendations",
                "dlc_count ASC NULLS FIRST",
            ),
        ]
    )
)


def all_queries() -> dict[str, str]:
    """Statement per job name, for every job whose result SQL can state."""
    return {
        "avg_price_by_tier": AVG_PRICE_BY_TIER,
        "games_by_tier": GAMES_BY_TIER,
        "releases_by_month": RELEASES_BY_MONTH,
        "top_ages_by_achievements": TOP_AGES_BY_ACHIEVEMENTS,
        "free_vs_paid_ratings": FREE_VS_PAID_RATINGS,
        "avg_price_by_genre": AVG_PRICE_BY_GENRE,
        "top_genres_by_price": TOP_GENRES_BY_PRICE,
        "top_recommended": TOP_RECOMMENDED,
        "monthly_price_change": MONTHLY_PRICE_CHANGE,
        "top_categories": TOP_CATEGORIES,
        "top_categories_merged": TOP_CATEGORIES_MERGED,
        "platform_counts": PLATFORM_COUNTS,
        "top_engagement": TOP_ENGAGEMENT,
        "recommendations_by_dlc": RECOMMENDATIONS_BY_DLC,
        "category_tokens": CATEGORY_TOKENS,
        "games_with_genre": GAMES_WITH_GENRE,
        "unlisted_genre_tokens": UNLISTED_GENRE_TOKENS,
        "market_report_dataframe": MARKET_REPORT_DATAFRAME,
        "market_report_sql": MARKET_REPORT_SQL,
        "market_summary": MARKET_SUMMARY,
        "market_summary_current": MARKET_SUMMARY_CURRENT,
        "free_vs_paid_uplift": FREE_VS_PAID_UPLIFT,
        "platform_share": PLATFORM_SHARE,
        "games_by_price_category": GAMES_BY_PRICE_CATEGORY,
        "release_seasonality": RELEASE_SEASONALITY,
        "regression_r2": REGRESSION_R2,
        "catalogue_transform_standard": TRANSFORMED_TABLE,
        "transformed_csv_reload": TRANSFORMED_TABLE,
        "dashboard_manifest_read": TRANSFORMED_TABLE,
        "catalogue_refresh_daily": REFRESH_EXPORT,
        "null_profile": NULL_PROFILE,
        "null_profile_after_cleaning": NULL_PROFILE_AFTER_CLEANING,
        "imputed_value_counts": IMPUTED_VALUE_COUNTS,
        "price_summary": PRICE_SUMMARY,
        "top_priced_games": TOP_PRICED_GAMES,
        "duplicate_rows": DUPLICATE_ROWS,
        "duplicate_row_count": DUPLICATE_ROW_COUNT,
        "duplicate_name_count": DUPLICATE_NAME_COUNT,
        "release_date_parse": RELEASE_DATE_PARSE,
        "catalogue_quarantine": CATALOGUE_QUARANTINE,
        "profile_disagreements": PROFILE_DISAGREEMENTS,
        "catalogue_feed_upsert": CATALOGUE_FEED_UPSERT,
        "catalogue_feed_stream_upsert": CATALOGUE_FEED_UPSERT,
        "catalogue_as_of": CATALOGUE_AS_OF,
        "daily_refresh_incremental": DAILY_REFRESH_INCREMENTAL,
        "feed_redelivery_dedup": FEED_REDELIVERY_DEDUP,
        "feed_change_validation": FEED_CHANGE_VALIDATION,
        "feed_late_changes": FEED_LATE_CHANGES,
        "feed_price_changes": FEED_PRICE_CHANGES,
        "review_dedup": REVIEW_DEDUP,
        "review_stream_dedup": REVIEW_DEDUP,
        "review_counts_reconcile": REVIEW_COUNTS_RECONCILE,
        "review_engagement_by_price_model": REVIEW_ENGAGEMENT_BY_PRICE_MODEL,
        "review_share_by_genre": REVIEW_SHARE_BY_GENRE,
        "review_monthly_sentiment": REVIEW_MONTHLY_SENTIMENT,
        "top_reviewed_games_monthly": TOP_REVIEWED_GAMES_MONTHLY,
        "review_orphans": REVIEW_ORPHANS,
        "review_daily_counts_stream": REVIEW_DAILY_COUNTS,
        "quoted_csv_ingest": RAW_CATALOGUE,
        "developer_market_share": DEVELOPER_MARKET_SHARE,
        "review_language_mix": REVIEW_LANGUAGE_MIX,
        "genre_release_trend": GENRE_RELEASE_TREND,
        "price_band_by_platform": PRICE_BAND_BY_PLATFORM,
        "player_retention": PLAYER_RETENTION,
        "audience_overlap": AUDIENCE_OVERLAP,
        "price_change_response": PRICE_CHANGE_RESPONSE,
        "release_competition": RELEASE_COMPETITION,
    }
