"""What the reports return, stated independently as DuckDB SQL over the input tables.

Each constant is a complete query over views named like the input tables
(``raw_videos``, ``raw_channels``, ``raw_search``, ``brand_catalog``, ...). The
run time is derived the same way the reports derive it by default: 08:00 UTC on
the day after the latest video snapshot. Tests run these statements and compare
their rows with the Spark reports.
"""

from __future__ import annotations

# Derived tables shared by the statements below, as common table expressions.
LAYERS = r"""
WITH
run_time AS (
  SELECT (date_diff('day', DATE '1970-01-01', max(ingested_date)) + 1) * 86400 + 8 * 3600 AS as_of_epoch
  FROM raw_videos WHERE id IS NOT NULL
),
stg_videos AS (
  SELECT id AS video_id, snippet.channelId AS channel_id, snippet.title AS video_title,
         snippet.description AS description, snippet.publishedAt AS published_at,
         snippet.channelTitle AS channel_title, snippet.categoryId AS category_id,
         snippet.defaultAudioLanguage AS audio_language, contentDetails.duration AS duration_iso,
         contentDetails.definition AS definition,
         CAST(statistics.viewCount AS BIGINT) AS view_count,
         CAST(statistics.likeCount AS BIGINT) AS like_count,
         CAST(statistics.commentCount AS BIGINT) AS comment_count,
         ingested_date
  FROM raw_videos
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id, ingested_date
    ORDER BY _loaded_at DESC, CAST(statistics.viewCount AS BIGINT) DESC NULLS LAST,
             CAST(statistics.likeCount AS BIGINT) DESC NULLS LAST,
             CAST(statistics.commentCount AS BIGINT) DESC NULLS LAST) = 1
),
stg_channels AS (
  SELECT id AS channel_id, _handle AS handle, snippet.title AS channel_title,
         snippet.description AS description, snippet.customUrl AS custom_url, snippet.country AS country,
         snippet.publishedAt AS channel_published_at,
         CAST(statistics.subscriberCount AS BIGINT) AS subscriber_count,
         CAST(statistics.viewCount AS BIGINT) AS total_view_count,
         CAST(statistics.videoCount AS BIGINT) AS video_count,
         statistics.hiddenSubscriberCount AS hidden_subscriber_count,
         ingested_date,
         contentDetails.relatedPlaylists.uploads AS uploads_playlist, _loaded_at
  FROM raw_channels
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id, ingested_date
    ORDER BY _loaded_at DESC, CAST(statistics.subscriberCount AS BIGINT) DESC NULLS LAST,
             CAST(statistics.viewCount AS BIGINT) DESC NULLS LAST,
             CAST(statistics.videoCount AS BIGINT) DESC NULLS LAST) = 1
),
stg_search AS (
  SELECT id.videoId AS video_id, _keyword AS topic, snippet.channelId AS channel_id,
         snippet.title AS video_title, ingested_date
  FROM raw_search
  WHERE id.videoId IS NOT NULL AND _keyword IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id.videoId, _keyword, ingested_date
    ORDER BY _loaded_at DESC, snippet.title DESC NULLS LAST, snippet.channelId DESC NULLS LAST) = 1
),
latest_videos AS (
  SELECT * FROM stg_videos WHERE ingested_date = (SELECT max(ingested_date) FROM stg_videos)
),
latest_channels AS (
  SELECT * FROM stg_channels WHERE ingested_date = (SELECT max(ingested_date) FROM stg_channels)
),
channel_baseline AS (
  SELECT channel_id,
         CAST(quantile_disc(view_count, 0.5) AS BIGINT) AS median_view_count,
         CAST(count(*) AS BIGINT) AS video_count_30d,
         avg(view_count) AS avg_view_count_30d
  FROM latest_videos, run_time
  WHERE view_count IS NOT NULL AND epoch(published_at) >= as_of_epoch - 30 * 86400
  GROUP BY channel_id
),
video_text AS (
  SELECT *, lower(replace(video_title || ' ' || coalesce(description, ''), 'İ', 'i')) AS text
  FROM latest_videos
),
content_signals AS (
  SELECT v.video_id, v.channel_id, v.video_title, v.description, v.published_at, v.view_count,
         v.like_count, v.comment_count, v.ingested_date,
         (coalesce(v.like_count, 0) + coalesce(v.comment_count, 0))::DOUBLE / nullif(v.view_count, 0) AS engagement_rate,
         (contains(text, 'iş birliği') OR contains(text, 'işbirliği') OR contains(text, 'reklam')
          OR contains(text, 'sponsor') OR contains(text, 'affiliate') OR contains(text, 'indirim kodu')
          OR contains(text, 'kodum') OR contains(text, 'trendyol link') OR contains(text, 'gratis link')
          OR contains(text, 'watsons link')) AS has_sponsor_signal,
         (contains(text, 'nereden aldım') OR contains(text, 'fiyatı') OR contains(text, 'link')
          OR contains(text, 'indirim') OR contains(text, 'alınır mı') OR contains(text, 'muadil')
          OR contains(text, 'gratis') OR contains(text, 'watsons') OR contains(text, 'trendyol')
          OR contains(text, 'sephora')) AS has_commerce_intent,
         v.view_count::DOUBLE / nullif(b.median_view_count, 0) AS relative_performance,
         b.median_view_count AS channel_median_views,
         v.text
  FROM video_text v LEFT JOIN channel_baseline b ON v.channel_id = b.channel_id
),
creator_aggregates AS (
  SELECT channel_id, CAST(count(*) AS BIGINT) AS video_count,
         avg(engagement_rate) AS avg_engagement_rate,
         avg(relative_performance) AS avg_relative_performance,
         avg(CASE WHEN has_sponsor_signal THEN 1.0 ELSE 0.0 END)::DOUBLE AS sponsor_signal_rate,
         avg(CASE WHEN has_commerce_intent THEN 1.0 ELSE 0.0 END)::DOUBLE AS commerce_intent_rate
  FROM content_signals GROUP BY channel_id
),
profile_base AS (
  SELECT a.channel_id, c.handle, c.channel_title, c.subscriber_count, a.video_count,
         a.avg_engagement_rate, a.avg_relative_performance, a.sponsor_signal_rate, a.commerce_intent_rate
  FROM creator_aggregates a LEFT JOIN latest_channels c ON a.channel_id = c.channel_id
),
profile_norm AS (
  SELECT *,
    (avg_relative_performance - min(avg_relative_performance) OVER ())
      / nullif(max(avg_relative_performance) OVER () - min(avg_relative_performance) OVER (), 0) AS normalized_relative_performance,
    (avg_engagement_rate - min(avg_engagement_rate) OVER ())
      / nullif(max(avg_engagement_rate) OVER () - min(avg_engagement_rate) OVER (), 0) AS normalized_engagement_rate,
    (commerce_intent_rate - min(commerce_intent_rate) OVER ())
      / nullif(max(commerce_intent_rate) OVER () - min(commerce_intent_rate) OVER (), 0) AS normalized_commerce_intent,
    (sponsor_signal_rate - min(sponsor_signal_rate) OVER ())
      / nullif(max(sponsor_signal_rate) OVER () - min(sponsor_signal_rate) OVER (), 0) AS normalized_sponsor_signal
  FROM profile_base
),
creator_profiles AS (
  SELECT *,
    round(0.40 * coalesce(normalized_relative_performance, 0) + 0.30 * coalesce(normalized_engagement_rate, 0)
        + 0.20 * coalesce(normalized_commerce_intent, 0) + 0.10 * coalesce(normalized_sponsor_signal, 0), 4)
      AS commercial_fit_score
  FROM profile_norm
),
category_demand_daily AS (
  SELECT s.topic, s.ingested_date,
         CAST(count(DISTINCT s.video_id) AS BIGINT) AS video_count,
         CAST(sum(c.view_count) AS BIGINT) AS total_views,
         avg(c.engagement_rate) AS avg_engagement_rate,
         avg(CASE WHEN c.has_sponsor_signal THEN 1.0 ELSE 0.0 END)::DOUBLE AS sponsor_density,
         avg(CASE WHEN c.has_commerce_intent THEN 1.0 ELSE 0.0 END)::DOUBLE AS commerce_intent_density,
         round(ln(1 + count(DISTINCT s.video_id))
               * (1 + avg(CASE WHEN c.has_commerce_intent THEN 1.0 ELSE 0.0 END)::DOUBLE)
               * (1 + avg(CASE WHEN c.has_sponsor_signal THEN 1.0 ELSE 0.0 END)::DOUBLE), 4) AS demand_score
  FROM stg_search s LEFT JOIN content_signals c ON s.video_id = c.video_id
  GROUP BY s.topic, s.ingested_date
),
trend_anchor AS (SELECT max(ingested_date) AS l FROM category_demand_daily),
category_trending AS (
  SELECT topic, cur AS current_7d_demand, pri AS prior_7d_demand,
         cur_videos AS current_7d_video_count, cur_views AS current_7d_total_views,
         round((cur - pri) / nullif(pri, 0) * 100, 2) AS demand_delta_pct
  FROM (
    SELECT d.topic,
      avg(demand_score) FILTER (WHERE d.ingested_date BETWEEN l - 6 AND l) AS cur,
      avg(demand_score) FILTER (WHERE d.ingested_date BETWEEN l - 13 AND l - 7) AS pri,
      CAST(sum(video_count) FILTER (WHERE d.ingested_date BETWEEN l - 6 AND l) AS BIGINT) AS cur_videos,
      CAST(sum(total_views) FILTER (WHERE d.ingested_date BETWEEN l - 6 AND l) AS BIGINT) AS cur_views,
      count(*) FILTER (WHERE d.ingested_date BETWEEN l - 6 AND l) AS cur_days
    FROM category_demand_daily d, trend_anchor
    GROUP BY d.topic
  ) WHERE cur_days > 0
),
brand_keys AS (
  SELECT DISTINCT brand_name, lower(replace(brand_name, 'İ', 'i')) AS brand_key
  FROM brand_catalog WHERE brand_name IS NOT NULL
),
brand_video_matches AS (
  SELECT b.brand_name, c.video_id, c.channel_id, c.published_at
  FROM content_signals c JOIN brand_keys b ON c.text IS NOT NULL AND length(b.brand_key) > 0 AND contains(c.text, b.brand_key)
),
brand_mentions AS (
  SELECT m.brand_name, m.channel_id, c.handle, c.channel_title,
         CAST(count(DISTINCT m.video_id) AS BIGINT) AS mention_count,
         max(m.published_at) AS latest_mention_date
  FROM brand_video_matches m LEFT JOIN latest_channels c ON m.channel_id = c.channel_id
  GROUP BY m.brand_name, m.channel_id, c.handle, c.channel_title
),
top_creator AS (
  SELECT channel_id FROM creator_profiles
  ORDER BY commercial_fit_score DESC NULLS LAST, channel_id ASC NULLS LAST LIMIT 1
),
busiest_topic AS (
  SELECT topic FROM stg_search GROUP BY topic ORDER BY count(*) DESC, topic ASC LIMIT 1
)
"""

VIDEO_COLUMNS = (
    "video_id, channel_id, video_title, description, published_at, channel_title, category_id, audio_language, "
    "duration_iso, definition, view_count, like_count, comment_count, ingested_date"
)
PROFILE_COLUMNS = (
    "channel_id, handle, channel_title, subscriber_count, video_count, avg_engagement_rate, avg_relative_performance, "
    "sponsor_signal_rate, commerce_intent_rate, normalized_relative_performance, normalized_engagement_rate, "
    "normalized_commerce_intent, normalized_sponsor_signal, commercial_fit_score"
)
SIGNAL_COLUMNS = (
    "video_id, channel_id, video_title, description, published_at, view_count, like_count, comment_count, ingested_date, "
    "engagement_rate, has_sponsor_signal, has_commerce_intent, relative_performance, channel_median_views"
)
DAILY_COLUMNS = (
    "topic, ingested_date, video_count, total_views, avg_engagement_rate, sponsor_density, commerce_intent_density, "
    "demand_score"
)

STG_VIDEOS = LAYERS + f"SELECT {VIDEO_COLUMNS} FROM stg_videos"
STG_CHANNELS = LAYERS + (
    "SELECT channel_id, handle, channel_title, description, custom_url, country, channel_published_at, subscriber_count, "
    "total_view_count, video_count, hidden_subscriber_count, ingested_date FROM stg_channels"
)
STG_SEARCH = LAYERS + "SELECT video_id, topic, channel_id, video_title, ingested_date FROM stg_search"
LATEST_SNAPSHOT = LAYERS + f"SELECT {VIDEO_COLUMNS} FROM latest_videos"
CHANNEL_BASELINE = LAYERS + "SELECT * FROM channel_baseline"
CONTENT_SIGNALS = LAYERS + f"SELECT {SIGNAL_COLUMNS} FROM content_signals"
CREATOR_AGGREGATES = LAYERS + "SELECT * FROM creator_aggregates"
CREATOR_PROFILES = LAYERS + f"SELECT {PROFILE_COLUMNS} FROM creator_profiles"
CREATOR_LEADERBOARD = LAYERS + (
    "SELECT CAST(row_number() OVER (ORDER BY commercial_fit_score DESC NULLS LAST, channel_id ASC NULLS LAST) AS INTEGER) "
    "AS position, channel_id, handle, channel_title, subscriber_count, video_count, avg_engagement_rate, "
    "avg_relative_performance, sponsor_signal_rate, commerce_intent_rate, commercial_fit_score FROM creator_profiles"
)
LEADERBOARD_POSITIONS = LAYERS + (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY commercial_fit_score DESC NULLS LAST, channel_id ASC NULLS LAST) "
    "AS INTEGER) AS position, channel_id, handle, channel_title, CAST(round(commercial_fit_score * 100) AS INTEGER) AS score_pct, "
    "sponsor_signal_rate > 0 AS has_sponsor, commerce_intent_rate > 0 AS has_commerce FROM creator_profiles) WHERE position <= 50"
)
CREATOR_LOOKUP = LAYERS + f"SELECT {PROFILE_COLUMNS} FROM creator_profiles WHERE channel_id = (SELECT channel_id FROM top_creator)"
CREATOR_RECENT_VIDEOS = LAYERS + (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY published_at DESC NULLS LAST, video_id ASC) AS INTEGER) AS rank, "
    "video_id, video_title, published_at, view_count, engagement_rate, has_sponsor_signal, has_commerce_intent, "
    "relative_performance FROM content_signals WHERE channel_id = (SELECT channel_id FROM top_creator)) WHERE rank <= 30"
)
SPONSORED_VIDEO_FEED = LAYERS + (
    "SELECT s.video_id, s.channel_id, c.handle, s.video_title, s.published_at, s.view_count, s.has_sponsor_signal, "
    "s.has_commerce_intent FROM content_signals s LEFT JOIN latest_channels c ON s.channel_id = c.channel_id "
    "WHERE s.has_sponsor_signal OR s.has_commerce_intent"
)
CATEGORY_FIT_SCORES = LAYERS + r"""
, pairs AS (
  SELECT DISTINCT s.topic, s.channel_id FROM stg_search s WHERE s.channel_id IS NOT NULL
), rows AS (
  SELECT p.topic, p.channel_id, c.avg_relative_performance AS r, c.avg_engagement_rate AS e,
         c.commerce_intent_rate AS m, c.sponsor_signal_rate AS s
  FROM pairs p JOIN creator_profiles c ON p.channel_id = c.channel_id
), normed AS (
  SELECT topic, channel_id, count(*) OVER (PARTITION BY topic) AS creators_in_topic,
    (r - min(r) OVER w) / nullif(max(r) OVER w - min(r) OVER w, 0) AS nr,
    (e - min(e) OVER w) / nullif(max(e) OVER w - min(e) OVER w, 0) AS ne,
    (m - min(m) OVER w) / nullif(max(m) OVER w - min(m) OVER w, 0) AS nm,
    (s - min(s) OVER w) / nullif(max(s) OVER w - min(s) OVER w, 0) AS ns
  FROM rows WINDOW w AS (PARTITION BY topic)
)
SELECT topic, channel_id, CAST(creators_in_topic AS BIGINT) AS creators_in_topic,
  round(0.40 * coalesce(nr, 0) + 0.30 * coalesce(ne, 0) + 0.20 * coalesce(nm, 0) + 0.10 * coalesce(ns, 0), 4) AS topic_fit_score
FROM normed
"""
CATEGORY_DEMAND_DAILY = LAYERS + f"SELECT {DAILY_COLUMNS} FROM category_demand_daily"
CATEGORY_TRENDING = LAYERS + "SELECT * FROM category_trending"
LATEST_CATEGORY_DEMAND = LAYERS + (
    "SELECT CAST(row_number() OVER (ORDER BY demand_score DESC, topic ASC) AS INTEGER) AS position, "
    f"{DAILY_COLUMNS} FROM category_demand_daily WHERE ingested_date = (SELECT max(ingested_date) FROM category_demand_daily)"
)
TRENDING_RANKING = LAYERS + (
    "SELECT CAST(row_number() OVER (ORDER BY demand_delta_pct DESC NULLS LAST, topic ASC) AS INTEGER) AS position, "
    "topic, current_7d_demand, prior_7d_demand, current_7d_video_count, current_7d_total_views, demand_delta_pct "
    "FROM category_trending"
)
TOPIC_CREATORS = LAYERS + (
    "SELECT CAST(row_number() OVER (ORDER BY commercial_fit_score DESC, channel_id ASC) AS INTEGER) AS position, "
    "channel_id, handle, channel_title, subscriber_count, video_count, commercial_fit_score FROM creator_profiles "
    "WHERE channel_id IN (SELECT channel_id FROM stg_search WHERE topic = (SELECT topic FROM busiest_topic))"
)
TOPIC_CREATOR_LEADERBOARDS = LAYERS + (
    "SELECT p.topic, CAST(row_number() OVER (PARTITION BY p.topic ORDER BY c.commercial_fit_score DESC, c.channel_id ASC) "
    "AS INTEGER) AS position, c.channel_id, c.commercial_fit_score "
    "FROM (SELECT DISTINCT topic, channel_id FROM stg_search WHERE channel_id IS NOT NULL) p "
    "JOIN creator_profiles c ON p.channel_id = c.channel_id"
)
CREATOR_TOPIC_HITS = LAYERS + (
    "SELECT channel_id, topic, CAST(count(DISTINCT video_id) AS BIGINT) AS hit_videos, "
    "CAST(count(DISTINCT ingested_date) AS BIGINT) AS hit_days, min(ingested_date) AS first_seen, "
    "max(ingested_date) AS last_seen FROM stg_search WHERE channel_id IS NOT NULL GROUP BY channel_id, topic"
)
SEARCH_WATCHLIST_OVERLAP = LAYERS + r"""
, watched AS (SELECT DISTINCT channel_id FROM stg_channels)
SELECT s.topic, CAST(count(DISTINCT s.video_id) AS BIGINT) AS total_videos,
  CAST(count(DISTINCT s.video_id) FILTER (WHERE w.channel_id IS NOT NULL) AS BIGINT) AS watched_videos,
  CAST(count(DISTINCT s.channel_id) FILTER (WHERE w.channel_id IS NOT NULL) AS BIGINT) AS watched_channels,
  count(DISTINCT s.video_id) FILTER (WHERE w.channel_id IS NOT NULL) > 0 AS overlap
FROM stg_search s LEFT JOIN watched w ON s.channel_id = w.channel_id
GROUP BY s.topic
"""
BRAND_VIDEO_MATCHES = LAYERS + "SELECT brand_name, video_id, channel_id, published_at FROM brand_video_matches"
BRAND_MENTIONS = LAYERS + "SELECT * FROM brand_mentions"
BRAND_TOTALS = LAYERS + r"""
SELECT CAST(row_number() OVER (ORDER BY total_mentions DESC, brand_name ASC) AS INTEGER) AS position, *
FROM (SELECT brand_name, CAST(sum(mention_count) AS BIGINT) AS total_mentions,
             CAST(count(DISTINCT channel_id) AS BIGINT) AS creator_count
      FROM brand_mentions GROUP BY brand_name)
"""
BRAND_CREATOR_SHORTLIST = LAYERS + r"""
SELECT m.brand_name,
  CAST(row_number() OVER (PARTITION BY m.brand_name
       ORDER BY m.mention_count DESC, p.commercial_fit_score DESC NULLS LAST, m.channel_id ASC) AS INTEGER) AS position,
  m.channel_id, m.handle, m.mention_count, p.commercial_fit_score, m.latest_mention_date
FROM brand_mentions m LEFT JOIN creator_profiles p ON m.channel_id = p.channel_id
WHERE m.channel_id IS NOT NULL
"""
TOPIC_BRAND_VISIBILITY = LAYERS + r"""
, topic_videos AS (SELECT topic, count(DISTINCT video_id) AS n FROM stg_search GROUP BY topic)
SELECT s.topic, m.brand_name, CAST(count(DISTINCT s.video_id) AS BIGINT) AS videos,
  CAST(count(DISTINCT m.channel_id) AS BIGINT) AS channels,
  count(DISTINCT s.video_id) / max(t.n) AS share
FROM stg_search s JOIN brand_video_matches m ON s.video_id = m.video_id JOIN topic_videos t ON s.topic = t.topic
GROUP BY s.topic, m.brand_name
"""

# Statement per report name.
STATEMENTS: dict[str, str] = {
    "stg_videos": STG_VIDEOS,
    "stg_channels": STG_CHANNELS,
    "stg_search": STG_SEARCH,
    "latest_snapshot": LATEST_SNAPSHOT,
    "channel_baseline": CHANNEL_BASELINE,
    "content_signals": CONTENT_SIGNALS,
    "creator_aggregates": CREATOR_AGGREGATES,
    "creator_profiles": CREATOR_PROFILES,
    "creator_leaderboard": CREATOR_LEADERBOARD,
    "leaderboard_positions": LEADERBOARD_POSITIONS,
    "creator_lookup": CREATOR_LOOKUP,
    "creator_recent_videos": CREATOR_RECENT_VIDEOS,
    "sponsored_video_feed": SPONSORED_VIDEO_FEED,
    "category_fit_scores": CATEGORY_FIT_SCORES,
    "category_demand_daily": CATEGORY_DEMAND_DAILY,
    "category_trending": CATEGORY_TRENDING,
    "latest_category_demand": LATEST_CATEGORY_DEMAND,
    "trending_ranking": TRENDING_RANKING,
    "topic_creators": TOPIC_CREATORS,
    "topic_creator_leaderboards": TOPIC_CREATOR_LEADERBOARDS,
    "creator_topic_hits": CREATOR_TOPIC_HITS,
    "search_watchlist_overlap": SEARCH_WATCHLIST_OVERLAP,
    "brand_video_matches": BRAND_VIDEO_MATCHES,
    "brand_mentions": BRAND_MENTIONS,
    "brand_totals": BRAND_TOTALS,
    "brand_creator_shortlist": BRAND_CREATOR_SHORTLIST,
    "topic_brand_visibility": TOPIC_BRAND_VISIBILITY,
}

_NN = [
    ("stg_channels", ("channel_id", "handle", "channel_title", "ingested_date")),
    ("stg_videos", ("video_id", "channel_id", "video_title", "ingested_date")),
    ("stg_search", ("video_id", "topic", "channel_id", "ingested_date")),
    ("channel_baseline", ("channel_id", "median_view_count")),
    ("content_signals", ("video_id", "channel_id", "has_sponsor_signal", "has_commerce_intent")),
    ("creator_profiles", ("channel_id", "commercial_fit_score")),
    ("category_demand_daily", ("topic", "ingested_date", "demand_score")),
    ("category_trending", ("topic",)),
    ("brand_mentions", ("brand_name", "channel_id", "mention_count")),
]
CHECK_NOT_NULL = LAYERS + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {t}"
    for t, cols in _NN
    for c in cols
)
CHECK_UNIQUE = LAYERS + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS duplicated_values, "
    f"CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows "
    f"FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for t, c in (
        ("channel_baseline", "channel_id"),
        ("content_signals", "video_id"),
        ("creator_profiles", "channel_id"),
        ("category_trending", "topic"),
    )
)
CHECK_SCORE_RANGE = LAYERS + (
    "SELECT channel_id, commercial_fit_score FROM creator_profiles WHERE commercial_fit_score < 0 OR commercial_fit_score > 1"
)
CHECK_COMPOSITE_KEY = LAYERS + (
    "SELECT topic, ingested_date, CAST(count(*) AS BIGINT) AS occurrences FROM category_demand_daily "
    "GROUP BY topic, ingested_date HAVING count(*) > 1"
)
SIGNAL_HEALTH = LAYERS + r"""
SELECT total_videos, sponsor_signals, commerce_intents,
  round(sponsor_signals::DOUBLE / nullif(total_videos, 0), 3) AS sponsor_rate,
  round(commerce_intents::DOUBLE / nullif(total_videos, 0), 3) AS commerce_rate,
  anomalous_engagement, missing_baseline
FROM (SELECT CAST(count(*) AS BIGINT) AS total_videos,
  CAST(count(*) FILTER (WHERE has_sponsor_signal) AS BIGINT) AS sponsor_signals,
  CAST(count(*) FILTER (WHERE has_commerce_intent) AS BIGINT) AS commerce_intents,
  CAST(count(*) FILTER (WHERE engagement_rate > 1) AS BIGINT) AS anomalous_engagement,
  CAST(count(*) FILTER (WHERE relative_performance IS NULL) AS BIGINT) AS missing_baseline
  FROM content_signals)
"""
SIGNAL_RATE_ALERTS = LAYERS + r"""
, overall AS (
  SELECT count(*) FILTER (WHERE has_sponsor_signal)::DOUBLE / nullif(count(*), 0) AS s,
         count(*) FILTER (WHERE has_commerce_intent)::DOUBLE / nullif(count(*), 0) AS c
  FROM content_signals)
SELECT 'sponsor_rate_out_of_band' AS alert, CAST(NULL AS VARCHAR) AS channel_id, s AS rate FROM overall WHERE s < 0.05 OR s > 0.25
UNION ALL
SELECT 'commerce_rate_out_of_band', NULL, c FROM overall WHERE c < 0.30 OR c > 0.70
UNION ALL
SELECT 'channel_sponsor_rate_high', channel_id, sponsor_signal_rate FROM creator_aggregates
WHERE sponsor_signal_rate >= 0.90 AND channel_id IS NOT NULL
"""
METRIC_ANOMALIES = LAYERS + r"""
SELECT 'engagement_above_1' AS check_name, video_id AS subject, CAST(NULL AS VARCHAR) AS channel_id,
       CAST(NULL AS DATE) AS subject_date, engagement_rate::DOUBLE AS value
FROM content_signals WHERE engagement_rate > 1
UNION ALL
SELECT 'demand_not_positive', topic, NULL, ingested_date, demand_score FROM category_demand_daily WHERE demand_score <= 0
UNION ALL
SELECT 'change_above_200', topic, NULL, NULL, demand_delta_pct FROM category_trending WHERE demand_delta_pct > 200
UNION ALL
SELECT 'change_below_minus_80', topic, NULL, NULL, demand_delta_pct FROM category_trending WHERE demand_delta_pct < -80
UNION ALL
SELECT 'mentions_zero', brand_name, channel_id, NULL, mention_count::DOUBLE FROM brand_mentions WHERE mention_count < 1
"""
TOPIC_COVERAGE = LAYERS + r"""
, configured AS (SELECT DISTINCT topic FROM tracked_topics WHERE active),
days AS (SELECT DISTINCT ingested_date FROM category_demand_daily)
SELECT 'unconfigured' AS issue, topic, CAST(NULL AS DATE) AS ingested_date
FROM (SELECT DISTINCT topic FROM category_demand_daily) d WHERE topic NOT IN (SELECT topic FROM configured)
UNION ALL
SELECT 'missing', c.topic, d.ingested_date FROM configured c, days d
WHERE NOT EXISTS (SELECT 1 FROM category_demand_daily x WHERE x.topic = c.topic AND x.ingested_date = d.ingested_date)
"""
BASELINE_COVERAGE = LAYERS + r"""
SELECT c.channel_id, c.handle,
  EXISTS (SELECT 1 FROM latest_videos v WHERE v.channel_id = c.channel_id) AS has_latest_videos
FROM latest_channels c
WHERE NOT EXISTS (SELECT 1 FROM channel_baseline b WHERE b.channel_id = c.channel_id)
"""
ROW_COUNT_RECONCILIATION = LAYERS + r"""
SELECT r AS raw_search_rows, s AS stg_search_rows, r - s AS search_rows_dropped, l AS latest_video_rows,
       g AS signal_rows, l = g AS signals_match, m AS mention_rows, b * ch AS brand_channel_pairs
FROM (SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM raw_search) AS r,
  (SELECT CAST(count(*) AS BIGINT) FROM stg_search) AS s,
  (SELECT CAST(count(*) AS BIGINT) FROM latest_videos) AS l,
  (SELECT CAST(count(*) AS BIGINT) FROM content_signals) AS g,
  (SELECT CAST(count(*) AS BIGINT) FROM brand_mentions) AS m,
  (SELECT CAST(count(*) AS BIGINT) FROM brand_catalog) AS b,
  (SELECT CAST(count(DISTINCT channel_id) AS BIGINT) FROM content_signals) AS ch)
"""
SCORE_DISTRIBUTION = LAYERS + r"""
SELECT CAST(count(*) AS BIGINT) AS creators, min(commercial_fit_score) AS min_score, max(commercial_fit_score) AS max_score,
  stddev_samp(commercial_fit_score) AS stddev_score, CAST(count(DISTINCT commercial_fit_score) AS BIGINT) AS distinct_scores,
  count(DISTINCT commercial_fit_score) <= 1 AS is_constant
FROM creator_profiles
"""
_RAW_TAGGED = r"""
WITH tagged AS (
  SELECT 'videos' AS entity, ingested_date, _loaded_at FROM raw_videos
  UNION ALL SELECT 'channels', ingested_date, _loaded_at FROM raw_channels
  UNION ALL SELECT 'search', ingested_date, _loaded_at FROM raw_search
)
"""
INGEST_SUMMARY = _RAW_TAGGED + r"""
SELECT ingested_date AS run_date,
  CAST(count(*) FILTER (WHERE entity = 'search') AS BIGINT) AS search_results,
  CAST(count(*) FILTER (WHERE entity = 'channels') AS BIGINT) AS channels,
  CAST(count(*) FILTER (WHERE entity = 'videos') AS BIGINT) AS videos
FROM tagged GROUP BY ingested_date
"""
BACKFILL_DETECTION = _RAW_TAGGED + r"""
SELECT entity, ingested_date, first_loaded_at, days_late, row_count FROM (
  SELECT entity, ingested_date, min(_loaded_at) AS first_loaded_at,
    CAST(date_diff('day', ingested_date + 1, CAST(timezone('UTC', min(_loaded_at)) AS DATE)) AS INTEGER) AS days_late,
    CAST(count(*) AS BIGINT) AS row_count
  FROM tagged GROUP BY entity, ingested_date) WHERE days_late > 0
"""
DAILY_VOLUME_GAPS = _RAW_TAGGED + r"""
, counts AS (SELECT entity, ingested_date, count(*) AS n FROM tagged GROUP BY ALL),
bounds AS (SELECT entity, min(ingested_date) AS lo, max(ingested_date) AS hi FROM counts GROUP BY entity),
cal AS (SELECT entity, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ingested_date FROM bounds),
days AS (SELECT c.entity, c.ingested_date, CAST(coalesce(n, 0) AS BIGINT) AS row_count
         FROM cal c LEFT JOIN counts k ON c.entity = k.entity AND c.ingested_date = k.ingested_date),
means AS (SELECT entity, avg(row_count) AS m FROM days WHERE row_count > 0 GROUP BY entity)
SELECT d.entity, d.ingested_date, d.row_count,
  CASE WHEN d.row_count = 0 THEN 'missing' ELSE 'low' END AS issue
FROM days d JOIN means USING (entity)
WHERE d.row_count = 0 OR d.row_count < 0.5 * m
"""
RAW_DUPLICATE_REPORT = r"""
WITH v AS (SELECT *, count(*) AS copies FROM raw_videos GROUP BY ALL),
c AS (SELECT *, count(*) AS copies FROM raw_channels GROUP BY ALL),
s AS (SELECT *, count(*) AS copies FROM raw_search GROUP BY ALL),
keyed AS (
  SELECT 'videos' AS entity, ingested_date, copies, id AS k1, CAST(NULL AS VARCHAR) AS k2, id IS NULL AS nk FROM v
  UNION ALL SELECT 'channels', ingested_date, copies, id, NULL, id IS NULL FROM c
  UNION ALL SELECT 'search', ingested_date, copies, id.videoId, _keyword, id.videoId IS NULL OR _keyword IS NULL FROM s
),
per_key AS (
  SELECT entity, ingested_date, k1, k2, nk, count(*) AS versions, sum(copies) AS n FROM keyed GROUP BY ALL
)
SELECT entity, ingested_date, CAST(sum(n) AS BIGINT) AS total_rows, CAST(sum(n) - sum(versions) AS BIGINT) AS exact_repeats,
  CAST(coalesce(sum(n) FILTER (WHERE nk), 0) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE NOT nk AND versions > 1) AS BIGINT) AS conflicting_keys
FROM per_key GROUP BY entity, ingested_date
"""
WATCHLIST_RESOLVE = LAYERS + r"""
, norm_channels AS (
  SELECT lower(regexp_replace(regexp_replace(custom_url, '^\s+|\s+$', '', 'g'), '^@+', '')) AS k, channel_id, uploads_playlist
  FROM latest_channels WHERE custom_url IS NOT NULL
), handles AS (
  SELECT DISTINCT handle, lower(regexp_replace(regexp_replace(handle, '^\s+|\s+$', '', 'g'), '^@+', '')) AS k FROM watchlist
)
SELECT h.handle, min(c.channel_id) AS channel_id, arg_min(c.uploads_playlist, c.channel_id) AS uploads_playlist
FROM handles h JOIN norm_channels c ON h.k = c.k GROUP BY h.handle
"""
_UPLOADS = r"""
WITH latest_raw AS (
  SELECT * FROM raw_channels WHERE ingested_date = (SELECT max(ingested_date) FROM raw_channels)
), playlists AS (
  SELECT id AS channel_id,
         arg_max(contentDetails.relatedPlaylists.uploads, (_loaded_at, contentDetails.relatedPlaylists.uploads)) AS playlist_id
  FROM latest_raw WHERE id IS NOT NULL AND contentDetails.relatedPlaylists.uploads IS NOT NULL GROUP BY id
), items AS (
  SELECT DISTINCT ON (playlist_id, position) playlist_id, position, contentDetails.videoId AS video_id
  FROM playlist_items WHERE position < 50 AND contentDetails.videoId IS NOT NULL
), recent_uploads AS (
  SELECT p.channel_id, p.playlist_id, CAST(i.position AS INTEGER) AS position, i.video_id
  FROM playlists p JOIN items i ON p.playlist_id = i.playlist_id
)
"""
RECENT_UPLOADS = _UPLOADS + "SELECT * FROM recent_uploads"
HYDRATE_VIDEOS = LAYERS + ", " + _UPLOADS.strip().removeprefix("WITH") + r"""
SELECT v.video_id, v.channel_id, v.video_title, v.published_at, v.view_count, v.like_count, v.comment_count,
       v.duration_iso, CAST(u.p AS INTEGER) AS upload_position
FROM latest_videos v JOIN (SELECT video_id, min(position) AS p FROM recent_uploads GROUP BY video_id) u ON v.video_id = u.video_id
"""
KEYWORD_DISCOVERY = LAYERS + r"""
, run AS (SELECT min(ingested_date) AS d FROM raw_videos WHERE id IS NOT NULL),
corpus AS (
  SELECT v.* FROM video_text v, run
  WHERE v.video_title IS NOT NULL AND epoch(v.published_at) >= date_diff('day', DATE '1970-01-01', run.d) * 86400
), topics AS (
  SELECT DISTINCT topic, lower(replace(topic, 'İ', 'i')) AS k FROM tracked_topics WHERE active AND topic IS NOT NULL
)
SELECT topic, rank, video_id, channel_id, video_title, published_at, (SELECT d FROM run) AS ingested_date FROM (
  SELECT t.topic, CAST(row_number() OVER (PARTITION BY t.topic ORDER BY c.published_at DESC, c.video_id) AS INTEGER) AS rank,
         c.video_id, c.channel_id, c.video_title, c.published_at
  FROM corpus c JOIN topics t ON length(t.k) > 0 AND contains(c.text, t.k)
) WHERE rank <= 10
"""

STATEMENTS.update(
    {
        "check_not_null": CHECK_NOT_NULL,
        "check_unique": CHECK_UNIQUE,
        "check_score_range": CHECK_SCORE_RANGE,
        "check_composite_key": CHECK_COMPOSITE_KEY,
        "signal_health": SIGNAL_HEALTH,
        "signal_rate_alerts": SIGNAL_RATE_ALERTS,
        "metric_anomalies": METRIC_ANOMALIES,
        "topic_coverage": TOPIC_COVERAGE,
        "baseline_coverage": BASELINE_COVERAGE,
        "row_count_reconciliation": ROW_COUNT_RECONCILIATION,
        "score_distribution": SCORE_DISTRIBUTION,
        "ingest_summary": INGEST_SUMMARY,
        "backfill_detection": BACKFILL_DETECTION,
        "daily_volume_gaps": DAILY_VOLUME_GAPS,
        "raw_duplicate_report": RAW_DUPLICATE_REPORT,
        "watchlist_resolve": WATCHLIST_RESOLVE,
        "recent_uploads": RECENT_UPLOADS,
        "hydrate_videos": HYDRATE_VIDEOS,
        "keyword_discovery": KEYWORD_DISCOVERY,
    }
)

_PAGES = r"""
WITH pages AS (SELECT DISTINCT ON (page_id) page_id, endpoint, body FROM api_pages),
valid AS (SELECT * FROM pages WHERE json_valid(body))
"""
FLATTEN_RESPONSE_PAGES = _PAGES + r"""
, arrays AS (
  SELECT page_id, endpoint, CAST(json_extract(body, '$.items') AS JSON[]) AS arr
  FROM valid WHERE json_type(body, '$.items') = 'ARRAY'
), items AS (
  SELECT page_id, endpoint, i - 1 AS pos, arr[i] AS item FROM arrays, range(1, len(arr) + 1) t(i)
)
SELECT page_id, endpoint, CAST(pos AS INTEGER) AS item_pos,
  CASE WHEN json_type(item, '$.id') = 'OBJECT' THEN json_extract_string(item, '$.id.videoId')
       ELSE json_extract_string(item, '$.id') END AS video_id,
  json_extract_string(item, '$.snippet.channelId') AS channel_id,
  json_extract_string(item, '$.snippet.title') AS title,
  TRY_CAST(json_extract_string(item, '$.snippet.publishedAt') AS TIMESTAMPTZ) AS published_at,
  TRY_CAST(json_extract_string(item, '$.statistics.viewCount') AS BIGINT) AS view_count,
  TRY_CAST(json_extract_string(item, '$.statistics.likeCount') AS BIGINT) AS like_count,
  TRY_CAST(json_extract_string(item, '$.statistics.commentCount') AS BIGINT) AS comment_count,
  coalesce(json_type(item, '$.contentDetails') = 'OBJECT', false) AS has_content_details
FROM items
"""
FLATTEN_RESPONSE_QUARANTINE = _PAGES + "SELECT page_id FROM pages WHERE NOT json_valid(body)"

STATEMENTS.update(
    {"flatten_response_pages": FLATTEN_RESPONSE_PAGES, "flatten_response_quarantine": FLATTEN_RESPONSE_QUARANTINE}
)

VIDEO_VIEW_VELOCITY = r"""
WITH staged AS (
  SELECT id AS video_id, snippet.channelId AS channel_id, ingested_date,
         CAST(statistics.viewCount AS BIGINT) AS view_count, _loaded_at
  FROM raw_videos WHERE id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id, ingested_date
    ORDER BY _loaded_at DESC, CAST(statistics.viewCount AS BIGINT) DESC NULLS LAST,
             CAST(statistics.likeCount AS BIGINT) DESC NULLS LAST,
             CAST(statistics.commentCount AS BIGINT) DESC NULLS LAST) = 1
), hist AS (
  SELECT *, lag(ingested_date) OVER w AS previous_date, lag(view_count) OVER w AS previous_view_count,
         lag(_loaded_at) OVER w AS prev_loaded
  FROM staged WINDOW w AS (PARTITION BY video_id ORDER BY ingested_date)
)
SELECT video_id, channel_id, ingested_date, view_count, previous_date, previous_view_count,
  view_count - previous_view_count AS view_gain,
  (epoch_us(_loaded_at) - epoch_us(prev_loaded)) / 3600000000.0 AS hours_between,
  (view_count - previous_view_count) / nullif((epoch_us(_loaded_at) - epoch_us(prev_loaded)) / 3600000000.0 / 24, 0)
    AS views_per_day
FROM hist WHERE ingested_date = (SELECT max(ingested_date) FROM raw_videos WHERE id IS NOT NULL)
"""
CHANNEL_GROWTH = LAYERS + r"""
, now AS (SELECT *, ingested_date AS latest_date FROM stg_channels
          QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY ingested_date DESC) = 1),
rows AS (SELECT s.*, date_diff('day', s._loaded_at, n._loaded_at) AS days_before FROM stg_channels s JOIN now n ON s.channel_id = n.channel_id),
b7 AS (SELECT channel_id, subscriber_count FROM rows WHERE days_before >= 7
       QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY _loaded_at DESC, ingested_date DESC) = 1),
b30 AS (SELECT channel_id, subscriber_count, total_view_count FROM rows WHERE days_before >= 30
        QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY _loaded_at DESC, ingested_date DESC) = 1)
SELECT n.channel_id, n.handle, n.latest_date, n.subscriber_count,
  b7.subscriber_count AS subscribers_7d_before, n.subscriber_count - b7.subscriber_count AS subscriber_growth_7d,
  b30.subscriber_count AS subscribers_30d_before, n.subscriber_count - b30.subscriber_count AS subscriber_growth_30d,
  n.total_view_count, n.total_view_count - b30.total_view_count AS total_view_growth_30d
FROM now n LEFT JOIN b7 ON n.channel_id = b7.channel_id LEFT JOIN b30 ON n.channel_id = b30.channel_id
"""
STATEMENTS.update({"video_view_velocity": VIDEO_VIEW_VELOCITY, "channel_growth": CHANNEL_GROWTH})

_SPONSOR = ["iş birliği", "işbirliği", "reklam", "sponsor", "affiliate", "indirim kodu", "kodum", "trendyol link", "gratis link", "watsons link"]
_COMMERCE = ["nereden aldım", "fiyatı", "link", "indirim", "alınır mı", "muadil", "gratis", "watsons", "trendyol", "sephora"]


def _any(phrases: list[str]) -> str:
    return "(" + " OR ".join(f"contains(text, '{p}')" for p in phrases) + ")"


_ALL_TEXTS = LAYERS + f"""
, texts AS (SELECT *, lower(replace(video_title || ' ' || coalesce(description, ''), 'İ', 'i')) AS text FROM stg_videos),
flagged AS (SELECT *, {_any(_SPONSOR)} AS sponsor, {_any(_COMMERCE)} AS commerce FROM texts)
"""
CREATOR_SCORE_HISTORY = _ALL_TEXTS + r"""
, medians AS (
  SELECT ingested_date AS d, channel_id AS c, quantile_disc(view_count, 0.5) AS m FROM stg_videos
  WHERE view_count IS NOT NULL
    AND epoch(published_at) >= (date_diff('day', DATE '1970-01-01', ingested_date) + 1 - 30) * 86400 + 8 * 3600
  GROUP BY ALL
), per_day AS (
  SELECT ingested_date AS d, channel_id, count(*) AS n,
    avg(view_count::DOUBLE / nullif(m, 0)) AS r,
    avg((coalesce(like_count, 0) + coalesce(comment_count, 0))::DOUBLE / nullif(view_count, 0)) AS e,
    avg(CASE WHEN commerce THEN 1.0 ELSE 0.0 END)::DOUBLE AS k, avg(CASE WHEN sponsor THEN 1.0 ELSE 0.0 END)::DOUBLE AS s
  FROM flagged LEFT JOIN medians ON ingested_date = medians.d AND channel_id = medians.c GROUP BY ingested_date, channel_id
), scored AS (
  SELECT d, channel_id, n, round(
    0.40 * coalesce((r - min(r) OVER w) / nullif(max(r) OVER w - min(r) OVER w, 0), 0)
    + 0.30 * coalesce((e - min(e) OVER w) / nullif(max(e) OVER w - min(e) OVER w, 0), 0)
    + 0.20 * coalesce((k - min(k) OVER w) / nullif(max(k) OVER w - min(k) OVER w, 0), 0)
    + 0.10 * coalesce((s - min(s) OVER w) / nullif(max(s) OVER w - min(s) OVER w, 0), 0), 4) AS score
  FROM per_day WINDOW w AS (PARTITION BY d)
)
SELECT d AS snapshot_date, channel_id, n AS video_count, score AS commercial_fit_score,
  row_number() OVER (PARTITION BY d ORDER BY score DESC NULLS LAST, channel_id NULLS LAST)::INTEGER AS position,
  round(score - lag(score) OVER (PARTITION BY channel_id ORDER BY d), 4) AS score_change
FROM scored
"""
VIDEO_TEXT_HISTORY = _ALL_TEXTS + r"""
, marked AS (
  SELECT *, row_number() OVER w = 1 OR video_title IS DISTINCT FROM lag(video_title) OVER w
    OR coalesce(description, '') <> lag(coalesce(description, '')) OVER w AS starts
  FROM flagged WINDOW w AS (PARTITION BY video_id ORDER BY ingested_date)
), versions AS (
  SELECT *, row_number() OVER w AS version, lead(ingested_date) OVER w AS next, coalesce(lag(sponsor) OVER w, false) AS was
  FROM marked WHERE starts WINDOW w AS (PARTITION BY video_id ORDER BY ingested_date)
)
SELECT video_id, version::INTEGER AS version, video_title, ingested_date AS valid_from, (next - 1)::DATE AS valid_to,
  sponsor AS has_sponsor_signal, commerce AS has_commerce_intent,
  CASE WHEN version = 1 THEN NULL WHEN coalesce(sponsor, false) AND NOT was THEN 'added'
       WHEN was AND NOT coalesce(sponsor, false) THEN 'removed' END AS sponsor_change
FROM versions
"""
CREATOR_REACH_CURVE = r"""
WITH seen AS (
  SELECT snippet.channelId AS channel_id, id, statistics.viewCount::BIGINT AS views,
    floor((epoch_us(_loaded_at) - epoch_us(snippet.publishedAt)) / 86400000000)::INTEGER AS age_days
  FROM raw_videos
), least AS (
  SELECT channel_id, age_days, id, min(views) AS v FROM seen
  WHERE channel_id IS NOT NULL AND id IS NOT NULL AND views IS NOT NULL AND age_days >= 0 GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id, age_days ORDER BY v) AS i, count(*) OVER (PARTITION BY channel_id, age_days) AS n FROM least
)
SELECT channel_id, age_days, any_value(n) AS videos, min(v) FILTER (WHERE 4 * i >= n) AS low_views,
  min(v) FILTER (WHERE 2 * i >= n) AS median_views, min(v) FILTER (WHERE 4 * i >= 3 * n) AS high_views
FROM placed GROUP BY channel_id, age_days
"""
TOPIC_CREATORS_BY_TEXT = LAYERS + r"""
, words AS (
  SELECT DISTINCT topic, list_filter(string_split_regex(lower(replace(topic, 'İ', 'i')), '\s+'), lambda w: w <> '') AS ws
  FROM tracked_topics WHERE active AND topic IS NOT NULL
), hits AS (
  SELECT topic, channel_id, count(*) AS n FROM video_text, words
  WHERE text IS NOT NULL AND channel_id IS NOT NULL AND len(ws) > 0 AND len(list_filter(ws, lambda w: NOT contains(text, w))) = 0
  GROUP BY topic, channel_id
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY commercial_fit_score DESC NULLS LAST, channel_id)::INTEGER AS position,
  channel_id, n AS matching_videos, n / video_count AS share, commercial_fit_score
FROM hits JOIN creator_profiles USING (channel_id)
"""
WATCHLIST_CANDIDATES = LAYERS + r"""
, watched AS (SELECT DISTINCT channel_id FROM stg_channels),
covered AS (SELECT DISTINCT topic FROM stg_search WHERE channel_id IN (FROM watched)),
found AS (
  SELECT channel_id, count(DISTINCT topic) AS topics,
    count(DISTINCT topic) FILTER (WHERE topic NOT IN (FROM covered)) AS uncovered_topics,
    count(DISTINCT video_id) AS hit_videos, max(ingested_date) AS last_seen
  FROM stg_search WHERE channel_id IS NOT NULL AND channel_id NOT IN (FROM watched) GROUP BY channel_id
)
SELECT row_number() OVER (ORDER BY uncovered_topics DESC, topics DESC, hit_videos DESC, channel_id)::INTEGER AS position, channel_id,
  (SELECT max(snippet.channelTitle) FROM raw_search r WHERE r.snippet.channelId = found.channel_id) AS channel_title,
  topics, uncovered_topics, hit_videos, last_seen
FROM found
"""
BRAND_CAMPAIGN_RESULTS = LAYERS + r"""
SELECT m.brand_name, s.channel_id, count(*) AS campaign_videos, sum(s.view_count)::BIGINT AS total_views,
  avg(s.engagement_rate) AS avg_engagement_rate, avg(s.relative_performance) AS avg_relative_performance,
  (SELECT avg(o.relative_performance) FROM content_signals o WHERE o.channel_id = s.channel_id AND o.has_sponsor_signal = false)
    AS unsponsored_relative_performance,
  max(s.published_at) AS latest_published_at
FROM content_signals s JOIN brand_video_matches m ON m.video_id = s.video_id
WHERE s.has_sponsor_signal AND s.channel_id IS NOT NULL GROUP BY m.brand_name, s.channel_id
"""
SIGNAL_PHRASE_REPORT = LAYERS + "\nUNION ALL\n".join(
    f"SELECT '{signal}' AS signal, '{phrase}' AS phrase, count(*) FILTER (WHERE contains(text, '{phrase}')) AS videos, "
    f"count(*) FILTER (WHERE contains(text, '{phrase}') AND NOT {_any([p for p in phrases if p != phrase])}) AS sole_videos, "
    f"count(*) FILTER (WHERE contains(text, '{phrase}')) / nullif(count(*), 0) AS share FROM video_text WHERE video_title IS NOT NULL"
    for signal, phrases in (("sponsor", _SPONSOR), ("commerce", _COMMERCE))
    for phrase in phrases
)
BRAND_SHARE_OF_VOICE = _ALL_TEXTS + r"""
, videos AS (
  SELECT *, date_trunc('week', published_at AT TIME ZONE 'UTC')::DATE AS week
  FROM (FROM flagged QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingested_date DESC) = 1)
  WHERE video_title IS NOT NULL AND published_at IS NOT NULL
), cells AS (
  SELECT * FROM (SELECT DISTINCT brand_name FROM brand_catalog WHERE brand_name IS NOT NULL), (SELECT DISTINCT week FROM videos)
), counted AS (
  SELECT c.brand_name, c.week, count(v.video_id) AS videos, count(*) FILTER (WHERE v.sponsor) AS sponsored_videos,
    count(DISTINCT v.channel_id) AS creators, coalesce(sum(v.view_count), 0)::BIGINT AS total_views
  FROM cells c LEFT JOIN brand_keys k USING (brand_name)
    LEFT JOIN videos v ON v.week = c.week AND length(k.brand_key) > 0 AND contains(v.text, k.brand_key)
  GROUP BY c.brand_name, c.week
)
SELECT *, videos / nullif(sum(videos) OVER (PARTITION BY week), 0) AS share_of_voice FROM counted
"""
STATEMENTS.update(
    {
        "brand_share_of_voice": BRAND_SHARE_OF_VOICE,
        "creator_score_history": CREATOR_SCORE_HISTORY,
        "video_text_history": VIDEO_TEXT_HISTORY,
        "creator_reach_curve": CREATOR_REACH_CURVE,
        "topic_creators_by_text": TOPIC_CREATORS_BY_TEXT,
        "watchlist_candidates": WATCHLIST_CANDIDATES,
        "brand_campaign_results": BRAND_CAMPAIGN_RESULTS,
        "signal_phrase_report": SIGNAL_PHRASE_REPORT,
    }
)

EMERGING_TOPICS = LAYERS + r"""
, titles AS (
  SELECT video_id, ingested_date, video_title FROM stg_search WHERE video_title IS NOT NULL
  UNION ALL SELECT video_id, ingested_date, video_title FROM stg_videos WHERE video_title IS NOT NULL
), weeks AS (
  SELECT video_id, date_diff('day', ingested_date, (SELECT max(ingested_date) FROM titles)) // 7 AS week,
    regexp_extract_all(lower(replace(video_title, 'İ', 'i')), '[\p{L}\p{M}\p{Nd}]+') AS words
  FROM titles
), topic_words AS (
  SELECT regexp_extract_all(lower(replace(topic, 'İ', 'i')), '[\p{L}\p{M}\p{Nd}]+') AS words FROM tracked_topics WHERE active
), known AS (
  SELECT words[i] || ' ' || words[i + 1] AS phrase FROM topic_words, range(1, len(words)) t(i)
), uses AS (
  SELECT DISTINCT video_id, week, words[i] || ' ' || words[i + 1] AS phrase FROM weeks, range(1, len(words)) t(i) WHERE week < 2
), counted AS (
  SELECT phrase, count(*) FILTER (WHERE week = 0) AS current_videos, count(*) FILTER (WHERE week = 1) AS prior_videos
  FROM uses GROUP BY phrase
), shares AS (
  SELECT *, current_videos / (SELECT count(DISTINCT video_id) FROM weeks WHERE week = 0) AS current_share,
    coalesce(prior_videos / nullif((SELECT count(DISTINCT video_id) FROM weeks WHERE week = 1), 0), 0) AS prior_share
  FROM counted
)
SELECT * FROM shares WHERE current_share > prior_share AND phrase NOT IN (SELECT phrase FROM known)
"""
STATEMENTS["emerging_topics"] = EMERGING_TOPICS
