"""Reference SQL for result tables, as DuckDB statements over the feed views.

Each constant states one result table in plain SQL over the views
``game_launches``, ``studios`` and ``tag_catalog``.  They are test oracles for
the Spark jobs, not the implementation, and share the cleaning steps below.
"""

from __future__ import annotations

# Latest revision per game with the first failed validation rule.
LATEST_CHECKED_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC) AS rn
    FROM game_launches) WHERE rn = 1
), checked AS (
  SELECT *, CASE
    WHEN release_date IS NULL OR NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         OR try_strptime(release_date, '%Y-%m-%d') IS NULL THEN 'bad_release_date'
    WHEN price_usd IS NULL OR price_usd < 0 THEN 'bad_price'
    WHEN (positive_ratio IS NOT NULL AND (positive_ratio < 0 OR positive_ratio > 1))
      OR (refund_rate IS NOT NULL AND (refund_rate < 0 OR refund_rate > 1)) THEN 'ratio_out_of_range'
    WHEN coalesce(wishlists < 0 OR reviews_24h < 0 OR peak_ccu_24h < 0, false) THEN 'negative_count'
  END AS reason
  FROM latest
)"""

# Clean rows: valid latest revisions, typed date, de-duplicated tag list (first copy kept).
CLEAN_CTE = LATEST_CHECKED_CTE + """, clean_tok AS (
  SELECT * EXCLUDE (release_date, tags, reason),
         CAST(release_date AS DATE) AS release_date,
         list_filter(list_transform(string_split(coalesce(tags, ''), '|'), lambda t: trim(t)), lambda t: t <> '') AS _tok
  FROM checked WHERE reason IS NULL
), clean AS (
  SELECT * EXCLUDE (_tok), list_filter(_tok, lambda t, i: list_position(_tok, t) = i) AS tags FROM clean_tok
)"""

SCORE_EXPR = """CASE WHEN positive_ratio IS NOT NULL AND reviews_24h IS NOT NULL AND peak_ccu_24h IS NOT NULL
      AND median_playtime_24h IS NOT NULL AND refund_rate IS NOT NULL THEN
  round_even(greatest(0::DOUBLE, least(100::DOUBLE,
      30 * positive_ratio + 20 * least(reviews_24h / 500::DOUBLE, 1::DOUBLE)
      + 20 * least(peak_ccu_24h / 5000::DOUBLE, 1::DOUBLE)
      + 15 * least(median_playtime_24h / 3::DOUBLE, 1::DOUBLE) + 15 * (1 - refund_rate))) * 100, 0) / 100
  END"""

# Clean rows with score, flags, studio attributes and the top-decile flag.
STUDY_CTE = CLEAN_CTE + f""", studio_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY studio_id ORDER BY updated_at DESC) AS rn
    FROM studios) WHERE rn = 1
), scored_all AS (
  SELECT c.*, {SCORE_EXPR} AS score,
         len(tags) AS n_tags,
         list_has_any(tags, ['Multiplayer', 'Co-op', 'Online Co-op', 'PvP']) AS has_multiplayer,
         list_contains(tags, 'Early Access') AS has_early_access,
         list_contains(tags, 'Controller Support') AS has_controller_support,
         round_even(reviews_24h / 24::DOUBLE * 100, 0) / 100 AS review_velocity_per_hour,
         s.studio_name AS developer, s.prior_titles AS developer_prior_titles,
         s.years_active AS developer_years_active, s.avg_prior_rating AS developer_avg_prior_rating,
         s.is_established AS developer_is_established
  FROM clean c LEFT JOIN studio_latest s ON c.studio_id = s.studio_id
), thr AS (
  SELECT quantile_cont(score, 0.9) AS threshold FROM scored_all WHERE score IS NOT NULL
), study AS (
  SELECT a.*, t.threshold, CASE WHEN a.score IS NULL THEN NULL ELSE a.score >= t.threshold END AS is_top10
  FROM scored_all a CROSS JOIN thr t
), scored AS (
  SELECT * FROM study WHERE score IS NOT NULL
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"


LAUNCH_LATEST = _with(LATEST_CHECKED_CTE, "SELECT * EXCLUDE (reason) FROM checked")

LAUNCH_QUARANTINE = _with(LATEST_CHECKED_CTE,
                          "SELECT game_id, ingested_at, reason FROM checked WHERE reason IS NOT NULL")

LAUNCH_CLEAN_TABLE = _with(CLEAN_CTE, """
SELECT game_id, title, studio_id, genre, release_date, price_usd, is_f2p, has_launch_discount,
       launch_discount_pct, tags, wishlists, has_demo, demo_conversion_rate, marketing_score,
       reviews_24h, positive_ratio, peak_ccu_24h, refund_rate, median_playtime_24h, ingested_at
FROM clean""")

STUDIO_LATEST = """
SELECT studio_id, studio_name, prior_titles, years_active, avg_prior_rating, is_established, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY studio_id ORDER BY updated_at DESC) AS rn FROM studios)
WHERE rn = 1
"""

LAUNCH_STUDIO_ENRICHMENT = _with(STUDY_CTE, """
SELECT game_id, studio_id, developer, developer_prior_titles, developer_years_active,
       developer_avg_prior_rating, developer_is_established FROM study""")

ORPHAN_STUDIO_REFS = _with(CLEAN_CTE, """
SELECT studio_id, CASE WHEN studio_id IS NULL THEN 'missing' ELSE 'unknown' END AS status,
       count(*) AS n_launches
FROM clean
WHERE studio_id IS NULL OR studio_id NOT IN (SELECT studio_id FROM studios WHERE studio_id IS NOT NULL)
GROUP BY 1, 2""")

FEED_DUPLICATE_REPORT = """
WITH d AS (SELECT *, count(*) AS copies FROM game_launches GROUP BY ALL)
SELECT game_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(DISTINCT ingested_at) AS n_versions,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_exact_copies,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM d GROUP BY game_id HAVING sum(copies) > 1
"""

LAUNCH_OUTCOME_SCORE = _with(STUDY_CTE, "SELECT game_id, score FROM study")

RELEASE_DATE_PARTS = _with(CLEAN_CTE, """
SELECT game_id, release_date, CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(quarter(release_date) AS INTEGER) AS release_quarter,
       CAST(month(release_date) AS BIGINT) AS release_month,
       dayname(release_date) AS release_day_of_week
FROM clean""")

REVIEW_VELOCITY = _with(STUDY_CTE, "SELECT game_id, review_velocity_per_hour FROM study")

LAUNCH_TAG_FLAGS = _with(STUDY_CTE, """
SELECT game_id, CAST(n_tags AS INTEGER) AS n_tags, has_multiplayer, has_early_access,
       has_controller_support FROM study""")

LAUNCH_TAGS_NORMALIZED = _with(CLEAN_CTE, """
SELECT DISTINCT c.game_id, coalesce(t.tag, trim(c.token)) AS tag, t.tag_group,
       t.tag IS NOT NULL AS in_catalog
FROM (SELECT game_id, unnest(tags) AS token FROM clean) c
LEFT JOIN tag_catalog t ON lower(trim(c.token)) = lower(trim(t.tag))""")

UNCATALOGUED_TAGS = _with(CLEAN_CTE, """
SELECT trim(c.token) AS tag, count(DISTINCT c.game_id) AS n_launches
FROM (SELECT game_id, unnest(tags) AS token FROM clean) c
WHERE lower(trim(c.token)) NOT IN (SELECT lower(trim(tag)) FROM tag_catalog)
GROUP BY 1""")

SUCCESS_TIER_BINS = _with(STUDY_CTE, """
SELECT game_id, score,
  CASE WHEN score > 0 AND score <= 30 THEN 'Flop' WHEN score > 30 AND score <= 50 THEN 'Below Avg'
       WHEN score > 50 AND score <= 70 THEN 'Average' WHEN score > 70 AND score <= 85 THEN 'Good'
       WHEN score > 85 AND score <= 100 THEN 'Elite' END AS success_tier,
  CASE WHEN score > 0 AND score <= 30 THEN 1 WHEN score > 30 AND score <= 50 THEN 2
       WHEN score > 50 AND score <= 70 THEN 3 WHEN score > 70 AND score <= 85 THEN 4
       WHEN score > 85 AND score <= 100 THEN 5 END AS tier_index
FROM study""")

PRICE_BRACKET_BINS = _with(CLEAN_CTE, """
SELECT game_id, price_usd,
  CASE WHEN price_usd > -0.01 AND price_usd <= 0.01 THEN 'F2P' WHEN price_usd > 0.01 AND price_usd <= 9.99 THEN '$1-10'
       WHEN price_usd > 9.99 AND price_usd <= 19.99 THEN '$10-20' WHEN price_usd > 19.99 AND price_usd <= 29.99 THEN '$20-30'
       WHEN price_usd > 29.99 AND price_usd <= 59.99 THEN '$30-60' END AS price_bin,
  CASE WHEN price_usd > -0.01 AND price_usd <= 0.01 THEN 'F2P' WHEN price_usd > 0.01 AND price_usd <= 4.99 THEN '$1-5'
       WHEN price_usd > 4.99 AND price_usd <= 9.99 THEN '$5-10' WHEN price_usd > 9.99 AND price_usd <= 14.99 THEN '$10-15'
       WHEN price_usd > 14.99 AND price_usd <= 19.99 THEN '$15-20' WHEN price_usd > 19.99 AND price_usd <= 29.99 THEN '$20-30'
       WHEN price_usd > 29.99 AND price_usd <= 59.99 THEN '$30-60' END AS price_bin_fine,
  CASE WHEN price_usd > 0 AND price_usd <= 0.01 THEN 'F2P' WHEN price_usd > 0.01 AND price_usd <= 9.99 THEN '$1-10'
       WHEN price_usd > 9.99 AND price_usd <= 19.99 THEN '$10-20' WHEN price_usd > 19.99 AND price_usd <= 29.99 THEN '$20-30'
       WHEN price_usd > 29.99 AND price_usd <= 59.99 THEN '$30-60' END AS price_bin_script
FROM clean""")

EXPERIENCE_BINS = _with(STUDY_CTE, """
SELECT game_id, developer_prior_titles,
  CASE WHEN developer_prior_titles > 0 AND developer_prior_titles <= 1 THEN '0-1'
       WHEN developer_prior_titles > 1 AND developer_prior_titles <= 3 THEN '2-3'
       WHEN developer_prior_titles > 3 AND developer_prior_titles <= 6 THEN '4-6'
       WHEN developer_prior_titles > 6 AND developer_prior_titles <= 10 THEN '7-10'
       WHEN developer_prior_titles > 10 AND developer_prior_titles <= 30 THEN '11+' END AS exp_bin,
  CASE WHEN developer_prior_titles > 0 AND developer_prior_titles <= 1 THEN 1
       WHEN developer_prior_titles > 1 AND developer_prior_titles <= 3 THEN 2
       WHEN developer_prior_titles > 3 AND developer_prior_titles <= 6 THEN 3
       WHEN developer_prior_titles > 6 AND developer_prior_titles <= 10 THEN 4
       WHEN developer_prior_titles > 10 AND developer_prior_titles <= 30 THEN 5 END AS exp_bin_index
FROM study""")

GENRE_LABEL_CODES = _with(CLEAN_CTE, """
SELECT genre, CAST(row_number() OVER (ORDER BY genre COLLATE "C") - 1 AS INTEGER) AS genre_encoded,
       count(*) AS n_launches
FROM clean WHERE genre IS NOT NULL GROUP BY genre""")

TOP_DECILE_FLAG = _with(STUDY_CTE, "SELECT game_id, score, threshold, is_top10 FROM scored")

TOP_COHORT_ROWS = _with(STUDY_CTE, """
SELECT game_id, title, genre, studio_id, price_usd, wishlists, score FROM scored WHERE is_top10""")

TAG_VOCABULARY = _with(CLEAN_CTE, """
SELECT tag, count(*) AS n_launches,
       CAST(row_number() OVER (ORDER BY tag COLLATE "C") - 1 AS INTEGER) AS position
FROM (SELECT unnest(tags) AS tag FROM clean) GROUP BY tag""")

SCORE_QUANTILES = _with(STUDY_CTE, """
SELECT count(*) AS n_scored, quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.9) AS p90
FROM scored""")

GENRE_VALUE_COUNTS = _with(CLEAN_CTE, """
SELECT genre, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genre COLLATE "C") AS INTEGER) AS rank
FROM clean WHERE genre IS NOT NULL GROUP BY genre""")

PRIOR_TITLES_MEAN_SCORE = _with(STUDY_CTE, """
SELECT developer_prior_titles, count(*) AS n, avg(score) AS mean_score
FROM scored WHERE developer_prior_titles IS NOT NULL GROUP BY 1""")

STUDIO_LAUNCH_SUMMARY = _with(STUDY_CTE, """
SELECT studio_id, any_value(developer) AS developer, count(*) AS n_launches, avg(score) AS mean_score,
       count(*) FILTER (WHERE is_top10) AS n_top, count(*) FILTER (WHERE is_top10) / count(*) AS top_rate
FROM scored WHERE studio_id IS NOT NULL GROUP BY studio_id""")

GENRE_YEAR_SCORE_STATS = _with(STUDY_CTE, """
SELECT genre, CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS n, avg(score) AS mean_score,
       avg(CASE WHEN is_top10 THEN 1.0 ELSE 0.0 END) AS top_share
FROM scored WHERE genre IS NOT NULL GROUP BY 1, 2""")

MONTHLY_RELEASE_TREND = _with(STUDY_CTE, """
SELECT CAST(date_trunc('month', release_date) AS DATE) AS month, count(*) AS n_releases,
       count(*) FILTER (WHERE price_usd = 0) AS n_free, count(score) AS n_scored, avg(score) AS mean_score
FROM study GROUP BY 1""")

STUDIO_TRACK_RECORD_TREND = _with(STUDY_CTE, """
SELECT CASE WHEN developer_prior_titles > 0 AND developer_prior_titles <= 1 THEN 1
            WHEN developer_prior_titles > 1 AND developer_prior_titles <= 3 THEN 2
            WHEN developer_prior_titles > 3 AND developer_prior_titles <= 6 THEN 3
            WHEN developer_prior_titles > 6 AND developer_prior_titles <= 10 THEN 4
            WHEN developer_prior_titles > 10 AND developer_prior_titles <= 30 THEN 5 END AS exp_bin_index,
       CASE WHEN developer_prior_titles > 0 AND developer_prior_titles <= 1 THEN '0-1'
            WHEN developer_prior_titles > 1 AND developer_prior_titles <= 3 THEN '2-3'
            WHEN developer_prior_titles > 3 AND developer_prior_titles <= 6 THEN '4-6'
            WHEN developer_prior_titles > 6 AND developer_prior_titles <= 10 THEN '7-10'
            WHEN developer_prior_titles > 10 AND developer_prior_titles <= 30 THEN '11+' END AS exp_bin,
       CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS n, avg(score) AS mean_score,
       avg(CASE WHEN is_top10 THEN 1.0 ELSE 0.0 END) AS top_share
FROM scored GROUP BY 1, 2, 3""")

DISCOUNT_DEPTH_SCORE_STATS = _with(STUDY_CTE, """
SELECT launch_discount_pct, count(*) AS n, avg(score) AS mean_score,
       quantile_cont(score, 0.5) AS median_score,
       avg(CASE WHEN is_top10 THEN 1.0 ELSE 0.0 END) AS top_share
FROM scored GROUP BY 1""")

FLAG_PREVALENCE_GAP = _with(STUDY_CTE, """
, long AS (
  SELECT is_top10, 'is_f2p' AS feature, is_f2p AS v FROM scored
  UNION ALL SELECT is_top10, 'has_launch_discount', has_launch_discount FROM scored
  UNION ALL SELECT is_top10, 'has_early_access', has_early_access FROM scored
  UNION ALL SELECT is_top10, 'has_multiplayer', has_multiplayer FROM scored
  UNION ALL SELECT is_top10, 'has_demo', has_demo FROM scored
  UNION ALL SELECT is_top10, 'has_controller_support', has_controller_support FROM scored
  UNION ALL SELECT is_top10, 'developer_is_established', developer_is_established FROM scored
), per AS (
  SELECT feature, avg(v::DOUBLE) FILTER (WHERE is_top10) * 100 AS t,
         avg(v::DOUBLE) FILTER (WHERE NOT is_top10) * 100 AS r
  FROM long WHERE v IS NOT NULL GROUP BY feature)
SELECT feature, round_even(t * 10, 0) / 10 AS top_pct, round_even(r * 10, 0) / 10 AS rest_pct,
       round_even((t - r) * 10, 0) / 10 AS gap_pp,
       CAST(row_number() OVER (ORDER BY t - r DESC NULLS LAST, feature COLLATE "C") AS INTEGER) AS rank
FROM per""")

GENRE_SCORE_STATS = _with(STUDY_CTE, """
, g AS (SELECT * FROM scored WHERE genre IS NOT NULL)
SELECT genre, count(*) AS n, avg(score) AS mean, quantile_cont(score, 0.5) AS median,
       stddev_samp(score) AS std, avg(score) - 0.3 * stddev_samp(score) AS band_lo,
       avg(score) + 0.3 * stddev_samp(score) AS band_hi, (SELECT avg(score) FROM g) AS overall_mean,
       CAST(row_number() OVER (ORDER BY avg(score) DESC, genre COLLATE "C") AS INTEGER) AS rank
FROM g GROUP BY genre""")

PRICE_BRACKET_SCORE_STATS = _with(STUDY_CTE, """
, b AS (SELECT *, CASE WHEN price_usd > -0.01 AND price_usd <= 0.01 THEN 1 WHEN price_usd > 0.01 AND price_usd <= 9.99 THEN 2
       WHEN price_usd > 9.99 AND price_usd <= 19.99 THEN 3 WHEN price_usd > 19.99 AND price_usd <= 29.99 THEN 4
       WHEN price_usd > 29.99 AND price_usd <= 59.99 THEN 5 END AS bin_index FROM scored)
SELECT ['F2P', '$1-10', '$10-20', '$20-30', '$30-60'][bin_index] AS price_bin, CAST(bin_index AS INTEGER) AS bin_index,
       count(*) AS n, avg(score) AS mean, stddev_samp(score) AS std,
       avg(score) - 0.3 * stddev_samp(score) AS band_lo, avg(score) + 0.3 * stddev_samp(score) AS band_hi
FROM b WHERE bin_index IS NOT NULL GROUP BY bin_index""")

EXPERIENCE_TOP_RATE = _with(STUDY_CTE, """
, b AS (SELECT *, CASE WHEN developer_prior_titles > 0 AND developer_prior_titles <= 1 THEN 1
       WHEN developer_prior_titles > 1 AND developer_prior_titles <= 3 THEN 2
       WHEN developer_prior_titles > 3 AND developer_prior_titles <= 6 THEN 3
       WHEN developer_prior_titles > 6 AND developer_prior_titles <= 10 THEN 4
       WHEN developer_prior_titles > 10 AND developer_prior_titles <= 30 THEN 5 END AS bin_index FROM scored)
SELECT ['0-1', '2-3', '4-6', '7-10', '11+'][bin_index] AS exp_bin, CAST(bin_index AS INTEGER) AS bin_index,
       count(*) AS n, 100.0 * avg(is_top10::DOUBLE) AS top_rate_pct, 100.0 * avg(is_top10::DOUBLE) > 10 AS above_baseline
FROM b WHERE bin_index IS NOT NULL GROUP BY bin_index""")

TAG_ENRICHMENT = _with(STUDY_CTE, """
, sizes AS (SELECT count(*) FILTER (WHERE is_top10) AS n_top, count(*) FILTER (WHERE NOT is_top10) AS n_rest
            FROM scored),
t AS (SELECT is_top10, unnest(list_distinct(tags)) AS tag FROM scored),
per AS (SELECT tag, count(*) FILTER (WHERE is_top10) AS c_top, count(*) FILTER (WHERE NOT is_top10) AS c_rest
        FROM t GROUP BY tag),
sh AS (SELECT tag, c_top, c_top / n_top::DOUBLE AS ts, c_rest / n_rest::DOUBLE AS rs FROM per, sizes),
e AS (SELECT *, CASE WHEN c_top = 0 THEN 0.0 ELSE ts / rs END AS enr FROM sh WHERE rs > 0.02)
SELECT tag, round_even(ts * 100 * 10, 0) / 10 AS top_pct, round_even(rs * 100 * 10, 0) / 10 AS rest_pct,
       round_even(enr * 100, 0) / 100 AS enrichment,
       CAST(row_number() OVER (ORDER BY enr DESC, tag COLLATE "C") AS INTEGER) AS rank
FROM e""")

NUMERIC_DESCRIBE = _with(STUDY_CTE, """
, long AS (
  SELECT 'price_usd' AS column_name, price_usd::DOUBLE AS v FROM study
  UNION ALL SELECT 'wishlists', wishlists::DOUBLE FROM study
  UNION ALL SELECT 'reviews_24h', reviews_24h::DOUBLE FROM study
  UNION ALL SELECT 'positive_ratio', positive_ratio::DOUBLE FROM study
  UNION ALL SELECT 'peak_ccu_24h', peak_ccu_24h::DOUBLE FROM study
  UNION ALL SELECT 'refund_rate', refund_rate::DOUBLE FROM study
  UNION ALL SELECT 'median_playtime_24h', median_playtime_24h::DOUBLE FROM study
  UNION ALL SELECT 'score', score FROM study)
SELECT column_name, count(v) AS count, round_even(avg(v) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(v) * 100, 0) / 100 AS std, round_even(min(v) * 100, 0) / 100 AS min,
       round_even(quantile_cont(v, 0.25) * 100, 0) / 100 AS p25, round_even(quantile_cont(v, 0.5) * 100, 0) / 100 AS p50,
       round_even(quantile_cont(v, 0.75) * 100, 0) / 100 AS p75, round_even(max(v) * 100, 0) / 100 AS max
FROM long GROUP BY column_name""")

PAID_PRICE_HISTOGRAM = _with(CLEAN_CTE, """
, paid AS (SELECT price_usd AS x FROM clean WHERE price_usd > 0),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM paid),
w AS (SELECT lo, hi, (hi - lo) / 30 AS w FROM rng),
b AS (SELECT least(29, greatest(0, CAST(floor((x - lo) / w) AS INTEGER))) AS e, x, lo, w FROM paid, w),
fixed AS (SELECT CASE WHEN x < lo + e * w THEN e - 1
                      WHEN x >= lo + (e + 1) * w AND e < 29 THEN e + 1 ELSE e END AS bin FROM b)
SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS bin_lo, lo + (i + 1) * w AS bin_hi,
       (SELECT count(*) FROM fixed WHERE fixed.bin = i) AS n
FROM w, range(30) t(i)""")

# Decile = 1 + number of inner edges strictly below the value: (e(d-1), e(d)], e0 in decile 1.
WISHLIST_DECILE_CTE = """
, wv AS (SELECT game_id, wishlists, is_top10 FROM scored WHERE wishlists IS NOT NULL),
edges AS (SELECT quantile_cont(wishlists::DOUBLE, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS inner_edges
          FROM wv),
d AS (SELECT wv.*, 1 + len(list_filter(inner_edges, lambda e: e < wishlists)) AS decile FROM wv, edges)"""

WISHLIST_DECILES = _with(STUDY_CTE, WISHLIST_DECILE_CTE + """
SELECT game_id, wishlists, CAST(decile AS INTEGER) AS decile, 'D' || decile AS label FROM d""")

WISHLIST_DECILE_TOP_RATE = _with(STUDY_CTE, WISHLIST_DECILE_CTE + """
SELECT CAST(t.decile AS INTEGER) AS decile, 'D' || t.decile AS label, count(d.game_id) AS n,
       min(d.wishlists) AS min_wishlists, max(d.wishlists) AS max_wishlists,
       100.0 * avg(d.is_top10::DOUBLE) AS top_rate_pct, 100.0 * avg(d.is_top10::DOUBLE) > 10 AS above_baseline
FROM range(1, 11) t(decile) LEFT JOIN d ON d.decile = t.decile GROUP BY t.decile""")

TARGET_CORRELATIONS = _with(STUDY_CTE, """
, long AS (
  SELECT score, 'price_usd' AS feature, price_usd::DOUBLE AS v FROM scored
  UNION ALL SELECT score, 'is_f2p', is_f2p::DOUBLE FROM scored
  UNION ALL SELECT score, 'has_launch_discount', has_launch_discount::DOUBLE FROM scored
  UNION ALL SELECT score, 'launch_discount_pct', launch_discount_pct::DOUBLE FROM scored
  UNION ALL SELECT score, 'n_tags', n_tags::DOUBLE FROM scored
  UNION ALL SELECT score, 'has_early_access', has_early_access::DOUBLE FROM scored
  UNION ALL SELECT score, 'has_multiplayer', has_multiplayer::DOUBLE FROM scored
  UNION ALL SELECT score, 'has_controller_support', has_controller_support::DOUBLE FROM scored
  UNION ALL SELECT score, 'developer_prior_titles', developer_prior_titles::DOUBLE FROM scored
  UNION ALL SELECT score, 'developer_years_active', developer_years_active::DOUBLE FROM scored
  UNION ALL SELECT score, 'developer_avg_prior_rating', developer_avg_prior_rating::DOUBLE FROM scored
  UNION ALL SELECT score, 'developer_is_established', developer_is_established::DOUBLE FROM scored
  UNION ALL SELECT score, 'wishlists', wishlists::DOUBLE FROM scored
  UNION ALL SELECT score, 'has_demo', has_demo::DOUBLE FROM scored
  UNION ALL SELECT score, 'marketing_score', marketing_score::DOUBLE FROM scored
  UNION ALL SELECT score, 'reviews_24h', reviews_24h::DOUBLE FROM scored
  UNION ALL SELECT score, 'positive_ratio', positive_ratio::DOUBLE FROM scored
  UNION ALL SELECT score, 'peak_ccu_24h', peak_ccu_24h::DOUBLE FROM scored
  UNION ALL SELECT score, 'review_velocity_per_hour', review_velocity_per_hour::DOUBLE FROM scored
  UNION ALL SELECT score, 'refund_rate', refund_rate::DOUBLE FROM scored
  UNION ALL SELECT score, 'median_playtime_24h', median_playtime_24h::DOUBLE FROM scored),
per AS (SELECT feature, corr(score, v) AS r0, count(*) AS n_pairs FROM long WHERE v IS NOT NULL GROUP BY feature),
r AS (SELECT feature, CASE WHEN isnan(r0) THEN NULL ELSE greatest(-1.0, least(1.0, r0)) END AS r, n_pairs FROM per)
SELECT feature, r, n_pairs,
       CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature COLLATE "C") AS INTEGER) AS rank
FROM r""")

SCORE_BOX_BY_DISCOUNT = _with(STUDY_CTE, """
, q AS (SELECT has_launch_discount AS g, count(*) AS n, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
               quantile_cont(score, 0.75) AS q3 FROM scored GROUP BY 1),
w AS (SELECT q.g, min(s.score) FILTER (WHERE s.score >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             max(s.score) FILTER (WHERE s.score <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
      FROM scored s JOIN q ON s.has_launch_discount IS NOT DISTINCT FROM q.g GROUP BY q.g)
SELECT q.g AS has_launch_discount, n, q1, median, q3, whisker_lo, whisker_hi,
       (SELECT count(*) FROM scored s WHERE s.has_launch_discount IS NOT DISTINCT FROM q.g
          AND (s.score < whisker_lo OR s.score > whisker_hi)) AS n_outliers
FROM q JOIN w ON q.g IS NOT DISTINCT FROM w.g""")

SCORE_BOX_BY_STUDIO_TYPE = _with(STUDY_CTE, """
, q AS (SELECT developer_is_established AS g, count(*) AS n, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
               quantile_cont(score, 0.75) AS q3 FROM scored GROUP BY 1),
w AS (SELECT q.g, min(s.score) FILTER (WHERE s.score >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             max(s.score) FILTER (WHERE s.score <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
      FROM scored s JOIN q ON s.developer_is_established IS NOT DISTINCT FROM q.g GROUP BY q.g)
SELECT q.g AS developer_is_established, n, q1, median, q3, whisker_lo, whisker_hi,
       (SELECT count(*) FROM scored s WHERE s.developer_is_established IS NOT DISTINCT FROM q.g
          AND (s.score < whisker_lo OR s.score > whisker_hi)) AS n_outliers
FROM q JOIN w ON q.g IS NOT DISTINCT FROM w.g""")

# Equal-width bins: floor estimate, then corrected against the reported edges lo + i * w.
SCORE_WISHLIST_GRID = _with(STUDY_CTE, """
, pts AS (SELECT log10(greatest(wishlists, 1)::DOUBLE) AS x, score AS y, is_top10 FROM scored
          WHERE wishlists IS NOT NULL),
rx AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi FROM pts),
ry AS (SELECT CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo,
              CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi FROM pts),
b AS (SELECT p.*, xlo, (xhi - xlo) / 20 AS xw, ylo, (yhi - ylo) / 20 AS yw FROM pts p, rx, ry),
e AS (SELECT *, least(19, greatest(0, CAST(floor((x - xlo) / xw) AS INTEGER))) AS ex,
                least(19, greatest(0, CAST(floor((y - ylo) / yw) AS INTEGER))) AS ey FROM b),
f AS (SELECT CASE WHEN x < xlo + ex * xw THEN ex - 1 WHEN x >= xlo + (ex + 1) * xw AND ex < 19 THEN ex + 1 ELSE ex END AS bx,
             CASE WHEN y < ylo + ey * yw THEN ey - 1 WHEN y >= ylo + (ey + 1) * yw AND ey < 19 THEN ey + 1 ELSE ey END AS "by", is_top10 FROM e)
SELECT CAST(bx AS INTEGER) AS bx, CAST("by" AS INTEGER) AS "by", count(*) AS n,
       avg(is_top10::DOUBLE) AS top_share
FROM f GROUP BY 1, 2""")

WISHLIST_LOG_DENSITY = _with(STUDY_CTE, """
, pts AS (SELECT CASE WHEN is_top10 THEN 'top' ELSE 'rest' END AS cohort,
                 log10(greatest(wishlists, 1)::DOUBLE) AS x FROM scored WHERE wishlists IS NOT NULL),
rng AS (SELECT cohort, count(*) AS n_c,
               CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM pts GROUP BY cohort),
w AS (SELECT cohort, n_c, lo, (hi - lo) / 40 AS w FROM rng),
e AS (SELECT p.cohort, p.x, w.lo, w.w, least(39, greatest(0, CAST(floor((p.x - w.lo) / w.w) AS INTEGER))) AS e
      FROM pts p JOIN w USING (cohort)),
f AS (SELECT cohort, CASE WHEN x < lo + e * w THEN e - 1 WHEN x >= lo + (e + 1) * w AND e < 39 THEN e + 1 ELSE e END AS bin FROM e),
c AS (SELECT cohort, bin, count(*) AS n FROM f GROUP BY 1, 2)
SELECT w.cohort, CAST(t.i AS INTEGER) AS bin, lo + t.i * w AS bin_lo, lo + (t.i + 1) * w AS bin_hi,
       coalesce(c.n, 0) AS n,
       coalesce(c.n, 0)::DOUBLE / (n_c::DOUBLE * ((lo + (t.i + 1) * w) - (lo + t.i * w))) AS density
FROM w CROSS JOIN range(40) t(i) LEFT JOIN c ON c.cohort = w.cohort AND c.bin = t.i""")

TOP_FEATURE_CORRELATION_MATRIX = _with(STUDY_CTE, """
, long AS (
  SELECT game_id, score, 'price_usd' AS feature, price_usd::DOUBLE AS v FROM scored
  UNION ALL SELECT game_id, score, 'is_f2p', is_f2p::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'has_launch_discount', has_launch_discount::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'launch_discount_pct', launch_discount_pct::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'n_tags', n_tags::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'has_early_access', has_early_access::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'has_multiplayer', has_multiplayer::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'has_controller_support', has_controller_support::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'developer_prior_titles', developer_prior_titles::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'developer_years_active', developer_years_active::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'developer_avg_prior_rating', developer_avg_prior_rating::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'developer_is_established', developer_is_established::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'wishlists', wishlists::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'has_demo', has_demo::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'marketing_score', marketing_score::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'reviews_24h', reviews_24h::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'positive_ratio', positive_ratio::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'peak_ccu_24h', peak_ccu_24h::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'review_velocity_per_hour', review_velocity_per_hour::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'refund_rate', refund_rate::DOUBLE FROM scored
  UNION ALL SELECT game_id, score, 'median_playtime_24h', median_playtime_24h::DOUBLE FROM scored),
per AS (SELECT feature, corr(score, v) AS r0 FROM long WHERE v IS NOT NULL GROUP BY feature),
ranked AS (SELECT feature, row_number() OVER (
             ORDER BY abs(CASE WHEN isnan(r0) THEN NULL ELSE r0 END) DESC NULLS LAST, feature COLLATE "C") AS pos
           FROM per),
vars AS (SELECT feature, pos FROM ranked WHERE pos <= 10 UNION ALL SELECT 'score', 11),
lv AS (SELECT game_id, feature, v FROM long WHERE v IS NOT NULL
       UNION ALL SELECT game_id, 'score', score FROM scored),
pairs AS (SELECT a.feature AS feature_a, b.feature AS feature_b FROM vars a JOIN vars b ON a.pos < b.pos),
vals AS (SELECT p.feature_a, p.feature_b, la.v AS va, lb.v AS vb
         FROM pairs p JOIN lv la ON la.feature = p.feature_a JOIN lv lb ON lb.feature = p.feature_b
         AND lb.game_id = la.game_id),
r AS (SELECT feature_a, feature_b, corr(vb, va) AS r0 FROM vals GROUP BY 1, 2)
SELECT p.feature_a, p.feature_b,
       CASE WHEN r.r0 IS NULL OR isnan(r.r0) THEN NULL ELSE greatest(-1.0, least(1.0, r.r0)) END AS r
FROM pairs p LEFT JOIN r USING (feature_a, feature_b)""")

TREND_ROWS_CTE = """
, t AS (SELECT developer_avg_prior_rating AS x, score AS y FROM scored WHERE developer_avg_prior_rating IS NOT NULL),
line AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM t),
pr AS (SELECT y, intercept + slope * x AS prediction, y - (intercept + slope * x) AS residual FROM t, line)"""

TREND_LINE_METRICS = _with(STUDY_CTE, TREND_ROWS_CTE + """
SELECT count(*) AS n,
       1 - sum(residual * residual) / CASE WHEN var_pop(y) * count(*) > 0 THEN var_pop(y) * count(*) END AS r2,
       avg(abs(residual)) AS mae
FROM pr""")

TREND_RESIDUAL_HISTOGRAM = _with(STUDY_CTE, TREND_ROWS_CTE + """,
res AS (SELECT residual AS x FROM pr WHERE residual IS NOT NULL),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM res),
w AS (SELECT lo, hi, (hi - lo) / 50 AS w FROM rng WHERE lo IS NOT NULL),
b AS (SELECT least(49, greatest(0, CAST(floor((x - lo) / w) AS INTEGER))) AS e, x, lo, w FROM res, w),
fixed AS (SELECT CASE WHEN x < lo + e * w THEN e - 1
                      WHEN x >= lo + (e + 1) * w AND e < 49 THEN e + 1 ELSE e END AS bin FROM b)
SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS bin_lo, lo + (i + 1) * w AS bin_hi,
       (SELECT count(*) FROM fixed WHERE fixed.bin = i) AS n
FROM w, range(50) t(i)""")

CHECKLIST_PASS_RATES = _with(STUDY_CTE, """
, long AS (
  SELECT is_top10, 'rule_track_record' AS rule, (coalesce(developer_prior_titles >= 3 AND developer_avg_prior_rating > 0.70, false))::DOUBLE AS passed FROM scored
  UNION ALL SELECT is_top10, 'rule_wishlists', (coalesce(wishlists > 50000, false))::DOUBLE FROM scored
  UNION ALL SELECT is_top10, 'rule_marketing', (coalesce(marketing_score >= 60, false))::DOUBLE FROM scored
  UNION ALL SELECT is_top10, 'rule_demo', (coalesce(has_demo, false))::DOUBLE FROM scored
  UNION ALL SELECT is_top10, 'rule_price', (coalesce(price_usd >= 10 AND price_usd <= 30, false))::DOUBLE FROM scored
  UNION ALL SELECT is_top10, 'rule_not_early_access', (coalesce(NOT has_early_access, false))::DOUBLE FROM scored
  UNION ALL SELECT is_top10, 'rule_midweek', (coalesce(isodow(release_date) IN (2, 3, 4), false))::DOUBLE FROM scored),
per AS (SELECT rule, avg(passed) FILTER (WHERE is_top10) AS top_pass_rate,
               avg(passed) FILTER (WHERE NOT is_top10) AS rest_pass_rate FROM long GROUP BY rule)
SELECT rule, top_pass_rate, rest_pass_rate,
       top_pass_rate / CASE WHEN rest_pass_rate > 0 THEN rest_pass_rate END AS lift
FROM per""")

SCORE_COMPONENT_CONTRIBUTIONS = _with(STUDY_CTE, """
, c AS (SELECT CASE WHEN is_top10 THEN 'top' ELSE 'rest' END AS cohort, * EXCLUDE (is_top10) FROM scored),
long AS (
  SELECT cohort, 'positive_ratio' AS component, 30.0 * positive_ratio::DOUBLE AS points FROM c
  UNION ALL SELECT cohort, 'reviews_24h', 20.0 * least(reviews_24h::DOUBLE / 500.0, 1.0) FROM c
  UNION ALL SELECT cohort, 'peak_ccu_24h', 20.0 * least(peak_ccu_24h::DOUBLE / 5000.0, 1.0) FROM c
  UNION ALL SELECT cohort, 'median_playtime_24h', 15.0 * least(median_playtime_24h::DOUBLE / 3.0, 1.0) FROM c
  UNION ALL SELECT cohort, 'refund_rate', 15.0 * (1.0 - refund_rate::DOUBLE) FROM c)
SELECT cohort, component, avg(points) AS mean_points, count(*) AS n FROM long GROUP BY 1, 2""")

DEMO_CONVERSION_TOP_RATE = _with(STUDY_CTE, """
, dv AS (SELECT game_id, demo_conversion_rate, score, is_top10 FROM scored
         WHERE coalesce(has_demo, false) AND demo_conversion_rate IS NOT NULL),
edges AS (SELECT quantile_cont(demo_conversion_rate, [0.2, 0.4, 0.6, 0.8]) AS inner_edges FROM dv),
d AS (SELECT dv.*, 1 + len(list_filter(inner_edges, lambda e: e < demo_conversion_rate)) AS quintile
      FROM dv, edges)
SELECT CAST(t.quintile AS INTEGER) AS quintile, 'Q' || t.quintile AS label, count(d.game_id) AS n,
       min(d.demo_conversion_rate) AS min_conversion, max(d.demo_conversion_rate) AS max_conversion,
       avg(d.score) AS mean_score, 100.0 * avg(d.is_top10::DOUBLE) AS top_rate_pct,
       100.0 * avg(d.is_top10::DOUBLE) > 10 AS above_baseline
FROM range(1, 6) t(quintile) LEFT JOIN d ON d.quintile = t.quintile GROUP BY t.quintile""")

STUDIO_NAME_COLLISIONS = """
WITH sl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY studio_id ORDER BY updated_at DESC) AS rn
                 FROM studios) WHERE rn = 1)
SELECT lower(trim(studio_name)) AS norm_name, count(DISTINCT studio_id) AS n_studios,
       list_sort(list(DISTINCT studio_id)) AS studio_ids
FROM sl WHERE studio_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT studio_id) >= 2
"""

READINESS_CHECKLIST = _with(STUDY_CTE, """
SELECT game_id, r1 AS rule_track_record, r2 AS rule_wishlists, r3 AS rule_marketing, r4 AS rule_demo,
       r5 AS rule_price, r6 AS rule_not_early_access, r7 AS rule_midweek,
       CAST(r1::INT + r2::INT + r3::INT + r4::INT + r5::INT + r6::INT + r7::INT AS INTEGER) AS n_passed
FROM (SELECT game_id,
        coalesce(developer_prior_titles >= 3 AND developer_avg_prior_rating > 0.70, false) AS r1,
        coalesce(wishlists > 50000, false) AS r2, coalesce(marketing_score >= 60, false) AS r3,
        coalesce(has_demo, false) AS r4, coalesce(price_usd >= 10 AND price_usd <= 30, false) AS r5,
        coalesce(NOT has_early_access, false) AS r6,
        coalesce(isodow(release_date) IN (2, 3, 4), false) AS r7
      FROM study)""")

TOP_LAUNCHES_BY_SCORE = _with(STUDY_CTE, """
SELECT CAST(row_number() OVER (ORDER BY score DESC, game_id COLLATE "C") AS INTEGER) AS rank,
       game_id, title, genre, score
FROM scored ORDER BY score DESC, game_id COLLATE "C" LIMIT 20""")

LAUNCH_REVISION_CHANGES = """
WITH d AS (SELECT DISTINCT * FROM game_launches),
agg AS (
  SELECT game_id, count(DISTINCT ingested_at) AS n_versions,
         arg_min({'r': reviews_24h, 'p': peak_ccu_24h, 'q': positive_ratio}, ingested_at) AS f,
         arg_max({'r': reviews_24h, 'p': peak_ccu_24h, 'q': positive_ratio}, ingested_at) AS l,
         epoch_us(max(ingested_at)) - epoch_us(min(ingested_at)) AS us_between
  FROM d GROUP BY game_id HAVING count(DISTINCT ingested_at) >= 2)
SELECT game_id, n_versions, f.r AS first_reviews_24h, l.r AS last_reviews_24h, l.r - f.r AS delta_reviews,
       f.p AS first_peak_ccu_24h, l.p AS last_peak_ccu_24h, l.p - f.p AS delta_peak_ccu,
       f.q AS first_positive_ratio, l.q AS last_positive_ratio, us_between / 3600000000.0 AS hours_between
FROM agg
"""

TIER_DISTRIBUTION = _with(STUDY_CTE, """
SELECT d.tier_index, d.success_tier, count(s.game_id) AS n,
       100.0 * count(s.game_id) / (SELECT count(*) FROM scored) AS pct
FROM (VALUES (1, 'Flop', 0, 30), (2, 'Below Avg', 30, 50), (3, 'Average', 50, 70), (4, 'Good', 70, 85),
             (5, 'Elite', 85, 100)) d(tier_index, success_tier, lo, hi)
LEFT JOIN scored s ON s.score > d.lo AND s.score <= d.hi
GROUP BY 1, 2""")

DATASET_PROFILE = _with(STUDY_CTE, """
SELECT count(*) AS n_rows, 20 AS n_columns, count(DISTINCT studio_id) AS n_studios,
       min(release_date) AS first_release, max(release_date) AS last_release, avg(score) AS mean_score,
       (SELECT threshold FROM thr) AS p90_score, quantile_cont(price_usd, 0.5) AS median_price,
       100.0 * avg(CASE WHEN is_f2p THEN 1.0 ELSE 0.0 END) AS pct_free,
       100.0 * avg(CASE WHEN has_early_access THEN 1.0 ELSE 0.0 END) AS pct_early_access
FROM study""")

COHORT_PROFILE = _with(STUDY_CTE, """
SELECT CASE WHEN is_top10 THEN 'top' ELSE 'rest' END AS cohort, count(*) AS n, avg(score) AS mean_score,
       avg(wishlists) AS mean_wishlists, avg(price_usd) AS mean_price,
       avg(developer_prior_titles) AS mean_prior_titles, avg(developer_avg_prior_rating) AS mean_prior_rating,
       avg(positive_ratio) AS mean_positive_ratio, avg(peak_ccu_24h) AS mean_peak_ccu,
       avg(refund_rate) AS mean_refund_rate, avg(median_playtime_24h) AS mean_playtime,
       avg(marketing_score) AS mean_marketing, avg(has_demo::DOUBLE) AS demo_rate,
       avg(developer_is_established::DOUBLE) AS established_rate, avg(has_early_access::DOUBLE) AS early_access_rate,
       (SELECT avg(wishlists) FILTER (WHERE is_top10) / nullif(avg(wishlists) FILTER (WHERE NOT is_top10), 0)
        FROM scored) AS wishlist_multiplier
FROM scored GROUP BY 1""")

WEEKDAY_SCORE_PROFILE = _with(STUDY_CTE, """
, per AS (SELECT dayname(release_date) AS d, count(*) AS n, avg(score) AS mean_score FROM scored GROUP BY 1),
days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
         (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_index, release_day_of_week))
SELECT days.day_index, days.release_day_of_week, coalesce(per.n, 0) AS n, per.mean_score,
       (SELECT avg(mean_score) FROM per) AS baseline,
       per.mean_score > (SELECT avg(mean_score) FROM per) AS above_baseline
FROM days LEFT JOIN per ON per.d = days.release_day_of_week""")

GENRE_OVERREPRESENTATION = _with(STUDY_CTE, """
, g AS (SELECT genre, count(*) FILTER (WHERE is_top10) AS t, count(*) AS a FROM scored
        WHERE genre IS NOT NULL GROUP BY genre),
r AS (SELECT *, row_number() OVER (ORDER BY t DESC, genre COLLATE "C") AS rank FROM g)
SELECT genre, CAST(rank AS INTEGER) AS rank,
       t / (SELECT count(*) FILTER (WHERE is_top10) FROM scored) AS top_share,
       a / (SELECT count(*) FROM scored) AS all_share,
       (t / (SELECT count(*) FILTER (WHERE is_top10) FROM scored)) / (a / (SELECT count(*) FROM scored)) AS ratio
FROM r WHERE rank <= 5""")

PRICE_TOP_RATE = _with(STUDY_CTE, """
, b AS (SELECT *, CASE WHEN price_usd > -0.01 AND price_usd <= 0.01 THEN 1 WHEN price_usd > 0.01 AND price_usd <= 4.99 THEN 2
       WHEN price_usd > 4.99 AND price_usd <= 9.99 THEN 3 WHEN price_usd > 9.99 AND price_usd <= 14.99 THEN 4
       WHEN price_usd > 14.99 AND price_usd <= 19.99 THEN 5 WHEN price_usd > 19.99 AND price_usd <= 29.99 THEN 6
       WHEN price_usd > 29.99 AND price_usd <= 59.99 THEN 7 END AS bin_index FROM scored)
SELECT ['F2P', '$1-5', '$5-10', '$10-15', '$15-20', '$20-30', '$30-60'][bin_index] AS price_bin_fine,
       CAST(bin_index AS INTEGER) AS bin_index, count(*) AS n,
       100.0 * avg(is_top10::DOUBLE) AS top_rate_pct, 100.0 * avg(is_top10::DOUBLE) > 10 AS above_baseline
FROM b WHERE bin_index IS NOT NULL GROUP BY bin_index""")

SCORE_HISTOGRAM = _with(STUDY_CTE, """
, rng AS (SELECT CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
                 CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi FROM scored),
w AS (SELECT lo, hi, (hi - lo) / 50 AS w FROM rng),
b AS (SELECT least(49, greatest(0, CAST(floor((score - lo) / w) AS INTEGER))) AS e, score, lo, w FROM scored, w),
fixed AS (SELECT CASE WHEN score < lo + e * w THEN e - 1
                      WHEN score >= lo + (e + 1) * w AND e < 49 THEN e + 1 ELSE e END AS bin FROM b)
SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS bin_lo, lo + (i + 1) * w AS bin_hi,
       (SELECT count(*) FROM fixed WHERE fixed.bin = i) AS n
FROM w, range(50) t(i)""")


ORACLE_SQL = {
    "launch_outcome_score": LAUNCH_OUTCOME_SCORE,
    "release_date_parts": RELEASE_DATE_PARTS,
    "review_velocity": REVIEW_VELOCITY,
    "launch_tag_flags": LAUNCH_TAG_FLAGS,
    "launch_tags_normalized": LAUNCH_TAGS_NORMALIZED,
    "uncatalogued_tags": UNCATALOGUED_TAGS,
    "success_tier_bins": SUCCESS_TIER_BINS,
    "price_bracket_bins": PRICE_BRACKET_BINS,
    "experience_bins": EXPERIENCE_BINS,
    "genre_label_codes": GENRE_LABEL_CODES,
    "top_decile_flag": TOP_DECILE_FLAG,
    "top_cohort_rows": TOP_COHORT_ROWS,
    "tag_vocabulary": TAG_VOCABULARY,
    "score_quantiles": SCORE_QUANTILES,
    "genre_value_counts": GENRE_VALUE_COUNTS,
    "prior_titles_mean_score": PRIOR_TITLES_MEAN_SCORE,
    "studio_launch_summary": STUDIO_LAUNCH_SUMMARY,
    "genre_year_score_stats": GENRE_YEAR_SCORE_STATS,
    "monthly_release_trend": MONTHLY_RELEASE_TREND,
    "studio_track_record_trend": STUDIO_TRACK_RECORD_TREND,
    "flag_prevalence_gap": FLAG_PREVALENCE_GAP,
    "genre_score_stats": GENRE_SCORE_STATS,
    "price_bracket_score_stats": PRICE_BRACKET_SCORE_STATS,
    "experience_top_rate": EXPERIENCE_TOP_RATE,
    "tag_enrichment": TAG_ENRICHMENT,
    "numeric_describe": NUMERIC_DESCRIBE,
    "paid_price_histogram": PAID_PRICE_HISTOGRAM,
    "wishlist_deciles": WISHLIST_DECILES,
    "wishlist_decile_top_rate": WISHLIST_DECILE_TOP_RATE,
    "target_correlations": TARGET_CORRELATIONS,
    "score_box_by_discount": SCORE_BOX_BY_DISCOUNT,
    "score_box_by_studio_type": SCORE_BOX_BY_STUDIO_TYPE,
    "score_wishlist_grid": SCORE_WISHLIST_GRID,
    "wishlist_log_density": WISHLIST_LOG_DENSITY,
    "top_feature_correlation_matrix": TOP_FEATURE_CORRELATION_MATRIX,
    "trend_line_metrics": TREND_LINE_METRICS,
    "trend_residual_histogram": TREND_RESIDUAL_HISTOGRAM,
    "checklist_pass_rates": CHECKLIST_PASS_RATES,
    "score_component_contributions": SCORE_COMPONENT_CONTRIBUTIONS,
    "demo_conversion_top_rate": DEMO_CONVERSION_TOP_RATE,
    "discount_depth_score_stats": DISCOUNT_DEPTH_SCORE_STATS,
    "readiness_checklist": READINESS_CHECKLIST,
    "top_launches_by_score": TOP_LAUNCHES_BY_SCORE,
    "tier_distribution": TIER_DISTRIBUTION,
    "dataset_profile": DATASET_PROFILE,
    "cohort_profile": COHORT_PROFILE,
    "weekday_score_profile": WEEKDAY_SCORE_PROFILE,
    "genre_overrepresentation": GENRE_OVERREPRESENTATION,
    "price_top_rate": PRICE_TOP_RATE,
    "score_histogram": SCORE_HISTOGRAM,
}


def oracle_queries() -> dict[str, str]:
    """Map of result-table name to its reference SQL."""
    return dict(ORACLE_SQL)
