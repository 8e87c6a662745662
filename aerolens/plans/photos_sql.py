"""DuckDB reference queries for :mod:`aerolens.plans.photos`. Reports use the join without pre-aggregation."""

_JOINED = (
    "(SELECT * FROM photos JOIN photo_times USING (photo_id) WHERE photo_id <> '')"
)

PHOTO_TIME_JOIN = f"SELECT photo_id, created_dt, likes FROM {_JOINED}"

MATCHED_PHOTOS = f"SELECT photo_id, min(created_dt) AS created_dt, max(likes) AS likes FROM {_JOINED} GROUP BY ALL"

PHOTO_JOIN_KEY_REPORT = """
SELECT photo_id, coalesce(p.n, 0) AS n_photos, coalesce(t.n, 0) AS n_times, coalesce(p.n * t.n, 0) AS joined_rows
FROM (SELECT photo_id, count(*) AS n FROM photos GROUP BY ALL) p
FULL JOIN (SELECT photo_id, count(*) AS n FROM photo_times GROUP BY ALL) t USING (photo_id)
WHERE photo_id <> ''
"""

PHOTO_JOIN_FANOUT_SUMMARY = f"""
SELECT ['zero', 'one', 'many'][least(n_photos, 2) + 1] AS photo_side,
       ['zero', 'one', 'many'][least(n_times, 2) + 1] AS time_side,
       count(*) AS n_keys, sum(n_photos)::BIGINT AS n_photo_rows, sum(n_times)::BIGINT AS n_time_rows,
       sum(k.joined_rows)::BIGINT AS joined_rows, max(k.joined_rows) AS max_joined_rows,
       first(photo_id ORDER BY n_photos + n_times DESC, photo_id) AS heaviest_id
FROM ({PHOTO_JOIN_KEY_REPORT}) k GROUP BY ALL
"""

PHOTO_JOIN_DROPPED_ROWS = f"""
SELECT side, CASE WHEN photo_id <> '' THEN 'no_partner' ELSE 'no_id' END AS reason, photo_id, likes, created_dt
FROM (SELECT 'photos' AS side, photo_id, likes FROM photos
      UNION ALL BY NAME SELECT 'times' AS side, * FROM photo_times)
ANTI JOIN {_JOINED} USING (photo_id)
"""

LIKES_BY_CREATION_DAY = f"""
SELECT created_dt::DATE AS created_day, count(*) AS n_photos, sum(likes)::BIGINT AS total_likes,
       avg(likes) AS avg_likes, max(likes) AS max_likes
FROM ({MATCHED_PHOTOS}) GROUP BY ALL
"""

TOP_LIKED_PHOTOS_PER_MONTH = f"""
SELECT date_trunc('month', created_dt)::DATE AS created_month,
       (row_number() OVER (PARTITION BY created_month ORDER BY likes DESC, photo_id))::INT AS place,
       photo_id, created_dt, likes
FROM ({MATCHED_PHOTOS}) WHERE likes IS NOT NULL AND created_dt IS NOT NULL QUALIFY place <= 5
"""

LIKES_BY_FILTER_AND_HOUR = f"""
SELECT filter_name, hour(created_dt)::INT AS created_hour, count(*) AS n_rows,
       count(DISTINCT photo_id) AS n_photos, avg(likes) AS avg_likes
FROM {_JOINED} GROUP BY ALL
"""

USER_PHOTO_ACTIVITY = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT photo_id) AS n_photos, min(created_dt) AS first_created,
       max(created_dt) AS last_created, max(likes) AS max_likes
FROM {_JOINED} GROUP BY ALL
"""
