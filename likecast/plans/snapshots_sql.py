"""DuckDB statements of what the snapshot jobs return, over a view named post_snapshots.

They restate the rules relationally, independently of the Spark code, so the
jobs can be checked against them.
"""

_VALID = """
    WITH t AS (
      SELECT snapshot_id, regexp_replace(post_id, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS post_id,
             captured_at, text, author, hashtags, likes
      FROM post_snapshots)
"""

_PROBLEM = """
      CASE WHEN post_id IS NULL OR post_id = '' THEN 'post_id'
           WHEN text IS NULL THEN 'text'
           WHEN author IS NULL THEN 'author'
           WHEN author.screen_name IS NULL THEN 'screen_name'
           WHEN author.followers_count IS NULL THEN 'followers_count'
           WHEN author.friends_count IS NULL THEN 'friends_count'
           WHEN author.listed_count IS NULL THEN 'listed_count'
           WHEN author.favourites_count IS NULL THEN 'favourites_count'
           WHEN author.statuses_count IS NULL THEN 'statuses_count'
           WHEN author.verified IS NULL THEN 'verified'
           WHEN hashtags IS NULL OR len(list_filter(hashtags, lambda x: x IS NULL)) > 0 THEN 'hashtags'
           WHEN likes IS NULL THEN 'likes' END
"""

SNAPSHOT_VALIDATE_SQL = _VALID + f"""
    SELECT snapshot_id, post_id, ({_PROBLEM}) IS NULL AS valid, {_PROBLEM} AS problem FROM t
"""

SNAPSHOT_CLEAN_SQL = _VALID + f"""
    SELECT min(snapshot_id) AS snapshot_id, post_id, captured_at, text, author, hashtags, likes
    FROM t WHERE ({_PROBLEM}) IS NULL
    GROUP BY post_id, captured_at, text, author, hashtags, likes
"""

_CLEAN = f"WITH c AS ({SNAPSHOT_CLEAN_SQL})"

SNAPSHOT_LATEST_SQL = _CLEAN + """
    SELECT post_id, snapshot_id, captured_at, text, author, hashtags, likes FROM (
      SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY captured_at DESC, snapshot_id DESC) AS rn FROM c)
    WHERE rn = 1
"""

SNAPSHOT_LIKE_GROWTH_SQL = _CLEAN + """
    SELECT post_id, count(*) AS snapshots, min(captured_at) AS first_at, max(captured_at) AS last_at,
           arg_min(likes, (captured_at, snapshot_id)) AS first_likes,
           arg_max(likes, (captured_at, snapshot_id)) AS last_likes, max(likes) AS max_likes,
           CAST(arg_max(likes, (captured_at, snapshot_id)) AS BIGINT)
             - CAST(arg_min(likes, (captured_at, snapshot_id)) AS BIGINT) AS gain
    FROM c GROUP BY post_id
"""

SNAPSHOT_UNIQUE_POSTS_SQL = _CLEAN + """
    SELECT id, text, author, hashtags, likes FROM (
      SELECT post_id AS id, text, author, hashtags, likes,
             row_number() OVER (PARTITION BY post_id ORDER BY likes DESC, author DESC, text DESC, hashtags DESC) AS rn
      FROM c)
    WHERE rn = 1
"""

POST_LIKES_VERSIONS_SQL = _CLEAN + """
    , o AS (
      SELECT post_id, captured_at, snapshot_id, likes,
             row_number() OVER w = 1 OR lag(likes) OVER w <> likes AS start
      FROM c WINDOW w AS (PARTITION BY post_id ORDER BY captured_at, snapshot_id)),
    n AS (
      SELECT *, sum(CASE WHEN start THEN 1 ELSE 0 END) OVER (PARTITION BY post_id ORDER BY captured_at, snapshot_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM o),
    g AS (
      SELECT post_id, CAST(version AS INTEGER) AS version, arg_min(likes, (captured_at, snapshot_id)) AS likes,
             min(captured_at) AS valid_from, count(*) AS polls
      FROM n GROUP BY post_id, version)
    SELECT post_id, version, likes, valid_from,
           lead(valid_from) OVER (PARTITION BY post_id ORDER BY version) AS valid_to,
           lead(valid_from) OVER (PARTITION BY post_id ORDER BY version) IS NULL AS is_current, polls
    FROM g
"""
