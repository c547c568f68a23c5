"""Reference SQL of the match-sheet outputs, for DuckDB over the delivered
tables registered as views under their own names. {focal} is the focal team
as a quoted literal."""

CURRENT_CTE = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) AS rn
        FROM football_matches)
    WHERE rn = 1
),
fin AS (SELECT * FROM cur WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
sides AS (
    SELECT match_id, competition_id, match_date, kick_off, home_team_id AS team_id, home_team_name AS team_name,
           home_score AS gf, away_score AS ga, 'home' AS venue FROM fin
    UNION ALL
    SELECT match_id, competition_id, match_date, kick_off, away_team_id, away_team_name,
           away_score, home_score, 'away' FROM fin
),
pts AS (SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM sides),
ratings AS (
    SELECT CASE WHEN strpos(n1, 'FC K' || chr(65533) || 'hlerwald') > 0
                THEN overlay(n1 PLACING 'FC Köhlerwald' FROM strpos(n1, 'FC K' || chr(65533) || 'hlerwald')
                             FOR length('FC K' || chr(65533) || 'hlerwald'))
                ELSE n1 END AS team_name,
           games, points, points_per_match, goal_difference,
           CASE WHEN points_per_match >= 0 AND points_per_match <= 1 THEN 'Tier 3'
                WHEN points_per_match > 1 AND points_per_match <= 2 THEN 'Tier 2'
                WHEN points_per_match > 2 AND points_per_match <= 3 THEN 'Tier 1' END AS opponent_tier
    FROM (
        SELECT *,
               CASE WHEN strpos(team_name, 'Borussia H' || chr(65533) || 'henstein') > 0
                    THEN overlay(team_name PLACING 'Borussia Höhenstein'
                                 FROM strpos(team_name, 'Borussia H' || chr(65533) || 'henstein')
                                 FOR length('Borussia H' || chr(65533) || 'henstein'))
                    ELSE team_name END AS n1
        FROM team_ratings)
),
summary AS (
    SELECT c.competition_name, c.match_id, c.match_week,
           strftime(try_cast(regexp_extract(c.match_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-'
                    || lpad(regexp_extract(c.match_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-'
                    || lpad(regexp_extract(c.match_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0')
                    AS DATE), '%d/%m/%Y') AS match_date,
           c.home_team_id, c.home_team_name, c.home_score,
           CASE WHEN c.home_score > c.away_score THEN 'Win' WHEN c.home_score < c.away_score THEN 'Loss'
                WHEN c.home_score = c.away_score THEN 'Draw' END AS home_team_result,
           c.away_team_id, c.away_team_name, c.away_score,
           CASE WHEN c.away_score > c.home_score THEN 'Win' WHEN c.away_score < c.home_score THEN 'Loss'
                WHEN c.away_score = c.home_score THEN 'Draw' END AS away_team_result,
           CASE WHEN c.home_team_name = {focal} THEN
                    CASE WHEN c.home_score > c.away_score THEN 'Win' WHEN c.home_score < c.away_score THEN 'Loss'
                         WHEN c.home_score = c.away_score THEN 'Draw' END
                WHEN c.away_team_name = {focal} THEN
                    CASE WHEN c.away_score > c.home_score THEN 'Win' WHEN c.away_score < c.home_score THEN 'Loss'
                         WHEN c.away_score = c.home_score THEN 'Draw' END
           END AS focal_result,
           CASE WHEN c.home_team_name = {focal} THEN c.away_team_name ELSE c.home_team_name END AS opposition,
           r.points_per_match, r.goal_difference, r.opponent_tier
    FROM cur c
    LEFT JOIN ratings r
      ON r.team_name = CASE WHEN c.home_team_name = {focal} THEN c.away_team_name ELSE c.home_team_name END
)
"""

MATCH_UPSERT_SQL = CURRENT_CTE + """
SELECT match_id, match_date, kick_off, competition_id, competition_name, season_id, season_name, match_week,
       home_team_id, home_team_name, home_score, away_team_id, away_team_name, away_score, match_status,
       last_updated, stadium_name, referee_name
FROM cur
"""

RATING_LOAD_SQL = CURRENT_CTE + "SELECT team_name, games, points, points_per_match, goal_difference, opponent_tier FROM ratings"

MATCH_SUMMARY_SQL = CURRENT_CTE + "SELECT * FROM summary"

SEASON_TABLE_SQL = CURRENT_CTE + """
, agg AS (
    SELECT competition_id, team_id, min(team_name) AS team_name,
           count(*) FILTER (WHERE points = 3) AS won, count(*) FILTER (WHERE points = 1) AS drawn,
           count(*) FILTER (WHERE points = 0) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against
    FROM pts GROUP BY competition_id, team_id
)
SELECT competition_id, team_id, team_name, won + drawn + lost AS played, won, drawn, lost, goals_for,
       goals_against, goals_for - goals_against AS goal_difference, 3 * won + drawn AS points,
       CAST(rank() OVER (PARTITION BY competition_id
                         ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER)
           AS position
FROM agg
"""

HEAD_TO_HEAD_SQL = CURRENT_CTE + """
, pairs AS (
    SELECT least(home_team_id, away_team_id) AS team_a_id, greatest(home_team_id, away_team_id) AS team_b_id,
           CASE WHEN home_team_id <= away_team_id THEN home_score ELSE away_score END AS ag,
           CASE WHEN home_team_id <= away_team_id THEN away_score ELSE home_score END AS bg
    FROM fin
)
SELECT team_a_id, team_b_id, count(*) AS matches, count(*) FILTER (WHERE ag > bg) AS a_wins,
       count(*) FILTER (WHERE ag < bg) AS b_wins, count(*) FILTER (WHERE ag = bg) AS draws,
       sum(ag) AS a_goals, sum(bg) AS b_goals
FROM pairs GROUP BY team_a_id, team_b_id
"""

HOME_AWAY_SPLIT_SQL = CURRENT_CTE + """
, agg AS (
    SELECT team_id,
           count(*) FILTER (WHERE venue = 'home') AS home_played,
           coalesce(sum(points) FILTER (WHERE venue = 'home'), 0) AS home_points,
           count(*) FILTER (WHERE venue = 'away') AS away_played,
           coalesce(sum(points) FILTER (WHERE venue = 'away'), 0) AS away_points
    FROM pts GROUP BY team_id
)
SELECT team_id, home_played, home_points,
       CASE WHEN home_played > 0 THEN home_points / home_played END AS home_ppm,
       away_played, away_points,
       CASE WHEN away_played > 0 THEN away_points / away_played END AS away_ppm
FROM agg
"""

ROLLING_FORM_SQL = CURRENT_CTE + """
, dated AS (
    SELECT *, try_cast(regexp_extract(match_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-'
                || lpad(regexp_extract(match_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-'
                || lpad(regexp_extract(match_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0')
                AS DATE) AS played_on
    FROM pts
)
SELECT team_id, match_id, CAST(points AS INTEGER) AS points,
       sum(points) OVER w AS form_points, CAST(count(*) OVER w AS INTEGER) AS form_matches
FROM dated WHERE played_on IS NOT NULL
WINDOW w AS (PARTITION BY team_id ORDER BY played_on, kick_off, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

FOCAL_TIER_RECORD_SQL = CURRENT_CTE + """
SELECT opponent_tier, count(*) AS matches,
       count(*) FILTER (WHERE focal_result = 'Win') AS wins,
       count(*) FILTER (WHERE focal_result = 'Draw') AS draws,
       count(*) FILTER (WHERE focal_result = 'Loss') AS losses,
       (3 * count(*) FILTER (WHERE focal_result = 'Win') + count(*) FILTER (WHERE focal_result = 'Draw'))
           / count(*) AS points_per_match
FROM summary WHERE focal_result IS NOT NULL GROUP BY opponent_tier
"""

MATCH_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT match_id, last_updated, home_score, away_score, match_status FROM football_matches)
SELECT match_id, CAST(row_number() OVER w AS INTEGER) AS version, last_updated AS valid_from,
       lead(last_updated) OVER w AS valid_to, lead(last_updated) OVER w IS NULL AS is_current,
       home_score, away_score, match_status
FROM v
WINDOW w AS (PARTITION BY match_id ORDER BY last_updated)
"""

MATCH_FEED_QUALITY_SQL = CURRENT_CTE + """
, counts AS (
    SELECT match_id, count(*) AS delivered_rows, count(DISTINCT last_updated) AS versions,
           bool_or(match_status = 'available') AS has_final
    FROM football_matches GROUP BY match_id
),
distinct_rows AS (SELECT match_id, count(*) AS n FROM (SELECT DISTINCT * FROM football_matches) GROUP BY match_id),
avail AS (
    SELECT match_id, home_score, away_score,
           lag(last_updated) OVER w AS prev_t, lag(home_score) OVER w AS ph, lag(away_score) OVER w AS pa
    FROM (SELECT DISTINCT match_id, last_updated, home_score, away_score FROM football_matches
          WHERE match_status = 'available')
    WINDOW w AS (PARTITION BY match_id ORDER BY last_updated)
),
changes AS (
    SELECT match_id,
           count(*) FILTER (WHERE prev_t IS NOT NULL
                            AND NOT (home_score IS NOT DISTINCT FROM ph AND away_score IS NOT DISTINCT FROM pa))
               AS score_changes
    FROM avail GROUP BY match_id
)
SELECT c.match_id, c.delivered_rows, c.versions, c.delivered_rows - d.n AS repeats, c.has_final,
       coalesce(ch.score_changes, 0) AS score_changes,
       try_cast(regexp_extract(cur.match_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-'
                || lpad(regexp_extract(cur.match_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-'
                || lpad(regexp_extract(cur.match_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0')
                AS DATE) IS NOT NULL AS date_valid
FROM counts c JOIN distinct_rows d USING (match_id) JOIN cur USING (match_id)
LEFT JOIN changes ch USING (match_id)
"""
