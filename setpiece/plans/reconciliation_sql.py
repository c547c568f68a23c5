"""Reference SQL of the feed reconciliation, for DuckDB over the delivered tables."""

MATCH_FEED_RECONCILIATION_SQL = """
WITH ev AS (SELECT DISTINCT * FROM match_events WHERE regexp_full_match("timestamp", '[0-9]{2}:[0-5][0-9]:[0-5][0-9]\\.[0-9]{3}')),
ids AS (SELECT match_id FROM match_events UNION SELECT match_id FROM freeze_frames UNION SELECT match_id FROM football_matches),
sheets AS (SELECT DISTINCT match_id, home_team_id, away_team_id, home_score, away_score FROM football_matches m
           WHERE last_updated = (SELECT max(last_updated) FROM football_matches o WHERE o.match_id = m.match_id)),
counted AS (
    SELECT s.match_id, any_value(home_score) AS home_score, any_value(away_score) AS away_score,
           count(*) FILTER (WHERE team_id = home_team_id AND type_name = 'Shot' AND shot_outcome_name = 'Goal') AS home_goals,
           count(*) FILTER (WHERE team_id = away_team_id AND type_name = 'Shot' AND shot_outcome_name = 'Goal') AS away_goals,
           count(*) FILTER (WHERE team_id NOT IN (home_team_id, away_team_id)) AS stray_events
    FROM sheets s LEFT JOIN ev USING (match_id) GROUP BY s.match_id),
lost AS (SELECT match_id, count(DISTINCT event_uuid) AS orphan_frames FROM freeze_frames f
         WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.id = f.event_uuid AND ev.match_id = f.match_id) GROUP BY match_id)
SELECT match_id, home_goals, away_goals, 
       CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL
            THEN home_score = home_goals AND away_score = away_goals END AS scores_agree,
       stray_events, coalesce(orphan_frames, 0) AS orphan_frames
FROM ids LEFT JOIN counted USING (match_id) LEFT JOIN lost USING (match_id)
"""
