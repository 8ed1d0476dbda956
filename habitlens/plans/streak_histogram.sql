SELECT * FROM (VALUES
 (1, '0', (SELECT count(*) FROM streaks WHERE current_streak = 0)),
 (2, '1-2', (SELECT count(*) FROM streaks WHERE current_streak BETWEEN 1 AND 2)),
 (3, '3-6', (SELECT count(*) FROM streaks WHERE current_streak BETWEEN 3 AND 6)),
 (4, '7-13', (SELECT count(*) FROM streaks WHERE current_streak BETWEEN 7 AND 13)),
 (5, '14-29', (SELECT count(*) FROM streaks WHERE current_streak BETWEEN 14 AND 29)),
 (6, '30-59', (SELECT count(*) FROM streaks WHERE current_streak BETWEEN 30 AND 59)),
 (7, '60+', (SELECT count(*) FROM streaks WHERE current_streak >= 60))) v(ord, label, users)
