WITH s AS (SELECT count(*) AS total_users, count(*) FILTER (WHERE current_streak >= 7) AS ge7,
  count(*) FILTER (WHERE current_streak >= 30) AS ge30, max(longest_streak) AS max_longest FROM streaks)
SELECT total_users, ge7, (CASE WHEN (total_users) > 0 THEN sign(ge7) * ((2 * 1000 * abs(ge7) + (total_users)) // (2 * (total_users))) / 10.0 END) AS pct_ge7, ge30, (CASE WHEN (total_users) > 0 THEN sign(ge30) * ((2 * 1000 * abs(ge30) + (total_users)) // (2 * (total_users))) / 10.0 END) AS pct_ge30, max_longest FROM s
