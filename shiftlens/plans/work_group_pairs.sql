-- Work group configuration flattened into (group, team, activity) rows.
SELECT g.group_name, t.team_name, a.activity
FROM activity_groups g,
     LATERAL (SELECT unnest(g.team_names) AS team_name) t,
     LATERAL (SELECT unnest(g.activities) AS activity) a
