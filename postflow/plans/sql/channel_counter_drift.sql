SELECT a.action_id, a.count_casts AS opening, s.count_casts AS stored,
       coalesce(c.n, 0)::BIGINT + coalesce(g.n, 0)::BIGINT AS history,
       s.count_casts - a.count_casts - coalesce(c.n, 0)::BIGINT - coalesce(g.n, 0)::BIGINT AS drift
FROM scheduled_actions a
JOIN action_counters s USING (action_id)
LEFT JOIN (SELECT channel, sum(num_casts) AS n FROM channel_counts GROUP BY channel) c ON c.channel = a.count_channel
LEFT JOIN (SELECT category, sum(num_casts) AS n FROM category_counts GROUP BY category) g ON g.category = a.count_category
