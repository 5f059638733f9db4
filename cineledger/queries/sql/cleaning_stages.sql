-- The eight cleaning stages in order.
SELECT * FROM (VALUES
    (1, 'null_required', 'lacks one of tmdb_id, title, budget, revenue, vote_count'),
    (2, 'dup_tmdb_id', 'an earlier complete record has the same id'),
    (3, 'range_budget', 'the budget is not above 0'),
    (4, 'range_revenue', 'the revenue is not above 0'),
    (5, 'range_vote_count', 'fewer than 100 votes'),
    (6, 'range_vote_average', 'the rating is not from 0 to 10'),
    (7, 'normalize_runtime', 'a runtime not from 1 to 1000 minutes becomes unknown'),
    (8, 'range_release_year', 'not released from 2000 to 2026')
) AS stages (stage_no, stage, reason)
