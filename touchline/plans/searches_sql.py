"""SQL equivalents of the search log jobs."""

_TRIALS = "SELECT DISTINCT * REPLACE (if(isnan(cv_accuracy), NULL, cv_accuracy) AS cv_accuracy) FROM search_trials"

BEST_TRIALS = f"""
SELECT *, count(cv_accuracy) OVER peers AS scored_trials, count(*) OVER peers - scored_trials AS failed_trials
FROM ({_TRIALS})
WINDOW peers AS (PARTITION BY search_id, generation)
QUALIFY cv_accuracy IS NOT NULL AND row_number() OVER (peers ORDER BY cv_accuracy DESC NULLS LAST, candidate) = 1"""

ELITE_TRIALS = f"""
SELECT search_id, generation,
       (row_number() OVER (PARTITION BY search_id, generation ORDER BY cv_accuracy DESC, candidate DESC))::INT
       AS elite_rank,
       candidate, c, max_iter, cv_accuracy
FROM ({_TRIALS}) WHERE cv_accuracy IS NOT NULL QUALIFY elite_rank <= 2"""

SEARCH_PROGRESS = f"""
WITH RECURSIVE generations AS (
    SELECT search_id, generation, max(cv_accuracy) AS best_accuracy,
           row_number() OVER (PARTITION BY search_id ORDER BY generation) AS step
    FROM ({_TRIALS}) GROUP BY search_id, generation),
traced AS (
    SELECT DISTINCT search_id, 0::BIGINT AS step, 0::DOUBLE AS best_so_far, 0 AS stalled, false AS after_stop
    FROM generations
    UNION ALL
    SELECT later.search_id, later.step, greatest(best_so_far, best_accuracy),
           if(best_accuracy > best_so_far, 0, stalled + 1), after_stop OR stalled >= 5
    FROM traced JOIN generations later ON later.search_id = traced.search_id AND later.step = traced.step + 1)
SELECT search_id, generation, best_accuracy, best_so_far, stalled AS stalled_generations, stalled >= 5 AS should_stop,
       after_stop
FROM generations JOIN traced USING (search_id, step)"""

SEARCH_WINNERS = f"""
WITH endings AS (
    SELECT search_id, bool_or(should_stop) AS stopped_early,
           coalesce(min(generation) FILTER (should_stop), max(generation)) AS last_generation
    FROM ({SEARCH_PROGRESS}) GROUP BY search_id),
trials AS (FROM ({_TRIALS}) JOIN endings USING (search_id)),
winners AS (
    SELECT search_id, generation AS winner_generation, candidate AS winner_candidate, c, max_iter, cv_accuracy
    FROM trials WHERE generation <= last_generation AND cv_accuracy IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY cv_accuracy DESC, generation, candidate) = 1),
logs AS (
    SELECT search_id, count(*) FILTER (generation > last_generation) AS trials_saved,
           max(cv_accuracy) AS best_logged_accuracy
    FROM trials GROUP BY search_id)
SELECT * FROM endings LEFT JOIN winners USING (search_id) JOIN logs USING (search_id)"""
