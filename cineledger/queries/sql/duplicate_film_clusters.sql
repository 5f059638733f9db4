-- Clusters as the transitive closure of all matches.
WITH RECURSIVE matches AS (
    SELECT a.tmdb_id AS one, b.tmdb_id AS other FROM films a JOIN films b USING (imdb_id) WHERE imdb_id <> ''
    UNION
    SELECT a.tmdb_id, b.tmdb_id
    FROM films a
    JOIN films b ON b.release_date = a.release_date AND lower(trim(b.title, ' ')) = lower(trim(a.title, ' '))
    WHERE trim(a.title, ' ') <> ''
), reachable AS (
    SELECT tmdb_id, tmdb_id AS reached FROM films
    UNION
    SELECT tmdb_id, other FROM reachable JOIN matches ON one = reached
)
SELECT tmdb_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY tmdb_id
