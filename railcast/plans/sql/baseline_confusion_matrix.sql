-- uses: dated_features
WITH votes AS (
    SELECT route, departurestop, occupancy, count(*) AS n FROM dated_features WHERE is_train GROUP BY ALL
), guesses AS (
    SELECT held_out.occupancy AS actual, coalesce(
        (SELECT first(occupancy ORDER BY n DESC, occupancy) FROM votes
            WHERE votes.route = held_out.route AND votes.departurestop = held_out.departurestop),
        (SELECT occupancy FROM votes GROUP BY occupancy ORDER BY sum(n) DESC, occupancy LIMIT 1)
    ) AS predicted
    FROM dated_features AS held_out
    WHERE NOT is_train AND EXISTS (SELECT 1 FROM votes)
), seen AS (
    SELECT actual AS label FROM guesses UNION SELECT predicted FROM guesses
)
SELECT truth.label AS actual, guess.label AS predicted,
    (SELECT count(*) FROM guesses WHERE guesses.actual = truth.label AND guesses.predicted = guess.label) AS n,
    (SELECT avg((guesses.actual = guesses.predicted)::INT) FROM guesses) AS accuracy
FROM seen AS truth, seen AS guess
